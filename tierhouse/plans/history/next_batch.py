"""Daily history job: incrementally apply new customer batches to the four SCD tables and the customer satellite.

Accepted batches are persisted first. Each table then independently loads all of its pending batches in one pass
and records a watermark, so an interrupted run neither loses nor reapplies a batch in any table.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tierhouse.functions.hashing import row_hash
from tierhouse.functions.timestamps import (
    TimestampLike,
    to_naive_utc,
    utc_timestamp_lit,
)
from tierhouse.operators import scd
from tierhouse.operators.dedupe import keep_earliest
from tierhouse.operators.history import extend_history, apply_latest_changes
from tierhouse.operators.profiling import union_by_name
from tierhouse.operators.vault import build_satellite_snapshot
from tierhouse.plans.history.merges import (
    SCD_TABLES,
    MERGED_AT,
    SCD_STORAGE_TABLES,
    initialize_scd_table,
    get_scd_table,
)
from tierhouse.plans.medallion.silver import build_customer_dimension
from tierhouse.plans.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    INITIAL_LOAD_TIME,
    get_latest_per_delivery,
    drop_null_keys,
)
from tierhouse.plans.vault.full_load import append_new_customer_states, with_hash_diff
from tierhouse.plans.vault.model import CRM, CUSTOMER_HUB
from tierhouse.session import run_concurrently
from tierhouse.sources.deliveries import PendingDeliveries, load_pending, loaded_through
from tierhouse.sources.feeds import CUSTOMER_SCHEMA, Feeds, union_feeds
from tierhouse.sources.warehouse import LOAD_ID, Warehouse
from tierhouse.tables import Table

logger = logging.getLogger(__name__)

_ACCEPTED = Table.SILVER_CUSTOMER_BATCHES
_SATELLITE = Table.SAT_CUSTOMER_DETAILS


def apply_customer_batches(
    warehouse: Warehouse,
    records: DataFrame,
    opening_time: TimestampLike = INITIAL_LOAD_TIME,
) -> list[datetime]:
    """Apply customer `records`, one batch per `loaded_at`, to the SCD type 0 to 3 tables and the customer satellite.

    Within a batch, each customer's record with the highest `arrival_no` is used. Missing tables are initialized from
    the stored customer dimension and bronze table, as of `opening_time`. Reapplying a batch is a no-op. Any other
    batch that is not newer than the last accepted one is rejected; the rejected load times are logged and returned.
    """
    rejected_times = _store_new_batches(
        warehouse, drop_null_keys(records, CUSTOMER_KEY), opening_time
    )
    for load_time in rejected_times:
        logger.warning("Refused the back-dated customer batch of %s.", load_time)
    states = (
        warehouse.read(_ACCEPTED)
        .drop(LOAD_ID)
        .withColumn("row_hash", row_hash(*CUSTOMER_ATTRIBUTES))
    )
    scd_tasks = (
        partial(_update_scd_table, warehouse, scd_type, states, opening_time)
        for scd_type in SCD_TABLES
    )
    run_concurrently(
        warehouse.spark,
        *scd_tasks,
        lambda: _update_satellite(warehouse, states, opening_time),
    )
    return rejected_times


def _store_new_batches(
    warehouse: Warehouse, records: DataFrame, opening_time: TimestampLike
) -> list[datetime]:
    """Persist batches newer than the high watermark and return the load times of rejected, back-dated batches.

    Only one row per batch is collected to the driver.
    """
    warehouse.create(
        _ACCEPTED, f"{CUSTOMER_SCHEMA}, loaded_at timestamp_ntz", partition_by=LOAD_ID
    )
    incoming_times = {
        row.loaded_at for row in records.select("loaded_at").distinct().collect()
    }
    accepted_times = {
        row.loaded_at
        for row in warehouse.read(_ACCEPTED).select("loaded_at").distinct().collect()
    }
    watermarks = (
        loaded_through(warehouse, table)
        for table in [*SCD_STORAGE_TABLES.values(), _SATELLITE]
    )
    accepted_times |= {to_naive_utc(watermark) for watermark in watermarks if watermark}
    high_watermark = max([to_naive_utc(opening_time), *accepted_times])
    if any(load_time > high_watermark for load_time in incoming_times):
        new_records = records.filter(
            col("loaded_at") > utc_timestamp_lit(high_watermark)
        )
        states = get_latest_per_delivery(
            union_feeds(new_records), CUSTOMER_KEY, CUSTOMER_ATTRIBUTES, "loaded_at"
        )
        warehouse.append_once(
            _ACCEPTED, states, f"{max(incoming_times):%Y%m%dT%H%M%S%f}"
        )
    return sorted(
        load_time
        for load_time in incoming_times - accepted_times
        if load_time <= high_watermark
    )


def _update_scd_table(
    warehouse: Warehouse, scd_type: int, states: DataFrame, opening_time: TimestampLike
) -> None:
    if loaded_through(
        warehouse, SCD_STORAGE_TABLES[scd_type]
    ) is None and not warehouse.has_rows(SCD_STORAGE_TABLES[scd_type]):
        initialize_scd_table(warehouse, scd_type, opening_time)

    def insert_new(pending: PendingDeliveries) -> None:
        earliest_records = keep_earliest(pending.rows, CUSTOMER_KEY, ["loaded_at"])
        new_customers = scd.find_new_members(
            warehouse.recover(SCD_TABLES[0]),
            earliest_records,
            CUSTOMER_KEY,
            CUSTOMER_ATTRIBUTES,
        )
        warehouse.append(SCD_TABLES[0], new_customers)

    def add_versions(pending: PendingDeliveries) -> None:
        batch = pending.rows.withColumnRenamed("loaded_at", "start_date")
        get_scd_table(warehouse, 2).revise(
            batch,
            lambda existing: extend_history(
                existing, batch, CUSTOMER_KEY, ["row_hash"]
            ),
        )

    def overwrite(pending: PendingDeliveries) -> None:
        batch = pending.rows.withColumnRenamed("loaded_at", MERGED_AT)
        update_columns, previous_columns = (
            (CUSTOMER_ATTRIBUTES, {})
            if scd_type == 1
            else (["city"], {"city": "previous_city"})
        )
        get_scd_table(warehouse, scd_type).revise(
            batch,
            lambda existing: apply_latest_changes(
                existing,
                batch,
                CUSTOMER_KEY,
                MERGED_AT,
                update_columns,
                previous_columns,
            ),
        )

    load_pending(
        warehouse,
        SCD_STORAGE_TABLES[scd_type],
        states,
        [insert_new, overwrite, add_versions, overwrite][scd_type],
    )


def _update_satellite(
    warehouse: Warehouse, states: DataFrame, opening_time: TimestampLike
) -> None:
    if not warehouse.exists(_SATELLITE):
        bronze_customers = warehouse.read(Table.BRONZE_CUSTOMERS)
        initial_snapshot = build_satellite_snapshot(
            bronze_customers, CUSTOMER_HUB, CUSTOMER_ATTRIBUTES, opening_time, CRM
        )
        warehouse.overwrite(_SATELLITE, with_hash_diff(initial_snapshot))

    def insert_new(pending: PendingDeliveries) -> None:
        audit_columns = [
            col("loaded_at").alias("load_datetime"),
            lit(CRM).alias("record_source"),
        ]
        rows = with_hash_diff(
            pending.rows.select(
                CUSTOMER_HUB.hash(), *CUSTOMER_ATTRIBUTES, *audit_columns
            )
        )
        append_new_customer_states(
            warehouse,
            keep_earliest(
                rows, [CUSTOMER_HUB.hash_column, "hash_diff"], ["load_datetime"]
            ),
        )

    load_pending(warehouse, _SATELLITE, states, insert_new)


def history_next_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each delivery of customer updates as a batch and return the rows of all five history tables."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    warehouse.append_once(
        Table.BRONZE_CUSTOMERS, feeds.read("crm_customers"), "crm_customers"
    )
    warehouse.overwrite(
        Table.SILVER_DIM_CUSTOMERS,
        build_customer_dimension(warehouse.read(Table.BRONZE_CUSTOMERS)),
    )
    apply_customer_batches(warehouse, feeds.read("crm_customer_updates"))
    return read_history_tables(warehouse)


def read_history_tables(warehouse: Warehouse) -> DataFrame:
    """Return the union of the five history tables, labeled by `target_table`."""
    tables = {f"type{scd_type}": name for scd_type, name in SCD_TABLES.items()} | {
        "satellite": _SATELLITE
    }
    column_renames = {
        "row_hash": "change_hash",
        "hash_diff": "change_hash",
        "load_datetime": "start_date",
    }
    combined = union_by_name(
        warehouse.read(name)
        .withColumnsRenamed(column_renames)
        .withColumn("target_table", lit(label))
        for label, name in tables.items()
    )
    tracking_columns = [
        "change_hash",
        "previous_city",
        "is_current",
        "start_date",
        "end_date",
    ]
    return combined.select(
        "target_table",
        *CUSTOMER_KEY,
        CUSTOMER_HUB.hash_column,
        *CUSTOMER_ATTRIBUTES,
        *tracking_columns,
    )
