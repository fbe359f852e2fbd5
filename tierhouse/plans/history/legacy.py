"""Audit, repair and merge jobs for a legacy SCD type 2 customer table corrupted by faulty merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tierhouse.functions.hashing import row_hash
from tierhouse.functions.text import or_empty
from tierhouse.functions.timestamps import TimestampLike
from tierhouse.operators import scd
from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.history import audit_scd2_history, build_scd2_versions_sliced
from tierhouse.plans.history.merges import prepare_customer_batch
from tierhouse.plans.model import BATCH_TIME, CUSTOMER_ATTRIBUTES, CUSTOMER_KEY
from tierhouse.session import run_concurrently
from tierhouse.sources.feeds import SCHEMAS, Feeds
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table


def get_legacy_table(warehouse: Warehouse) -> UpsertTable:
    """Return the stored legacy table. Upserts replace a customer's versions with the same `start_date` as a group."""
    schema = SCHEMAS["legacy_customer_history"]
    return UpsertTable(
        warehouse,
        Table.SILVER_LEGACY_HISTORY,
        schema,
        CUSTOMER_KEY,
        parts=["start_date"],
    )


def merge_into_legacy(
    warehouse: Warehouse, batch: DataFrame, load_time: TimestampLike
) -> None:
    """Merge a customer batch into the legacy table, which has no hash column. Existing defects, even bad dates, remain."""

    def apply_scd2(stored: DataFrame) -> DataFrame:
        hashed = stored.withColumn("row_hash", row_hash(*CUSTOMER_ATTRIBUTES))
        return scd.type2(
            hashed, batch, CUSTOMER_KEY, load_time, trust_dates=False
        ).drop("row_hash")

    get_legacy_table(warehouse).revise(batch, apply_scd2)


def repair_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Write a consistent history rebuilt from start dates alone, and quarantine rows with a null id or start date.

    A customer's rows with the same start date are deduplicated by greatest name, then city. Versions with no attribute
    changes are dropped.
    """
    is_valid = expr("customer_id IS NOT NULL AND start_date IS NOT NULL")
    valid_rows = history.filter(is_valid).select(
        *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "start_date"
    )
    states = keep_latest(valid_rows, [*CUSTOMER_KEY, "start_date"], CUSTOMER_ATTRIBUTES)
    repaired = build_scd2_versions_sliced(
        states, CUSTOMER_KEY, [or_empty(column) for column in CUSTOMER_ATTRIBUTES]
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(Table.SILVER_LEGACY_HISTORY_REPAIRED, repaired),
        lambda: warehouse.overwrite(
            Table.QUARANTINE_LEGACY_HISTORY, history.filter(~is_valid)
        ),
    )


def scd2_merge_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CRM updates into a copy of the legacy table and return the result."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    get_legacy_table(warehouse).upsert(feeds.read("legacy_customer_history"))
    merge_into_legacy(
        warehouse,
        prepare_customer_batch(feeds.read("crm_customer_updates")),
        BATCH_TIME,
    )
    return warehouse.read(Table.SILVER_LEGACY_HISTORY)


def scd2_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the legacy table's SCD type 2 integrity violations per customer."""
    return audit_scd2_history(
        Feeds(spark, folder).read("legacy_customer_history"), "customer_id"
    )


def scd2_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired legacy table: contiguous intervals, no redundant versions, one current row per customer."""
    warehouse = Warehouse.scratch(spark)
    repair_history(warehouse, Feeds(spark, folder).read("legacy_customer_history"))
    return warehouse.read(Table.SILVER_LEGACY_HISTORY_REPAIRED)
