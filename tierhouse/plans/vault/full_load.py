"""Full load of the vault from raw sources, and insert-only loads of customer batches."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tierhouse.functions.hashing import hash_to_bytes, hash_diff, hash_to_hex
from tierhouse.functions.timestamps import TimestampLike
from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.profiling import union_by_name
from tierhouse.operators.star import flatten
from tierhouse.operators.vault import (
    AUDIT_COLUMNS,
    build_hub_snapshot,
    build_link_snapshot,
    build_satellite_snapshot,
    filter_unseen_states,
)
from tierhouse.plans.model import (
    BATCH_TIME,
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    INITIAL_LOAD_TIME,
    ORDER_KEY,
    PRODUCT_ATTRIBUTES,
    drop_null_keys,
)
from tierhouse.plans.vault.model import (
    CRM,
    CUSTOMER_HUB,
    ERP,
    ORDER_LINE_LINK,
    PRODUCT_HUB,
    WEB_SHOP,
)
from tierhouse.session import cached, run_concurrently
from tierhouse.sources.deliveries import mark_loaded
from tierhouse.sources.feeds import CUSTOMER_SCHEMA, Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

CUSTOMER_SATELLITE_COLUMNS = [
    CUSTOMER_HUB.hash_column,
    "hash_diff",
    *CUSTOMER_ATTRIBUTES,
    *AUDIT_COLUMNS,
]


@dataclass(frozen=True)
class Sources:
    """The raw, uncleaned source records that the vault is built from."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def from_bronze(cls, warehouse: Warehouse) -> "Sources":
        return cls(
            *map(
                warehouse.read,
                (Table.BRONZE_CUSTOMERS, Table.BRONZE_PRODUCTS, Table.BRONZE_ORDERS),
            )
        )

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "Sources":
        return cls(
            feeds.read("crm_customers"), feeds.read("erp_products"), feeds.orders()
        )

    @property
    def items(self) -> DataFrame:
        return flatten(self.orders, "items")


# Builds each table from the sources for a given load time. The first column is always the table's hash key.
SNAPSHOT_BUILDERS: dict[Table, Callable[[Sources, TimestampLike], DataFrame]] = {
    Table.HUB_CUSTOMER: lambda sources, load_time: build_hub_snapshot(
        sources.customers, CUSTOMER_HUB, load_time, CRM
    ),
    Table.HUB_PRODUCT: lambda sources, load_time: build_hub_snapshot(
        sources.products, PRODUCT_HUB, load_time, ERP
    ),
    Table.LINK_ORDER: lambda sources, load_time: build_link_snapshot(
        sources.items, ORDER_LINE_LINK, load_time, WEB_SHOP
    ),
    Table.SAT_CUSTOMER_DETAILS: lambda sources, load_time: build_satellite_snapshot(
        sources.customers, CUSTOMER_HUB, CUSTOMER_ATTRIBUTES, load_time, CRM
    ),
    Table.SAT_PRODUCT_DETAILS: lambda sources, load_time: build_satellite_snapshot(
        sources.products, PRODUCT_HUB, PRODUCT_ATTRIBUTES, load_time, ERP
    ),
    Table.SAT_LINK_ORDER_DETAILS: lambda sources, load_time: build_satellite_snapshot(
        sources.items, ORDER_LINE_LINK, ["order_date", "quantity"], load_time, WEB_SHOP
    ),
}
_ITEM_TABLES = (Table.LINK_ORDER, Table.SAT_LINK_ORDER_DETAILS)


def load_snapshot(
    warehouse: Warehouse, table: Table, sources: Sources, load_time: TimestampLike
) -> None:
    """Overwrite one of the six vault tables and reset its high-water mark."""
    warehouse.overwrite(
        table, SNAPSHOT_BUILDERS[table](sources, load_time), properties={}
    )


def _load_item_tables(
    warehouse: Warehouse, sources: Sources, load_time: TimestampLike
) -> None:
    """Overwrite the order link and its satellite from a single scan of the orders.

    The items are read three times: to sample the link's range bounds, to shuffle them, and to build the satellite.
    They are persisted to executor disk, which takes about as much space as that shuffle and no execution memory.
    """
    pruned_sources = replace(sources, orders=sources.orders.select(*ORDER_KEY, "items"))
    items = pruned_sources.items.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark matches the cached items by query plan. Load sequentially, or both loads would scan the orders.
        for table in _ITEM_TABLES:
            load_snapshot(warehouse, table, pruned_sources, load_time)
    finally:
        items.unpersist()


def with_hash_diff(satellite: DataFrame) -> DataFrame:
    """Add a `hash_diff` of name and city to customer satellite rows."""
    return satellite.withColumn("hash_diff", hash_diff(*CUSTOMER_ATTRIBUTES))


def build_customer_satellite_rows(
    customers: DataFrame, load_time: TimestampLike
) -> DataFrame:
    """Build satellite rows from a batch with one row per customer."""
    return with_hash_diff(
        build_satellite_snapshot(
            customers, CUSTOMER_HUB, CUSTOMER_ATTRIBUTES, load_time, CRM
        )
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null customer ID."""
    return keep_latest(
        drop_null_keys(updates, CUSTOMER_KEY), CUSTOMER_KEY, ARRIVAL_ORDER
    )


def backfill_hash_diff(warehouse: Warehouse) -> None:
    """Backfill missing `hash_diff` values in the customer satellite. Nothing is written if none are missing.

    This checks for null values rather than for the column, so a rerun recovers from a failure between the two steps.
    """
    table = Table.SAT_CUSTOMER_DETAILS
    warehouse.add_columns(table, "hash_diff string")
    if not warehouse.read(table).filter("hash_diff IS NULL").isEmpty():
        warehouse.update(
            table, {"hash_diff": coalesce("hash_diff", hash_diff(*CUSTOMER_ATTRIBUTES))}
        )


def append_new_customer_states(warehouse: Warehouse, satellite_rows: DataFrame) -> None:
    """Append rows whose hash key and `hash_diff` pair is new to the customer satellite. Old rows are not rewritten."""
    table = Table.SAT_CUSTOMER_DETAILS
    backfill_hash_diff(warehouse)
    binary_hashes = {
        column: hash_to_bytes(column)
        for column in (CUSTOMER_HUB.hash_column, "hash_diff")
    }
    with cached(satellite_rows.withColumns(binary_hashes)) as incoming_states:
        new_states = filter_unseen_states(
            warehouse.recover(table).withColumns(binary_hashes),
            incoming_states,
            CUSTOMER_HUB.hash_column,
        )
        warehouse.append(
            table,
            new_states.withColumns(
                {column: hash_to_hex(column) for column in binary_hashes}
            ),
        )


def append_customer_batch(
    warehouse: Warehouse, customers: DataFrame, load_time: TimestampLike
) -> None:
    """Add a batch with one row per customer to the customer satellite, insert-only."""
    append_new_customer_states(
        warehouse, build_customer_satellite_rows(customers, load_time)
    )


def apply_customer_corrections(
    warehouse: Warehouse, corrections: Sequence[tuple], load_time: TimestampLike
) -> None:
    """Append manual (ID, name, city) corrections to the customer satellite, which is only scanned for their keys."""
    append_customer_batch(
        warehouse,
        warehouse.spark.createDataFrame(corrections, CUSTOMER_SCHEMA),
        load_time,
    )


def run_vault_load(
    warehouse: Warehouse,
    sources: Sources,
    load_time: TimestampLike,
    batch: DataFrame,
    batch_time: TimestampLike,
) -> None:
    """Overwrite both hubs, the link and the three satellites, then add a customer batch insert-only.

    Hash keys need no lookups, so customers, products and orders load in parallel. The load is idempotent.
    """

    def load_table(table: Table) -> None:
        load_snapshot(warehouse, table, sources, load_time)
        if table is Table.SAT_CUSTOMER_DETAILS:
            append_customer_batch(warehouse, batch, batch_time)
            mark_loaded(warehouse, table, batch_time)

    other_loads = (
        partial(load_table, table)
        for table in SNAPSHOT_BUILDERS
        if table not in _ITEM_TABLES
    )
    run_concurrently(
        warehouse.spark,
        partial(_load_item_tables, warehouse, sources, load_time),
        *other_loads
    )


def summarize_hash_keys(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest load time for each vault table and hash key.

    Each hub or link is aggregated together with its satellite. This keeps their output rows for a key adjacent, so a
    summary file stores that hash only once.
    """
    tables_by_key = defaultdict(list)
    for table in SNAPSHOT_BUILDERS:
        tables_by_key[warehouse.read(table).columns[0]].append(table.value)

    def build_table_stats(table_index: int, table: str) -> Column:
        is_from_table = col("place") == table_index
        last_load = F.max(when(is_from_table, col("load_datetime"))).alias(
            "last_load_datetime"
        )
        return struct(
            lit(table).alias("table_name"),
            count_if(is_from_table).alias("row_count"),
            last_load,
        )

    def summarize_tables(key_column: str, tables: list[str]) -> DataFrame:
        combined = union_by_name(
            warehouse.read(table).select(
                hash_to_bytes(key_column),
                *AUDIT_COLUMNS,
                lit(table_index).alias("place")
            )
            for table_index, table in enumerate(tables)
        )
        key_stats = combined.groupBy(key_column, "record_source").agg(
            array(*starmap(build_table_stats, enumerate(tables))).alias("tables")
        )
        exploded = key_stats.select(
            hash_to_hex(key_column).alias("hash_key"), "record_source", inline("tables")
        )
        return exploded.select(
            "table_name", "hash_key", "row_count", "last_load_datetime", "record_source"
        )

    return union_by_name(starmap(summarize_tables, tables_by_key.items())).filter(
        "row_count > 0"
    )


def vault_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full vault, apply the CRM updates, and summarize the stored rows by hash key."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    batch = get_latest_changes(feeds.read("crm_customer_updates"))
    run_vault_load(
        warehouse, Sources.from_feeds(feeds), INITIAL_LOAD_TIME, batch, BATCH_TIME
    )
    return summarize_hash_keys(warehouse)


def vault_sat_customer_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer satellite after backfilling `hash_diff` and appending the CRM updates."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    load_snapshot(
        warehouse,
        Table.SAT_CUSTOMER_DETAILS,
        Sources.from_feeds(feeds),
        INITIAL_LOAD_TIME,
    )
    append_customer_batch(
        warehouse, get_latest_changes(feeds.read("crm_customer_updates")), BATCH_TIME
    )
    return warehouse.read(Table.SAT_CUSTOMER_DETAILS).select(
        *CUSTOMER_SATELLITE_COLUMNS
    )


def _build_initial_snapshot(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_snapshot(
        warehouse, table, Sources.from_feeds(Feeds(spark, folder)), INITIAL_LOAD_TIME
    )
    return warehouse.read(table)


def vault_hub_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct customer ID with its hash key."""
    return _build_initial_snapshot(spark, folder, Table.HUB_CUSTOMER)


def vault_hub_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw product ID. IDs that differ only in case or surrounding spaces share a hash key."""
    return _build_initial_snapshot(spark, folder, Table.HUB_PRODUCT)


def vault_link_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct combination of order, customer and product, with hash keys that join to the hubs."""
    return _build_initial_snapshot(spark, folder, Table.LINK_ORDER)


def vault_sat_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and city of every source customer record, with its customer hash key."""
    return _build_initial_snapshot(spark, folder, Table.SAT_CUSTOMER_DETAILS)


def vault_sat_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, category and price of every source product record, with its product hash key."""
    return _build_initial_snapshot(spark, folder, Table.SAT_PRODUCT_DETAILS)


def vault_sat_link_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order time and quantity of every source order item, with its link hash key."""
    return _build_initial_snapshot(spark, folder, Table.SAT_LINK_ORDER_DETAILS)
