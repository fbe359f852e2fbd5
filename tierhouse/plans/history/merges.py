"""Merge a batch of changes into a dimension using slowly changing dimension (SCD) types 0 to 3.

A merge looks up the batch's customers and appends the changed rows as one load. Existing files are not rewritten.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tierhouse.functions.text import or_empty
from tierhouse.functions.timestamps import TimestampLike
from tierhouse.operators import scd
from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.keys import build_key_range_filter
from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.loading import merge_into
from tierhouse.plans.medallion.silver import build_customer_dimension
from tierhouse.plans.model import (
    BATCH_TIME,
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    INITIAL_LOAD_TIME,
    PRODUCT_KEY,
    drop_null_keys,
)
from tierhouse.session import cached, run_concurrently
from tierhouse.sources.deliveries import mark_loaded
from tierhouse.sources.feeds import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, Feeds
from tierhouse.sources.files import read_files
from tierhouse.sources.upserts import UpsertTable, storage_of
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

SCD_TABLES = {
    0: Table.SILVER_DIM_CUSTOMERS_TYPE0,
    1: Table.SILVER_DIM_CUSTOMERS_TYPE1,
    2: Table.SILVER_DIM_CUSTOMERS_TYPE2,
    3: Table.SILVER_DIM_CUSTOMERS_TYPE3,
}
# The underlying tables that store each SCD type's rows and load watermark.
SCD_STORAGE_TABLES = {
    scd_type: storage_of(name) if scd_type else name
    for scd_type, name in SCD_TABLES.items()
}
# For SCD types 1 and 3, the load time of the latest daily batch that changed the row.
MERGED_AT = "merged_at"


def prepare_customer_batch(updates: DataFrame) -> DataFrame:
    """Drop null keys and return the latest update for each customer, with its `row_hash`."""
    return build_customer_dimension(drop_null_keys(updates, CUSTOMER_KEY))


def read_customer_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch from JSON Lines files and deduplicate it like `prepare_customer_batch`.

    If `arrival_no` is missing, the record with the greatest name and city is kept for each customer.
    """
    updates = read_files(spark, path, "json", f"{CUSTOMER_SCHEMA}, arrival_no bigint")
    return build_customer_dimension(
        drop_null_keys(updates, CUSTOMER_KEY), [*ARRIVAL_ORDER, *CUSTOMER_ATTRIBUTES]
    )


def get_scd_table(
    warehouse: Warehouse, scd_type: int, columns: StructType | None = None
) -> UpsertTable:
    """Return the SCD type 1, 2 or 3 table, creating it if `columns` is given. Type 2 is upserted per version."""
    table_name = SCD_TABLES[scd_type]
    version_key = ["start_date"] if scd_type == 2 else []
    return UpsertTable(
        warehouse,
        table_name,
        columns or warehouse.read(table_name).schema,
        CUSTOMER_KEY,
        parts=version_key,
    )


def initialize_scd_table(
    warehouse: Warehouse, scd_type: int, opening_time: TimestampLike
) -> None:
    """Recreate the table for `scd_type` as a copy of the customer dimension with that type's tracking columns."""
    table_name = SCD_TABLES[scd_type]
    customers = warehouse.read(Table.SILVER_DIM_CUSTOMERS)
    warehouse.drop(table_name, storage_of(table_name))
    if scd_type == 0:
        warehouse.create(table_name, customers.schema, bucket_by=CUSTOMER_KEY[0])
        warehouse.copy(Table.SILVER_DIM_CUSTOMERS, table_name)
        return
    if scd_type == 2:
        customers = scd.open_versions(customers, opening_time)
    else:
        tracking_columns = {MERGED_AT: "timestamp_ntz"} | (
            {"previous_city": "string"} if scd_type == 3 else {}
        )
        customers = customers.withColumns(
            {
                column: lit(None).cast(data_type)
                for column, data_type in tracking_columns.items()
            }
        )
    get_scd_table(warehouse, scd_type, customers.schema).upsert(customers)


def merge_customers(
    warehouse: Warehouse, scd_type: int, batch: DataFrame, load_time: TimestampLike
) -> None:
    """Merge a batch into the table for `scd_type`. Type 0 is append-only; the other types use a single upsert."""
    with cached(batch):
        if scd_type == 0:
            existing = warehouse.recover(SCD_TABLES[0]).filter(
                build_key_range_filter(batch, CUSTOMER_KEY[0], CUSTOMER_KEY[0])
            )
            warehouse.append(
                SCD_TABLES[0],
                scd.find_new_members(
                    existing, batch, CUSTOMER_KEY, CUSTOMER_ATTRIBUTES
                ),
            )
            return
        compute_changes = {
            1: partial(scd.overwritten, columns=CUSTOMER_ATTRIBUTES),
            2: partial(scd.new_versions, load_time=load_time),
            3: partial(scd.overwritten, previous={"city": "previous_city"}),
        }[scd_type]
        table = get_scd_table(warehouse, scd_type)
        table.upsert(compute_changes(table.look_up(batch), batch, CUSTOMER_KEY))


def rebuild_scd_tables(
    warehouse: Warehouse,
    batch: DataFrame,
    load_time: TimestampLike,
    opening_time: TimestampLike,
) -> None:
    """Recreate all four SCD tables from the customer dimension and merge a batch into each.

    The customer dimension is not modified, so reruns are idempotent.
    """
    with cached(batch):
        tasks = (
            partial(
                _merge_into_scd_table,
                warehouse,
                scd_type,
                batch,
                opening_time,
                load_time,
            )
            for scd_type in SCD_TABLES
        )
        run_concurrently(warehouse.spark, *tasks)


def run_all_scd_types(
    warehouse: Warehouse,
    batch_path: str,
    load_time: TimestampLike,
    opening_time: TimestampLike = INITIAL_LOAD_TIME,
) -> DataFrame:
    """Rebuild all four SCD tables with the JSON Lines batch at `batch_path` and return their rows by `scd_type`."""
    rebuild_scd_tables(
        warehouse,
        read_customer_batch(warehouse.spark, batch_path),
        load_time,
        opening_time,
    )
    combined = union_by_name(
        warehouse.read(name).withColumn("scd_type", lit(scd_type))
        for scd_type, name in SCD_TABLES.items()
    )
    tracking_columns = [
        "row_hash",
        "previous_city",
        "is_current",
        "start_date",
        "end_date",
    ]
    return combined.select(
        "scd_type", *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, *tracking_columns
    )


def _merge_into_scd_table(
    warehouse: Warehouse,
    scd_type: int,
    batch: DataFrame,
    opening_time: TimestampLike,
    load_time: TimestampLike,
) -> None:
    initialize_scd_table(warehouse, scd_type, opening_time)
    merge_customers(warehouse, scd_type, batch, load_time)
    mark_loaded(warehouse, SCD_STORAGE_TABLES[scd_type], load_time)


def _build_scd_from_feeds(spark: SparkSession, folder: str, scd_type: int) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)

    def initialize_tables() -> None:
        warehouse.overwrite(
            Table.SILVER_DIM_CUSTOMERS,
            build_customer_dimension(feeds.read("crm_customers")),
        )
        initialize_scd_table(warehouse, scd_type, INITIAL_LOAD_TIME)

    with cached(
        prepare_customer_batch(feeds.read("crm_customer_updates")),
        meanwhile=initialize_tables,
    ) as batch:
        merge_customers(warehouse, scd_type, batch, BATCH_TIME)
    return warehouse.read(SCD_TABLES[scd_type]).drop(MERGED_AT)


def scd0_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply SCD type 0: insert new customers without a hash and never update existing ones."""
    return _build_scd_from_feeds(spark, folder, 0)


def scd1_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply SCD type 1: overwrite changed customers and insert new ones."""
    return _build_scd_from_feeds(spark, folder, 1)


def scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply SCD type 2: close a changed customer's current row and insert a new version."""
    return _build_scd_from_feeds(spark, folder, 2)


def scd3_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply SCD type 3: keep a changed customer's name and move the old city to `previous_city`."""
    return _build_scd_from_feeds(spark, folder, 3).select(
        *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "previous_city", "row_hash"
    )


def customer_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the merge: classify each customer as new, changed, unchanged or not sent, and flag changed columns."""
    feeds = Feeds(spark, folder)
    old = build_customer_dimension(feeds.read("crm_customers")).alias("old")
    new = prepare_customer_batch(feeds.read("crm_customer_updates")).alias("new")
    old_hash = col("old.row_hash")
    new_hash = col("new.row_hash")
    change_type = (
        when(old_hash.isNull(), "new")
        .when(new_hash.isNull(), "not_sent")
        .when(old_hash != new_hash, "changed")
        .otherwise("unchanged")
    )

    def has_changed(column: str) -> Column:
        is_matched = old_hash.isNotNull() & new_hash.isNotNull()
        return when(is_matched, or_empty(f"old.{column}") != or_empty(f"new.{column}"))

    return old.join(new, CUSTOMER_KEY, "full").select(
        *CUSTOMER_KEY,
        change_type.alias("change_type"),
        old_hash.alias("old_hash"),
        new_hash.alias("new_hash"),
        has_changed("customer_name").alias("name_changed"),
        has_changed("city").alias("city_changed"),
    )


def price_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of products with their prices and each price's load time."""
    schema = f"{PRODUCT_SCHEMA}, loaded_at timestamp_ntz"
    return UpsertTable(warehouse, Table.SILVER_PRODUCT_PRICES, schema, PRODUCT_KEY)


def merge_prices(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update changed prices and their load times, and insert new products. Names and categories are not updated."""
    merge_into(
        price_table(warehouse),
        batch,
        when="source.price IS NOT NULL AND NOT (source.price <=> target.price)",
        update={"price": "source.price", "loaded_at": "source.loaded_at"},
    )


def merge_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ERP's price changes into the initial product table and return the result."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    products = keep_latest(feeds.read("erp_products"), PRODUCT_KEY, ARRIVAL_ORDER)
    price_table(warehouse).upsert(products.drop("arrival_no"))
    merge_prices(
        warehouse,
        keep_latest(
            drop_null_keys(feeds.read("erp_product_updates"), PRODUCT_KEY),
            PRODUCT_KEY,
            ARRIVAL_ORDER,
        ),
    )
    return warehouse.read(Table.SILVER_PRODUCT_PRICES)
