"""Streaming queries that maintain dimensions and hubs from change feeds. See `start_foreach_batch` for `every`.

The initial snapshot is unioned into the stream, so it is applied exactly once, like any other file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.hashing import business_key
from tierhouse.operators.star import build_dimension, flatten
from tierhouse.operators.vault import get_first_seen_keys, union_source_keys
from tierhouse.plans.history.timelines import (
    customer_history_table,
    revise_customer_history,
)
from tierhouse.plans.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    PRODUCT_KEY,
    drop_null_keys,
)
from tierhouse.plans.vault.model import ERP, PRODUCT_HUB, WEB_SHOP
from tierhouse.sources.feeds import (
    CUSTOMER_SCHEMA,
    PRECEDENCE,
    PRECEDENCE_SCHEMA,
    FeedStreams,
)
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.runner import start_foreach_batch
from tierhouse.tables import Table


def follow_customers(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that keeps the latest record for each customer (SCD Type 1).

    The precedence columns are stored too, so a late-arriving older record cannot overwrite a newer one.
    """
    schema = f"{CUSTOMER_SCHEMA}, row_hash string, {PRECEDENCE_SCHEMA}"
    customers = UpsertTable(
        warehouse, Table.SILVER_DIM_CUSTOMERS_LIVE, schema, CUSTOMER_KEY
    )
    # The initial snapshot may contain a row with a null ID, but change records must have one.
    valid_df = records.filter("customer_id IS NOT NULL OR feed_rank = 0")

    def get_latest_records(df: DataFrame) -> DataFrame:
        selected_df = df.select(*CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, *PRECEDENCE)
        return build_dimension(
            selected_df, CUSTOMER_KEY, PRECEDENCE, hashed=CUSTOMER_ATTRIBUTES
        )

    return start_foreach_batch(
        warehouse,
        customers.storage,
        valid_df,
        lambda df, _: customers.fold(df, get_latest_records),
        every,
    )


def follow_customer_history(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the SCD Type 2 customer history.

    The result matches the nightly loads, even if a delivery spans micro-batches or arrives out of order.
    """
    history = customer_history_table(warehouse, Table.SILVER_CUSTOMER_HISTORY_LIVE)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        revise_customer_history(history, Table.SILVER_CUSTOMER_RECORDS, batch_df)

    return start_foreach_batch(
        warehouse,
        history.storage,
        records.withColumnRenamed("loaded_at", "start_date"),
        process_batch,
        every,
    )


def follow_product_hub(
    warehouse: Warehouse,
    products: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps one hub row per product key from the ERP or order items, with its earliest load time.

    Both streams feed one query, so the hub has a single writer. A late-arriving earlier record corrects the row's load
    time and record source, so the result does not depend on arrival order.
    """
    schema = "product_hash_key string, product_id string, load_datetime timestamp_ntz, record_source string"
    hub = UpsertTable(warehouse, Table.HUB_PRODUCT_LIVE, schema, PRODUCT_KEY)
    keys_df = drop_null_keys(
        union_source_keys(
            PRODUCT_KEY, {ERP: products, WEB_SHOP: flatten(orders, "items")}
        ),
        PRODUCT_KEY,
    )
    normalized_df = keys_df.select(
        business_key("product_id").alias("product_id"),
        col("loaded_at").alias("load_datetime"),
        "record_source",
    )

    def build_hub_rows(df: DataFrame) -> DataFrame:
        return PRODUCT_HUB.rows(get_first_seen_keys(df, PRODUCT_KEY, [ERP, WEB_SHOP]))

    return start_foreach_batch(
        warehouse,
        hub.storage,
        normalized_df,
        lambda df, _: hub.fold(df, build_hub_rows),
        every,
    )


def stream_scd1_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available customer changes and return the SCD Type 1 dimension."""
    warehouse = Warehouse.scratch(spark)
    follow_customers(
        warehouse, FeedStreams(spark, folder).customer_records()
    ).awaitTermination()
    return warehouse.read(Table.SILVER_DIM_CUSTOMERS_LIVE).drop(*PRECEDENCE)


def stream_scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available customer changes and return the SCD Type 2 history."""
    warehouse = Warehouse.scratch(spark)
    follow_customer_history(
        warehouse, FeedStreams(spark, folder).customer_records()
    ).awaitTermination()
    return warehouse.read(Table.SILVER_CUSTOMER_HISTORY_LIVE)


def stream_vault_hub_product(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available ERP changes and orders and return the product hub."""
    warehouse = Warehouse.scratch(spark)
    streams = FeedStreams(spark, folder)
    follow_product_hub(
        warehouse, streams.product_records(), streams.orders()
    ).awaitTermination()
    return warehouse.read(Table.HUB_PRODUCT_LIVE)
