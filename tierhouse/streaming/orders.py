"""Streaming queries that update tables from the order stream. See `start_foreach_batch` for the `every` trigger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tierhouse.operators.joins import known, lookup, find_orphans
from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.medallion.incremental import (
    get_incremental_fact_table,
    upsert_orders,
)
from tierhouse.plans.medallion.silver import FACT_COLUMNS, kept_orders
from tierhouse.plans.model import (
    CUSTOMER_KEY,
    ORDER_KEY,
    ORDER_KEY_SCHEMA,
    drop_null_keys,
)
from tierhouse.session import cached
from tierhouse.sources.feeds import ITEMS_SCHEMA, Feeds, FeedStreams
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.runner import start_foreach_batch
from tierhouse.tables import Table

_HELD_ORDER_KEY = ["order_id", "customer_id"]


def follow_unique_orders(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated orders, regardless of how late a duplicate arrives."""
    schema = f"{ORDER_KEY_SCHEMA}, {ITEMS_SCHEMA}, arrival_no bigint"
    unique_orders_table = UpsertTable(
        warehouse, Table.SILVER_UNIQUE_ORDERS, schema, ORDER_KEY
    )

    def insert_new_orders(batch_df: DataFrame, _: str) -> None:
        unique_orders_table.insert_new(kept_orders(batch_df))

    return start_foreach_batch(
        warehouse,
        unique_orders_table.storage,
        orders.drop("loaded_at"),
        insert_new_orders,
        every,
    )


def follow_fact(
    warehouse: Warehouse,
    orders: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts orders into the fact table, with the same result as the nightly `load_fact`."""
    fact_table = get_incremental_fact_table(warehouse)
    return start_foreach_batch(
        warehouse,
        fact_table.storage,
        orders,
        lambda batch_df, _: upsert_orders(fact_table, batch_df, products),
        every,
    )


def follow_held_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    updates: DataFrame,
    customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that holds orders with no match in `customers` until the customer arrives on the CRM stream.

    Both streams feed one query and only the earliest load timestamps are kept, so the result does not depend on how
    the streams interleave.
    """
    arrivals_schema = "customer_id bigint, customer_loaded_at timestamp_ntz"
    held_orders_schema = (
        "order_id bigint, customer_id bigint, order_loaded_at timestamp_ntz, customer_loaded_at timestamp_ntz, "
        "hold_status string"
    )
    arrivals_table = UpsertTable(
        warehouse, Table.SILVER_CUSTOMER_ARRIVALS, arrivals_schema, CUSTOMER_KEY
    )
    held_orders_table = UpsertTable(
        warehouse, Table.SILVER_HELD_ORDERS, held_orders_schema, _HELD_ORDER_KEY
    )
    order_events = drop_null_keys(orders, _HELD_ORDER_KEY).select(
        *_HELD_ORDER_KEY, col("loaded_at").alias("order_loaded_at")
    )
    customer_events = drop_null_keys(updates, CUSTOMER_KEY).select(
        *CUSTOMER_KEY, col("loaded_at").alias("customer_loaded_at")
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(
            find_orphans(batch_df, customers, CUSTOMER_KEY)
        ) as unmatched_events:
            new_customers = unmatched_events.filter("order_id IS NULL")
            unmatched_orders = unmatched_events.filter("order_id IS NOT NULL")
            arrivals_table.fold(new_customers, _first_customer_arrivals)
            affected_orders = _first_order_arrivals(
                union_by_name(
                    [
                        unmatched_orders,
                        known(held_orders_table.read(), new_customers, CUSTOMER_KEY),
                    ]
                )
            )
            with held_orders_table.stored_rows(
                affected_orders, ["order_loaded_at"]
            ) as existing_orders:
                orders_with_arrivals = lookup(
                    _first_order_arrivals(
                        union_by_name([affected_orders, existing_orders])
                    ),
                    arrivals_table.read(),
                    CUSTOMER_KEY,
                    "left",
                )
                held_orders_table.upsert(
                    orders_with_arrivals.withColumn("hold_status", _hold_status())
                )

    return start_foreach_batch(
        warehouse,
        held_orders_table.storage,
        union_by_name([order_events, customer_events]),
        process_batch,
        every,
    )


def _first_customer_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CUSTOMER_KEY).agg(
        F.min("customer_loaded_at").alias("customer_loaded_at")
    )


def _first_order_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HELD_ORDER_KEY).agg(
        F.min("order_loaded_at").alias("order_loaded_at")
    )


def _hold_status() -> Column:
    customer_loaded_at = col("customer_loaded_at")
    return (
        when(customer_loaded_at.isNull(), "waiting")
        .when(customer_loaded_at > col("order_loaded_at"), "released")
        .otherwise("not_held")
    )


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available orders and return them deduplicated."""
    warehouse = Warehouse.scratch(spark)
    follow_unique_orders(
        warehouse, FeedStreams(spark, folder).orders()
    ).awaitTermination()
    return warehouse.read(Table.SILVER_UNIQUE_ORDERS)


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available orders and return the sales fact table."""
    warehouse = Warehouse.scratch(spark)
    products = Feeds(spark, folder).read("erp_products")
    follow_fact(
        warehouse, FeedStreams(spark, folder).orders(), products
    ).awaitTermination()
    return warehouse.read(Table.SILVER_FACT_SALES_LIVE).select(*FACT_COLUMNS)


def stream_orders_await_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose customer is missing from the initial export, marked `waiting`, `released` or `not_held`."""
    warehouse = Warehouse.scratch(spark)
    streams = FeedStreams(spark, folder)
    customers = Feeds(spark, folder).read("crm_customers")
    follow_held_orders(
        warehouse, streams.orders(), streams.read("crm_customer_updates"), customers
    ).awaitTermination()
    return warehouse.read(Table.SILVER_HELD_ORDERS)
