"""Incrementally load new deliveries into the silver layer without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tierhouse.functions.timestamps import TimestampLike
from tierhouse.operators.joins import known, with_match_flag
from tierhouse.plans.medallion.silver import (
    FACT_COLUMNS,
    kept_orders,
    explode_order_lines,
    with_line_key,
)
from tierhouse.plans.model import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    ORDER_KEY,
    ORDER_KEY_SCHEMA,
    PRODUCT_KEY,
    drop_null_keys,
)
from tierhouse.session import settings
from tierhouse.sources.deliveries import load_pending
from tierhouse.sources.feeds import (
    CUSTOMER_SCHEMA,
    INGESTION_SCHEMA,
    PRECEDENCE,
    PRECEDENCE_SCHEMA,
    Feeds,
)
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

# Looking up non-contiguous order keys needs a long filter, which the JVM only JIT-compiles if Spark splits it into
# short methods.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def get_incremental_fact_table(warehouse: Warehouse) -> UpsertTable:
    """Return the sales fact table that is maintained by upserting order changes.

    Lines with unknown products, and a placeholder line for each order without items, are stored but hidden from
    readers. Every order therefore retains its `arrival_no`, so a stale, late-arriving record cannot restore deleted
    lines.
    """
    line_schema = (
        f"order_item_pk string, {ORDER_KEY_SCHEMA}, product_id string, quantity bigint"
    )
    schema = f"{line_schema}, {INGESTION_SCHEMA}, has_product boolean"
    return UpsertTable(
        warehouse,
        Table.SILVER_FACT_SALES_LIVE,
        schema,
        ORDER_KEY,
        "has_product",
        version="arrival_no",
    )


def upsert_orders(
    fact_table: UpsertTable, orders: DataFrame, products: DataFrame
) -> None:
    """Upsert the latest record of each order without reading the table. Records may arrive out of order.

    Each task sorts only one bucket's records, regardless of input file size or the number of shuffle partitions.
    """
    num_buckets = fact_table.warehouse.buckets(fact_table.storage)
    lines = explode_order_lines(
        kept_orders(orders.repartition(num_buckets, *ORDER_KEY)), keep_empty=True
    )
    if num_buckets > int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # A sort-merge join would sort several buckets' lines per task. A hash join holds only the task's product ids.
        products = products.hint("shuffle_hash")
    fact_table.upsert(
        with_line_key(with_match_flag(lines, products, PRODUCT_KEY, "has_product"))
    )


def load_fact(
    warehouse: Warehouse,
    orders: DataFrame,
    products: DataFrame,
    through: TimestampLike | None = None,
) -> None:
    """Merge pending order deliveries into the fact table. The result is the same as a full rebuild."""
    fact_table = get_incremental_fact_table(warehouse)
    load_pending(
        warehouse,
        fact_table.storage,
        orders,
        lambda pending: upsert_orders(fact_table, pending.rows, products),
        through,
    )


def reconcile_late_products(warehouse: Warehouse, products: DataFrame) -> None:
    """Unhide fact lines whose late-arriving product is now in `products`, without rereading the order feed."""
    fact_table = get_incremental_fact_table(warehouse)
    affected_order_keys = (
        known(fact_table.hidden(), products, PRODUCT_KEY).select(*ORDER_KEY).distinct()
    )

    def refresh_match_flag(existing: DataFrame) -> DataFrame:
        return with_match_flag(
            existing.drop("has_product"), products, PRODUCT_KEY, "has_product"
        )

    with settings(warehouse.spark, _CODEGEN_SETTINGS):
        fact_table.revise(affected_order_keys, refresh_match_flag)


def load_inferred_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    orders: DataFrame,
    through: TimestampLike | None = None,
) -> None:
    """Upsert the combined CRM records, plus an inferred member for each ordering customer not yet in the CRM feeds.

    The table stores when each source first sent an id and the precedence of the current CRM record, so the result
    does not depend on how deliveries are ordered or batched.
    """
    schema = (
        f"{CUSTOMER_SCHEMA}, is_inferred boolean, was_inferred boolean, first_seen timestamp_ntz, "
        f"first_described timestamp_ntz, first_ordered timestamp_ntz, {PRECEDENCE_SCHEMA}"
    )
    table = UpsertTable(
        warehouse, Table.SILVER_DIM_CUSTOMERS_INFERRED, schema, CUSTOMER_KEY
    )
    crm_customers = customers.select(
        *CUSTOMER_KEY,
        *CUSTOMER_ATTRIBUTES,
        *PRECEDENCE,
        "loaded_at",
        col("loaded_at").alias("first_described"),
    )
    order_customers = orders.select(
        *CUSTOMER_KEY, "loaded_at", col("loaded_at").alias("first_ordered")
    )
    combined = drop_null_keys(
        crm_customers.unionByName(order_customers, allowMissingColumns=True),
        CUSTOMER_KEY,
    )
    load_pending(
        warehouse,
        table.storage,
        combined,
        lambda pending: table.fold(pending.rows, _merge_customer_records),
        through,
    )


def _merge_customer_records(records: DataFrame) -> DataFrame:
    latest_record = F.max(struct(*PRECEDENCE, *CUSTOMER_ATTRIBUTES))
    customers = records.groupBy(*CUSTOMER_KEY).agg(
        latest_record.alias("newest"),
        *(
            F.min(column).alias(column)
            for column in ("first_described", "first_ordered")
        ),
    )
    return customers.selectExpr(
        *CUSTOMER_KEY,
        *(f"newest.{column}" for column in (*CUSTOMER_ATTRIBUTES, *PRECEDENCE)),
        "first_described IS NULL AS is_inferred",
        "first_described IS NULL OR coalesce(first_ordered < first_described, false) AS was_inferred",
        "least(first_described, first_ordered) AS first_seen",
        "first_described",
        "first_ordered",
    )


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all order deliveries and return the fact table, with the load time of each line's latest update."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    load_fact(warehouse, feeds.orders(), feeds.read("erp_products"))
    return warehouse.read(Table.SILVER_FACT_SALES_LIVE).select(
        *FACT_COLUMNS, "loaded_at"
    )


def fact_late_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table against the initial products, reconcile late-arriving products, and return the result."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    load_fact(warehouse, feeds.orders(), feeds.read("erp_products"))
    reconcile_late_products(warehouse, feeds.product_records())
    return warehouse.read(Table.SILVER_FACT_SALES_LIVE).select(*FACT_COLUMNS)


def dim_inferred_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension with inferred members for customer ids that appear only in orders."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    load_inferred_customers(warehouse, feeds.customer_records(), feeds.orders())
    customers = warehouse.read(Table.SILVER_DIM_CUSTOMERS_INFERRED)
    return customers.select(
        *CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "is_inferred", "was_inferred", "first_seen"
    )
