"""Silver layer: a star schema with one row per customer, per product and per order line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.joins import known
from tierhouse.operators.star import composite_key, build_dimension, flatten
from tierhouse.plans.model import (
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    ORDER_KEY,
    PRODUCT_KEY,
    drop_null_keys,
)
from tierhouse.session import run_concurrently
from tierhouse.sources.feeds import PRECEDENCE, Feeds, union_feeds
from tierhouse.sources.warehouse import LOAD_ID, Warehouse
from tierhouse.tables import Table

FACT_COLUMNS = [
    "order_item_pk",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
]

# Ingestion metadata dropped from the dimensions. All other source columns, including new ones, are kept.
_METADATA_COLUMNS = [
    "arrival_no",
    "loaded_at",
    "changed_at",
    "feed_rank",
    "source_file",
    LOAD_ID,
]


def build_customer_dimension(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest record for each customer, with a `row_hash` of name and city for change detection."""
    return build_dimension(
        records, CUSTOMER_KEY, order_by, hashed=CUSTOMER_ATTRIBUTES
    ).drop(*_METADATA_COLUMNS)


def build_product_dimension(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest record for each product. Product ids are case- and whitespace-sensitive."""
    return build_dimension(records, PRODUCT_KEY, order_by).drop(*_METADATA_COLUMNS)


def kept_orders(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Drop records with a null `order_id` and deduplicate, keeping the latest record for each order."""
    return keep_latest(drop_null_keys(records, ["order_id"]), ORDER_KEY, order_by)


def with_line_key(lines: DataFrame) -> DataFrame:
    """Set `order_item_pk`. Recomputing it after a join lets Spark prune the column from that join's shuffle."""
    return lines.withColumn("order_item_pk", composite_key("order_id", "product_id"))


def explode_order_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode orders into one row per item. `order_item_pk` is not unique if an order lists a product twice."""
    return with_line_key(flatten(orders, "items", keep_empty))


def build_sales_fact(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Explode deduplicated orders into lines and keep those whose product exists in `products`."""
    return with_line_key(known(explode_order_lines(orders), products, PRODUCT_KEY))


def build_fact_from_feeds(feeds: Feeds) -> DataFrame:
    """Build the fact table from the full order feed and the initial product export."""
    return build_sales_fact(
        kept_orders(feeds.orders()), feeds.read("erp_products")
    ).select(*FACT_COLUMNS)


def write_star_schema(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame, fact: DataFrame
) -> None:
    """Overwrite both dimensions and the fact table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(Table.SILVER_DIM_CUSTOMERS, customers),
        lambda: warehouse.overwrite(Table.SILVER_DIM_PRODUCTS, products),
        lambda: warehouse.overwrite(
            Table.SILVER_FACT_SALES, fact.select(*FACT_COLUMNS)
        ),
    )


def orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each `order_id`, with its items still nested."""
    orders = keep_latest(
        drop_null_keys(Feeds(spark, folder).orders(), ["order_id"]),
        ["order_id"],
        ARRIVAL_ORDER,
    )
    return orders.select(*ORDER_KEY, "items")


def order_lines_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines of the deduplicated orders, before any product or customer lookup."""
    lines = explode_order_lines(kept_orders(Feeds(spark, folder).orders()))
    return lines.select("order_item_pk", *ORDER_KEY, "product_id", "quantity")


def silver_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the customer dimension from the initial export."""
    customers = build_customer_dimension(Feeds(spark, folder).read("crm_customers"))
    return Warehouse.scratch(spark).store(Table.SILVER_DIM_CUSTOMERS, customers)


def silver_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the product dimension from the initial export."""
    products = build_product_dimension(Feeds(spark, folder).read("erp_products"))
    return Warehouse.scratch(spark).store(Table.SILVER_DIM_PRODUCTS, products)


def silver_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the sales fact table from the full order feed."""
    return Warehouse.scratch(spark).store(
        Table.SILVER_FACT_SALES, build_fact_from_feeds(Feeds(spark, folder))
    )


def silver_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after the CRM's v2 export adds columns. New columns do not affect `row_hash`."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    initial_customers = feeds.read("crm_customers")
    warehouse.overwrite(
        Table.SILVER_DIM_CUSTOMERS, build_customer_dimension(initial_customers)
    )
    evolved_dimension = build_customer_dimension(
        union_feeds(initial_customers, feeds.read("crm_customers_v2")), PRECEDENCE
    )
    return warehouse.store(Table.SILVER_DIM_CUSTOMERS, evolved_dimension)
