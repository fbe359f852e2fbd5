"""Profiling of raw source data, before any modelling or merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from tierhouse.functions.text import or_empty
from tierhouse.operators.json_shapes import profile_json_fields
from tierhouse.operators.profiling import (
    profile_columns,
    profile_keys,
    preview_rows,
    union_by_name,
)
from tierhouse.operators.star import flatten
from tierhouse.plans.model import (
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_KEY,
    ORDER_KEY,
    PRODUCT_ATTRIBUTES,
    PRODUCT_KEY,
)
from tierhouse.sources.feeds import Feeds

BUSINESS_KEYS = {
    "crm_customers": "customer_id",
    "erp_products": "product_id",
    "shop_orders": "order_id",
}


def _with_source_table(table_name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(table_name).alias("source_table"), "*")


def profile_business_key(table_name: str, records: DataFrame, key: str) -> DataFrame:
    """Return a single row of uniqueness statistics for `key`, labelled with `table_name`."""
    return _with_source_table(table_name, profile_keys(records, [key]))


def duplicate_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate business keys in each source. Nulls are treated as a single key."""
    feeds = Feeds(spark, folder)
    return union_by_name(
        profile_business_key(name, feeds.read(name), key)
        for name, key in BUSINESS_KEYS.items()
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and maximum length for each business column and order item field."""
    feeds = Feeds(spark, folder)
    orders = feeds.read("shop_orders")
    profiles = [
        (
            "crm_customers",
            profile_columns(
                feeds.read("crm_customers").select(*CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES)
            ),
        ),
        (
            "erp_products",
            profile_columns(
                feeds.read("erp_products").select(*PRODUCT_KEY, *PRODUCT_ATTRIBUTES)
            ),
        ),
        ("shop_orders", profile_columns(orders.select(*ORDER_KEY))),
        (
            "shop_orders",
            profile_columns(flatten(orders.select("items"), "items"), prefix="items."),
        ),
    ]
    return union_by_name(
        _with_source_table(name, profile) for name, profile in profiles
    )


def source_preview(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Return each source's stored column names and the business keys of its first `size` records by arrival order."""
    feeds = Feeds(spark, folder)

    def preview_source(name: str, key: str) -> DataFrame:
        records = feeds.read_as_stored(name)
        return preview_rows(
            records.select(*ARRIVAL_ORDER, key), ARRIVAL_ORDER, size
        ).select(
            "preview_position",
            "arrival_no",
            col(key).cast("string").alias("business_key"),
            lit(",".join(records.columns)).alias("column_names"),
        )

    return union_by_name(
        _with_source_table(name, preview_source(name, key))
        for name, key in BUSINESS_KEYS.items()
    )


def merge_conflict_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer IDs in each delivery that cannot be merged as is: null, duplicated or conflicting."""
    updates = Feeds(spark, folder).read("crm_customer_updates")
    attributes = struct(*map(or_empty, CUSTOMER_ATTRIBUTES))
    key_counts = updates.groupBy("loaded_at", "customer_id").agg(
        count("*").alias("row_count"),
        count_distinct(attributes).alias("distinct_states"),
    )
    problem = (
        when(col("customer_id").isNull(), "null_key")
        .when(col("distinct_states") == 1, "repeated")
        .otherwise("conflicting")
    )
    return key_counts.filter("customer_id IS NULL OR row_count > 1").withColumn(
        "problem", problem
    )


def json_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List each field and type in the order files with its count and first file, to detect schema drift."""
    lines = Feeds(spark, folder).read("shop_json_lines")
    return profile_json_fields(lines, "line_text", "file_name").withColumnRenamed(
        "first_source", "first_file"
    )
