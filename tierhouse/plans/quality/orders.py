"""Order quality checks from bronze to gold: duplicates, late arrivals, rejected lines and grain violations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from tierhouse.functions.timestamps import (
    TimestampLike,
    truncate_to_day,
    utc_timestamp_lit,
)
from tierhouse.operators.dedupe import keep_earliest
from tierhouse.operators.joins import known, lookup, with_match_flag
from tierhouse.operators.profiling import diff_by_key
from tierhouse.operators.star import composite_key
from tierhouse.plans.medallion.silver import (
    build_fact_from_feeds,
    kept_orders,
    build_sales_fact,
)
from tierhouse.plans.model import (
    ARRIVAL_ORDER,
    CUSTOMER_KEY,
    ORDER_KEY,
    PRODUCT_KEY,
    drop_null_keys,
)
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table


def validate_order_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line of the deduplicated `orders` with its first rejection `reason`, or null if it is valid.

    An order without items produces one row.
    """
    flagged_orders = with_match_flag(orders, customers, CUSTOMER_KEY, "has_customer")
    items = flagged_orders.select(
        *ORDER_KEY,
        "loaded_at",
        "has_customer",
        posexplode_outer("items").alias("place", "item")
    )
    lines = with_match_flag(
        items.select("*", "item.*"), products, PRODUCT_KEY, "has_product"
    )
    reason = expr("""CASE WHEN place IS NULL THEN 'no_items'
                WHEN product_id IS NULL THEN 'null_product'
                WHEN NOT has_product THEN 'unknown_product'
                WHEN customer_id IS NULL THEN 'null_customer'
                WHEN NOT has_customer THEN 'unknown_customer' END""")
    return lines.select(
        *ORDER_KEY, "product_id", "quantity", reason.alias("reason"), "loaded_at"
    )


def _validate_feed_order_lines(feeds: Feeds) -> DataFrame:
    return validate_order_lines(
        kept_orders(feeds.orders()),
        feeds.read("crm_customers"),
        feeds.read("erp_products"),
    )


def rejected_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines that the fact table or serving view would silently drop, with the rejection reason."""
    rejected = (
        _validate_feed_order_lines(Feeds(spark, folder))
        .filter("reason IS NOT NULL")
        .drop("loaded_at")
    )
    return Warehouse.scratch(spark).store(Table.QUARANTINE_ORDER_LINES, rejected)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile item counts per delivery: ingested into bronze, dropped by each rule, and served in gold."""
    feeds = Feeds(spark, folder)
    item_count = coalesce(array_size("items"), lit(0))
    bronze_counts = (
        feeds.orders()
        .groupBy("loaded_at")
        .agg(
            count("*").alias("bronze_rows"),
            F.sum(item_count).alias("bronze_items"),
            F.sum(when(col("order_id").isNull(), item_count).otherwise(0)).alias(
                "dropped_no_order_id"
            ),
        )
    )
    reason = col("reason")
    outcome_counts = (
        _validate_feed_order_lines(feeds)
        .groupBy("loaded_at")
        .agg(
            count_if(reason.endswith("_product")).alias("dropped_product"),
            count_if(reason.endswith("_customer")).alias("dropped_customer"),
            count_if(reason.isNull()).alias("served_items"),
        )
    )
    outcome_columns = outcome_counts.columns[1:]
    duplicate_count = expr(
        " - ".join(["bronze_items", "dropped_no_order_id", *outcome_columns])
    )
    joined = bronze_counts.join(outcome_counts, "loaded_at", "left").fillna(
        0, outcome_columns
    )
    return joined.select(
        *bronze_counts.columns,
        duplicate_count.alias("dropped_duplicate"),
        *outcome_columns
    )


def order_resend_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each duplicated order ID and whether its records conflict on customer, order date or items."""

    def has_conflict(column: str) -> Column:
        # Wrap in a struct so that min and max compare nulls instead of ignoring them.
        return F.min(struct(column)) != F.max(struct(column))

    orders = drop_null_keys(Feeds(spark, folder).orders(), ["order_id"])
    duplicate_ids = (
        orders.groupBy("order_id")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    return (
        lookup(orders, duplicate_ids, ["order_id"])
        .groupBy("order_id", "row_count")
        .agg(
            count_distinct("loaded_at").alias("delivery_count"),
            has_conflict("customer_id").alias("customer_differs"),
            has_conflict("order_date").alias("date_differs"),
            has_conflict("items").alias("items_differ"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def order_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of days from order date to first arrival, for sizing a load's lookback window."""
    orders = drop_null_keys(Feeds(spark, folder).orders(), ["order_id"])
    first_arrivals = keep_earliest(
        orders.select("order_id", "order_date", "loaded_at", *ARRIVAL_ORDER),
        ["order_id"],
        ARRIVAL_ORDER,
    )
    delay = datediff(truncate_to_day("loaded_at"), truncate_to_day("order_date"))
    delay_counts = first_arrivals.groupBy(delay.alias("delay_days")).agg(
        count("*").alias("order_count")
    )
    # The window partitions stay small: one row per distinct delay.
    window = Window.partitionBy(col("delay_days").isNull())
    cumulative_share = F.sum("order_count").over(window.orderBy("delay_days")) / F.sum(
        "order_count"
    ).over(window)
    return delay_counts.withColumn(
        "cumulative_share", when(col("delay_days").isNotNull(), cumulative_share)
    )


def fact_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each duplicate `order_item_pk` in the fact and its cause: a repeated item, a reused order ID or both."""
    grain = ["order_id", "product_id"]
    # Repartition to avoid skew: the fact is partitioned by product, so all of a best seller's lines are in one task.
    lines = build_fact_from_feeds(Feeds(spark, folder)).repartition(*grain)
    # Nearly every key is unique. A sort-based window filters those out, so only duplicates reach the hash aggregation.
    duplicate_lines = lines.withColumn(
        "lines", count("*").over(Window.partitionBy(*grain))
    ).filter("lines > 1")
    duplicate_keys = duplicate_lines.groupBy(*grain).agg(
        count("*").alias("line_count"),
        count_distinct(struct("customer_id", "order_date")).alias("order_versions"),
    )
    cause = (
        when(col("order_versions") == 1, "repeated_item")
        .when(col("order_versions") == col("line_count"), "conflicting_orders")
        .otherwise("both")
    )
    primary_key = composite_key(*grain).alias("order_item_pk")
    return duplicate_keys.select(
        primary_key, "line_count", "order_versions", cause.alias("cause")
    )


def fact_snapshot_diff(
    spark: SparkSession, folder: str, cutoff: TimestampLike = datetime(2025, 12, 1)
) -> DataFrame:
    """Return the line keys added, removed or changed relative to the fact built from deliveries before `cutoff`."""
    feeds = Feeds(spark, folder)
    orders = feeds.orders()
    products = feeds.read("erp_products")
    is_before_cutoff = col("loaded_at") < utc_timestamp_lit(cutoff)
    # Only order IDs delivered on or after the cutoff can differ, so build both snapshots for those alone.
    affected_orders = materialize(
        known(orders, orders.filter(~is_before_cutoff), ["order_id"]), "resent-orders"
    )

    def build_snapshot(records: DataFrame) -> DataFrame:
        return build_sales_fact(kept_orders(records), products).select(
            *ORDER_KEY, "product_id", "quantity"
        )

    return diff_by_key(
        build_snapshot(affected_orders.filter(is_before_cutoff)),
        build_snapshot(affected_orders),
        ["order_id", "product_id"],
        "quantity",
    )
