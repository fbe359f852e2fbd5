"""Point-in-time and trend reports built on dimension history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, count_distinct, expr, lag, lit, nullif

from tierhouse.functions.text import normalize_text_or_null
from tierhouse.functions.timestamps import truncate_to_month
from tierhouse.operators.history import build_monthly_snapshots, build_scd2_versions
from tierhouse.operators.joins import as_of, known
from tierhouse.operators.star import flatten
from tierhouse.plans.history.timelines import (
    CUSTOMER_HISTORY,
    CUSTOMER_LIFECYCLE,
    PRODUCT_HISTORY,
)
from tierhouse.plans.medallion.silver import build_fact_from_feeds, kept_orders
from tierhouse.plans.model import (
    CUSTOMER_KEY,
    ORDER_KEY,
    PRODUCT_KEY,
    SNAPSHOT_DATES,
    get_latest_per_delivery,
    drop_null_keys,
)
from tierhouse.sources.feeds import Feeds


def sales_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line with the customer's city at order time and current city, preserving the fact's grain."""
    feeds = Feeds(spark, folder)
    return as_of(
        build_fact_from_feeds(feeds).drop("order_item_pk"),
        CUSTOMER_HISTORY.build(feeds.customer_records()),
        CUSTOMER_KEY,
        "order_date",
        then={"version_start": "start_date", "city_at_order": "city"},
        now={"current_city": "city"},
    )


def orders_of_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders placed while the customer was deleted in the CRM, which reveal accounts the shop failed to close."""
    feeds = Feeds(spark, folder)
    lifecycle_history = build_scd2_versions(
        CUSTOMER_LIFECYCLE.states(feeds.customer_events()),
        CUSTOMER_KEY,
        ["is_deletion"],
    )
    orders = drop_null_keys(feeds.orders(), ORDER_KEY).select(*ORDER_KEY)
    candidate_orders = known(
        orders, feeds.read("crm_customer_deletions"), CUSTOMER_KEY
    ).distinct()
    as_of_columns = {"deleted_since": "start_date", "was_deleted": "is_deletion"}
    orders_with_status = as_of(
        candidate_orders,
        lifecycle_history,
        CUSTOMER_KEY,
        "order_date",
        as_of_columns,
        now={},
    )
    return orders_with_status.filter("was_deleted").select(*ORDER_KEY, "deleted_since")


def revenue_price_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per category, both at order-time prices and restated at current prices."""
    feeds = Feeds(spark, folder)
    items = flatten(
        kept_orders(feeds.orders().filter("order_date IS NOT NULL")), "items"
    )
    priced_items = as_of(
        items.select("product_id", "order_date", "quantity").filter(
            "quantity IS NOT NULL"
        ),
        PRODUCT_HISTORY.build(feeds.product_records()),
        PRODUCT_KEY,
        "order_date",
        then={"category": "category", "price_then": "price"},
        now={"price_now": "price"},
    )
    return (
        priced_items.filter("price_then IS NOT NULL AND price_now IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "category")
        .agg(
            count("*").alias("line_count"),
            expr("round(sum(quantity * price_then), 2)").alias("revenue_then"),
            expr("round(sum(quantity * price_now), 2)").alias("revenue_now"),
        )
    )


def customers_by_city_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per city at the start of each month. An empty city is treated as null."""
    states = get_latest_per_delivery(
        Feeds(spark, folder).customer_records(), CUSTOMER_KEY, ["city"], "start_date"
    )
    city_history = build_scd2_versions(
        states.withColumn("city", nullif("city", lit(""))), CUSTOMER_KEY, ["city"]
    )
    snapshots = build_monthly_snapshots(city_history, *SNAPSHOT_DATES)
    return snapshots.groupBy("snapshot_date", "city").agg(
        count("*").alias("customer_count")
    )


def customer_city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count moves and distinct customers per origin and destination city, comparing normalized city names."""
    states = get_latest_per_delivery(
        Feeds(spark, folder).customer_records(), CUSTOMER_KEY, ["city"], "loaded_at"
    )
    with_city = states.withColumn("to_city", normalize_text_or_null("city")).filter(
        "to_city IS NOT NULL"
    )
    # A customer has at most one row per delivery, so the window ordering has no ties.
    previous_city = lag("to_city").over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("loaded_at")
    )
    return (
        with_city.withColumn("from_city", previous_city)
        .filter("from_city <> to_city")
        .groupBy("from_city", "to_city")
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
    )
