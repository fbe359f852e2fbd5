"""Customer value and retention reports. Each customer's sales are reduced to distinct days or months before sorting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    get,
    sort_array,
    transform,
)

from tierhouse.functions.timestamps import truncate_to_day, truncate_to_month
from tierhouse.plans.medallion.gold import sales_from_feeds
from tierhouse.sources.feeds import Feeds


def customer_value(sales: DataFrame) -> DataFrame:
    """Aggregate sales per customer. Sales with a null date count toward orders and revenue, but not date metrics."""
    customers = sales.groupBy("customer_id", "masked_customer_name").agg(
        count_distinct("order_id").alias("order_count"),
        F.round(F.sum("revenue"), 2).alias("total_revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        # The set is bounded by the number of calendar days and is partially aggregated before the shuffle.
        sort_array(collect_set(truncate_to_day("order_date"))).alias("days"),
    )
    gaps = transform("days", lambda day, index: datediff(get("days", index + 1), day))
    return customers.withColumn("longest_gap_days", array_max(gaps)).drop("days")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention per cohort (first purchase month) for each month in which it has active customers."""
    active_months = (
        sales.dropna(subset="order_date")
        .select("customer_id", truncate_to_month("order_date").alias("month"))
        .distinct()
    )
    cohort_activity = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_later = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohorts = cohort_activity.groupBy(
        "cohort_month", months_later.alias("months_later")
    ).agg(count("*").alias("active_customers"))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_later")
    )
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def gold_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, revenue, first and last order time, and longest gap between order days."""
    return customer_value(sales_from_feeds(Feeds(spark, folder)))


def gold_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each monthly cohort of first-time buyers that purchases in each subsequent month."""
    return cohort_retention(sales_from_feeds(Feeds(spark, folder)))
