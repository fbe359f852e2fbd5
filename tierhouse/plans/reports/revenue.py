"""Revenue reports by category, city, day and product. Window functions run on aggregates, never on raw sales lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from tierhouse.functions.timestamps import truncate_to_day, truncate_to_month
from tierhouse.plans.medallion.gold import sales_from_feeds
from tierhouse.sources.feeds import Feeds

# Indexed by `grouping_id` over category and city.
_GROUPING_LEVELS = ["category_city", "category", "city", "total"]


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Cube sales by category and city. `grouping_level` distinguishes subtotal nulls from nulls in the data."""
    dimensions = ["product_category", "delivery_city"]
    sums = [F.sum(name).alias(name) for name in ("quantity", "revenue")]
    order_window = Window.partitionBy("order_id")

    def is_first_occurrence(column: str) -> Column:
        # Wrap the column in a struct so that null compares like any other value.
        return (
            ~lag(struct(column))
            .over(order_window.orderBy(column))
            .eqNullSafe(struct(column))
        )

    # The cube duplicates every input row per grouping level. Flagging one row per order in each group makes the
    # distinct order counts additive, so only the pre-aggregated category and city totals are duplicated.
    first_row_flags = [
        lit(True),
        *map(is_first_occurrence, dimensions),
        row_number().over(order_window.orderBy(dimensions[0])) == 1,
    ]
    orders = (
        sales.groupBy("order_id", *dimensions)
        .agg(*sums)
        .withColumns(dict(zip(_GROUPING_LEVELS, first_row_flags)))
    )
    order_counts = [
        count(when(col(name), col("order_id"))).alias(name) for name in _GROUPING_LEVELS
    ]
    totals = orders.groupBy(*dimensions).agg(*sums, *order_counts)
    level_index = grouping_id().cast("int")
    cube = totals.cube(*dimensions).agg(
        get(lit(_GROUPING_LEVELS), level_index).alias("grouping_level"),
        get(array(*map(F.sum, _GROUPING_LEVELS)), level_index).alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        F.round(F.sum("revenue"), 2).alias("total_revenue"),
    )
    return cube.select(
        "grouping_level", *dimensions, "order_count", "units_sold", "total_revenue"
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    """Return one row per category and day with non-null revenue. Missing days count as zero in the running totals."""
    daily_totals = (
        sales.filter("order_date IS NOT NULL AND revenue IS NOT NULL")
        .groupBy("product_category", truncate_to_day("order_date").alias("order_day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    rolling_7d_window = (
        Window.partitionBy("product_category")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("product_category", year("order_day")).orderBy(
        "order_day"
    )
    return daily_totals.select(
        "product_category",
        "order_day",
        F.round("revenue", 2).alias("daily_revenue"),
        F.round(F.sum("revenue").over(rolling_7d_window), 2).alias("revenue_7d"),
        F.round(F.sum("revenue").over(ytd_window), 2).alias("revenue_ytd"),
    )


def top_products(sales: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` products by units sold per month and category. Each task shuffles only its local top N."""
    product_units = (
        sales.dropna(subset=["order_date", "quantity"])
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            "product_category",
            "product_id",
            "product_name",
        )
        .agg(F.sum("quantity").alias("units_sold"))
    )
    rank_window = Window.partitionBy("order_month", "product_category").orderBy(
        desc("units_sold"), "product_id"
    )
    ranked = product_units.withColumn(
        "sales_rank", row_number().over(rank_window)
    ).filter(col("sales_rank") <= places)
    return ranked.select(
        "order_month",
        "product_category",
        "sales_rank",
        "product_id",
        "product_name",
        "units_sold",
    )


def gold_revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, units and revenue by product category and delivery city, with all subtotals."""
    return revenue_cube(sales_from_feeds(Feeds(spark, folder)))


def gold_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, rolling seven-calendar-day and year-to-date revenue for each category."""
    return daily_trend(sales_from_feeds(Feeds(spark, folder)))


def gold_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products for each category and month."""
    return top_products(sales_from_feeds(Feeds(spark, folder)))
