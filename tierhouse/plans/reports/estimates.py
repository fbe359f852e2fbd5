"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size sketch instead of its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from tierhouse.functions.timestamps import truncate_to_month
from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.medallion.gold import sales_from_feeds
from tierhouse.plans.model import ORDER_KEY
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Limits the rank error to 0.01%.
_QUANTILE_ACCURACY = 10_000
# Limits the count error to 3.5 / 8192, or 0.04%, of the total row count.
_TRACKED_VALUES = 6_000


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each category and month."""
    dated_sales = sales.dropna(subset="order_date")
    return dated_sales.groupBy(
        "product_category", truncate_to_month("order_date").alias("order_month")
    ).agg(hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month from sketches. All-time category totals have a null month."""
    grouping_sets = [["product_category", "order_month"], ["product_category"]]
    estimate = hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate")
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(estimate)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly buyer sketches and estimate distinct buyers from them, by month and overall."""
    sketches = buyer_sketches(sales_from_feeds(Feeds(spark, folder)))
    return estimate_distinct_buyers(
        Warehouse.scratch(spark).store(Table.GOLD_BUYER_SKETCHES, sketches)
    )


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles and the exact order count for each month."""
    sales = (
        sales_from_feeds(Feeds(spark, folder))
        .dropna(subset="order_date")
        .filter("revenue IS NOT NULL")
    )
    orders = sales.groupBy(*ORDER_KEY).agg(F.sum("revenue").alias("value"))
    monthly_stats = orders.groupBy(
        truncate_to_month("order_date").alias("order_month")
    ).agg(
        count("*").alias("order_count"),
        percentile_approx(
            "value",
            [percentile / 100 for percentile in percentiles],
            _QUANTILE_ACCURACY,
        ).alias("values"),
    )
    estimates = monthly_stats.select(
        "*", posexplode("values").alias("place", "value_estimate")
    )
    percent_level = get(lit(list(percentiles)), "place").alias("percent_level")
    return estimates.select(
        "order_month", percent_level, "order_count", "value_estimate"
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers and products that make up about 1% or more of the order feed and can skew a load.

    A threshold of 0.75% on the estimated share includes every key at or above 1% and none below 0.5%.
    """
    orders = Feeds(spark, folder).read("shop_orders")
    values_by_key_type = {
        "customer": orders.select(col("customer_id").alias("value")),
        "product": orders.select(explode("items.product_id").alias("value")),
    }

    def find_hot_keys(key_type: str, values: DataFrame) -> DataFrame:
        # At most 133 values can reach 0.75%, so the top 200 is enough.
        top_k = expr(f"approx_top_k(value, 200, {_TRACKED_VALUES})")
        summary = values.dropna().agg(
            top_k.alias("top"), count("*").alias("total_count")
        )
        hot_keys = summary.select(inline("top"), "total_count").filter(
            "count >= 0.0075 * total_count"
        )
        return hot_keys.selectExpr(
            f"'{key_type}' AS key_type",
            "string(item) AS key_value",
            "count AS count_estimate",
            "total_count",
        )

    return union_by_name(
        find_hot_keys(key_type, values)
        for key_type, values in values_by_key_type.items()
    )
