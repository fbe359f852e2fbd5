"""Detect orders that are outliers for their customer, so they can be reviewed before they reach reports."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from tierhouse.operators.joins import lookup
from tierhouse.plans.medallion.gold import sales_from_feeds
from tierhouse.plans.model import CUSTOMER_KEY, ORDER_KEY
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds

# Maps each reported `reason` to the metric column it scores.
_METRIC_COLUMNS = {
    "quantity": "largest_quantity",
    "value": "order_value",
    "basket_size": "line_count",
}
# Weight of the global prior, expressed as a number of the customer's own orders.
_PRIOR_ORDERS = 10
# Floor on the log-scale standard deviation. Without it, one extra unit could flag a very consistent customer.
_MIN_STDDEV = 0.35


def order_measures(sales: DataFrame) -> DataFrame:
    """Compute each order's line count, largest absolute quantity and total value."""
    return sales.groupBy(*ORDER_KEY).agg(
        count("*").alias("line_count"),
        F.max(F.abs("quantity")).alias("largest_quantity"),
        F.round(F.sum("revenue"), 2).alias("order_value"),
    )


def score_orders(orders: DataFrame, threshold: float) -> DataFrame:
    """Add each order's highest z-score above its customer's baseline, an outlier flag and the triggering metric.

    The baseline is the mean and standard deviation of the log metric over the customer's other orders, shrunk toward
    the global statistics so that a first order can also be scored. Leaving the order out prevents an outlier from
    inflating its own baseline.
    """
    abs_metrics = {name: F.abs(column) for name, column in _METRIC_COLUMNS.items()}
    log_metrics = {
        name: when(value < math.inf, log1p(value))
        for name, value in abs_metrics.items()
    }
    global_stats = orders.agg(
        *(agg_fn(log) for log in log_metrics.values() for agg_fn in (avg, var_pop))
    ).first()
    customer_stats = orders.groupBy(*CUSTOMER_KEY).agg(
        *(
            struct(
                count(log).alias("n"),
                F.sum(log).alias("sum"),
                F.sum(log * log).alias("squares"),
            ).alias(name)
            for name, log in log_metrics.items()
        )
    )

    def score_metric(name: str, global_mean: float, global_variance: float) -> Column:
        log, stats = log_metrics[name], col(name)
        weight = stats["n"] - 1 + _PRIOR_ORDERS
        mean = (stats["sum"] - log + _PRIOR_ORDERS * global_mean) / weight
        mean_square = (
            stats["squares"]
            - log * log
            + _PRIOR_ORDERS * (global_variance + global_mean**2)
        ) / weight
        stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_STDDEV**2)))
        return struct(
            greatest((log - mean) / stddev, lit(0.0)).alias("score"),
            lit(name).alias("reason"),
        )

    max_score = greatest(
        *(
            score_metric(
                name, global_stats[2 * i] or 0.0, global_stats[2 * i + 1] or 0.0
            )
            for i, name in enumerate(log_metrics)
        )
    )
    is_unusual = col("worst.score") >= threshold
    return (
        lookup(orders, customer_stats, CUSTOMER_KEY)
        .withColumn("worst", max_score)
        .select(
            *orders.columns,
            F.round("worst.score", 3).alias("unusual_score"),
            is_unusual.alias("is_unusual"),
            when(is_unusual, col("worst.reason")).alias("reason"),
        )
    )


def unusual_order_scores(
    spark: SparkSession, folder: str, threshold: float = 4.0
) -> DataFrame:
    """Score each gold-layer order by how far its quantity, value or basket size exceeds the customer's baseline."""
    orders = materialize(
        order_measures(sales_from_feeds(Feeds(spark, folder))), "order-measures"
    )
    return score_orders(orders, threshold)
