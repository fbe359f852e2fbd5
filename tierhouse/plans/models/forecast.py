"""Forecast daily unit demand per product category several weeks ahead.

The model is multiplicative: category level times day-of-week seasonality times growth. Seasonality and growth are
estimated across all categories, which keeps them stable for small ones. The full history is used, with exponentially
decaying weights. Medians and capped means make the forecast robust to outliers such as promotions and bulk orders,
which cannot be predicted from history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
)

from tierhouse.functions.timestamps import truncate_to_day, utc_timestamp_lit
from tierhouse.operators.joins import lookup
from tierhouse.operators.star import flatten
from tierhouse.plans.medallion.silver import kept_orders, build_product_dimension
from tierhouse.plans.model import PRODUCT_KEY
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds

_WEEKS_PER_QUARTER = 13


def forecast_demand(
    demand: DataFrame,
    start: date,
    days: int,
    *,
    level_half_life: float = 42,
    seasonality_half_life: float = 182,
    cap_quantile: float = 0.8,
    max_growth: float = 1.5,
) -> DataFrame:
    """Forecast `days` days from `start`, using all earlier `units` per `product_category` and `day`.

    Args:
        level_half_life: half-life in days of the weights used to estimate a category's level.
        seasonality_half_life: half-life in days of the weights used to estimate seasonality and growth.
        cap_quantile: a category's daily demand is capped at this quantile of its days with sales.
        max_growth: maximum quarterly growth or decline factor, so that a new shop's ramp-up is not over-extrapolated.
    """
    offset = col("offset")
    history = demand.withColumn("offset", datediff("day", lit(start))).filter(
        offset < 0
    )
    # Safe to broadcast: seven rows, one per weekday.
    weekday_factors = broadcast(
        _weekday_factors(history, seasonality_half_life, max_growth)
    )
    same_weekday = pmod(offset, 7) == col("weekday")
    factor = col("pattern") * F.pow("growth", offset / (7 * _WEEKS_PER_QUARTER))

    adjusted = history.join(weekday_factors, same_weekday).withColumn(
        "level", try_divide("units", factor)
    )
    level_cap = _weighted_quantile("level", cap_quantile, level_half_life).over(
        Window.partitionBy("product_category")
    )
    # Days without sales only add to the denominator: the weights since the first sale, summed as a geometric series.
    total_weight = (1 - _recency_weight(F.min(offset), level_half_life)) / (
        2 ** (1 / level_half_life) - 1
    )
    levels = (
        adjusted.withColumn("level", coalesce(least("level", level_cap), lit(0.0)))
        .groupBy("product_category")
        .agg(
            (
                F.sum(col("level") * _recency_weight(offset, level_half_life))
                / total_weight
            ).alias("level")
        )
    )
    horizon = levels.withColumn(
        "offset", explode(sequence(lit(0), lit(days - 1)))
    ).join(weekday_factors, same_weekday)
    forecast_day = date_add(lit(start), offset).alias("forecast_day")
    return horizon.select(
        "product_category",
        forecast_day,
        (col("level") * factor).alias("forecast_units"),
    )


def _recency_weight(offset: Column, half_life: float) -> Column:
    return F.pow(2.0, offset / half_life)


def _weighted_quantile(
    value: Column | str, quantile: float, half_life: float
) -> Column:
    """Return a recency-weighted quantile. Weights must be integers and are rounded up so old days still count."""
    return percentile(
        value, quantile, ceil(1e6 * _recency_weight(col("offset"), half_life))
    )


def _weekday_factors(
    history: DataFrame, half_life: float, max_growth: float
) -> DataFrame:
    """Return each `weekday` with its seasonal index `pattern` (ratio to the weekly mean) and quarterly `growth`."""
    daily_totals = history.groupBy("offset").agg(F.sum("units").alias("units"))
    weekly_means = daily_totals.groupBy(floor(col("offset") / 7).alias("week")).agg(
        (F.sum("units") / 7).alias("weekly")
    )
    prior_quarter = weekly_means.select(
        (col("week") + _WEEKS_PER_QUARTER).alias("week"),
        col("weekly").alias("quarter_before"),
    )
    daily_series = (
        weekly_means.join(prior_quarter, "week", "left")
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn("offset", 7 * col("week") + col("weekday"))
        .join(daily_totals, "offset", "left")
    )
    seasonality = _weighted_quantile(
        try_divide(coalesce("units", lit(0)), "weekly"), 0.5, half_life
    )
    growth = coalesce(
        _weighted_quantile(try_divide("weekly", "quarter_before"), 0.5, half_life),
        lit(1.0),
    )
    return daily_series.groupBy("weekday").agg(
        coalesce(seasonality, lit(1.0)).alias("pattern"),
        greatest(least(growth, lit(max_growth)), lit(1 / max_growth)).alias("growth"),
    )


def category_demand_forecast(
    spark: SparkSession, folder: str, start: date = date(2025, 12, 4), days: int = 28
) -> DataFrame:
    """Forecast units per category and day from `start`, training only on positive quantities ordered before it."""
    feeds = Feeds(spark, folder)
    items = flatten(
        kept_orders(
            feeds.orders().filter(col("order_date") < utc_timestamp_lit(start))
        ),
        "items",
    )
    products = build_product_dimension(feeds.read("erp_products")).selectExpr(
        "product_id", "category AS product_category"
    )
    demand = (
        lookup(items.filter("quantity > 0"), products.dropna(), PRODUCT_KEY)
        .groupBy("product_category", truncate_to_day("order_date").alias("day"))
        .agg(F.sum(col("quantity").cast("double")).alias("units"))
    )
    return forecast_demand(materialize(demand, "daily-demand"), start, days)
