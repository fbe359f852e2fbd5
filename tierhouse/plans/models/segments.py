"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    when,
)

from tierhouse.functions.timestamps import truncate_to_day
from tierhouse.plans.medallion.gold import sales_from_feeds
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds

_RFM_COLUMNS = ["recency_days", "order_count", "total_revenue"]


def customer_measures(sales: DataFrame, year: int) -> DataFrame:
    """Compute RFM metrics per customer for `year`, with recency measured from January 1 of the following year."""
    order_day = truncate_to_day("order_date")
    return (
        sales.filter(F.year(order_day) == year)
        .groupBy("customer_id")
        .agg(
            datediff(lit(date(year + 1, 1, 1)), F.max(order_day)).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            F.round(coalesce(F.sum("revenue"), lit(0.0)), 2).alias("total_revenue"),
        )
    )


def with_segments(metrics: DataFrame, segments: int) -> DataFrame:
    """Add `segment` using k-means on the standardized, log-transformed metrics. Scans `metrics` multiple times."""
    if len(metrics.take(2)) < 2:
        return metrics.withColumn("segment", lit(0))
    log_features = {f"log_{name}": _safe_log1p(name) for name in _RFM_COLUMNS}
    assembled = VectorAssembler(
        inputCols=list(log_features), outputCol="raw"
    ).transform(metrics.withColumns(log_features))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(
        k=segments, seed=1, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select(*metrics.columns, "segment")


def _safe_log1p(column: str) -> Column:
    """Return ln(1 + x), treating null, negative and non-finite values as zero."""
    value = col(column)
    return when((value > 0) & (value < math.inf), log1p(value)).otherwise(0.0)


def customer_segments(
    spark: SparkSession, folder: str, year: int = 2025, segments: int = 5
) -> DataFrame:
    """Assign each customer with sales in `year` to an RFM segment."""
    metrics = customer_measures(sales_from_feeds(Feeds(spark, folder)), year)
    return with_segments(materialize(metrics, "customer-measures"), segments)
