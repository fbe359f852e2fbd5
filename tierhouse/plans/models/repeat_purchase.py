"""Predict the probability that each customer orders again within a quarter."""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from tierhouse.functions.timestamps import truncate_to_day
from tierhouse.plans.model import CUSTOMER_KEY, ORDER_KEY, drop_null_keys
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds

logger = logging.getLogger(__name__)

HORIZON_DAYS = 92
# Both cutoffs use the same lookback windows, so that features are consistent between training and scoring.
_LOOKBACK_DAYS = (30, 90, 180)
_FEATURES = ["recency", *(f"orders_{days}" for days in _LOOKBACK_DAYS)]


def predict_repeat_purchases(orders: DataFrame, cutoff: date) -> DataFrame:
    """Score customers who ordered before `cutoff`, from distinct orders, ignoring data on or after the cutoff.

    A logistic regression is trained on features as of one horizon earlier, whose labels are known by the cutoff.
    The features are order counts over the last 30, 90 and 180 days, and days since the last order, capped at a year.
    `past_orders` counts all orders before the cutoff.
    """
    order_day = truncate_to_day("order_date")
    training_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    snapshots = orders.filter(order_day < cutoff).withColumn(
        "as_of", explode(array(lit(training_cutoff), lit(cutoff)))
    )
    age_days = datediff("as_of", order_day)
    profiles = snapshots.groupBy(*CUSTOMER_KEY, "as_of").agg(
        count_if(age_days > 0).alias("past_orders"),
        F.max("order_date").alias("last_order"),
        bool_or(age_days <= 0).cast("double").alias("label"),
        sqrt(least(F.min(when(age_days > 0, age_days)), lit(365))).alias("recency"),
        *(
            log1p(count_if(age_days.between(1, days))).alias(f"orders_{days}")
            for days in _LOOKBACK_DAYS
        ),
    )
    buyer_profiles = materialize(profiles.filter("past_orders > 0"), "buyer-profiles")
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        buyer_profiles
    )
    training_set = examples.filter(col("as_of") == training_cutoff)
    scoring_set = examples.filter(col("as_of") == cutoff)
    if training_set.isEmpty():
        logger.warning(
            "No orders before %s to learn from; every buyer scores 0.5.",
            training_cutoff,
        )
        probability = lit(0.5)
    else:
        scoring_set = (
            LogisticRegression(maxIter=25, regParam=0.01, tol=1e-4)
            .fit(training_set)
            .transform(scoring_set)
        )
        probability = 1 - vector_to_array("probability")[0]
    return scoring_set.select(
        *CUSTOMER_KEY,
        "past_orders",
        "last_order",
        probability.alias("repeat_probability"),
    )


def repeat_purchase_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Return each prior buyer's probability of ordering in the quarter starting at `cutoff`."""
    orders = (
        drop_null_keys(Feeds(spark, folder).orders(), ORDER_KEY)
        .select(*ORDER_KEY)
        .distinct()
    )
    return predict_repeat_purchases(orders, cutoff)
