"""Customer dimension checks: re-identification risk in masked names, and fuzzy duplicates with different keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, length

from tierhouse.functions.text import mask_text, normalize_text, normalize_text_or_null
from tierhouse.operators.matching import find_fuzzy_matches
from tierhouse.plans.medallion.silver import build_customer_dimension
from tierhouse.plans.model import CUSTOMER_KEY, drop_null_keys
from tierhouse.sources.feeds import Feeds

# Shorter names produce too many false positives at edit distance 1.
MIN_MATCH_NAME_LENGTH = 5


def _load_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return build_customer_dimension(
        drop_null_keys(Feeds(spark, folder).read("crm_customers"), CUSTOMER_KEY)
    )


def mask_exposure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers sharing each masked name and city, and how many of their names are left fully visible."""
    masked_name = mask_text("customer_name").alias("masked_customer_name")
    is_exposed = (col("customer_name") != "") & (
        mask_text("customer_name", marker="") == col("customer_name")
    )
    return (
        _load_customer_dimension(spark, folder)
        .groupBy(masked_name, "city")
        .agg(
            count("*").alias("customer_count"),
            count_if(is_exposed).alias("fully_shown_count"),
        )
        .withColumn("is_singled_out", col("customer_count") == 1)
    )


def fuzzy_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of customers in the same city whose normalized names are within edit distance 1."""
    customers = _load_customer_dimension(spark, folder).select(
        col("customer_id").alias("id"),
        normalize_text_or_null("city").alias("block"),
        normalize_text("customer_name").alias("text"),
    )
    candidates = customers.filter(
        col("block").isNotNull() & (length("text") >= MIN_MATCH_NAME_LENGTH)
    )
    return find_fuzzy_matches(candidates).toDF(
        "customer_id_a", "customer_id_b", "name_distance"
    )
