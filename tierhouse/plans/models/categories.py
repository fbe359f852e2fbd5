"""Predict product categories from names and prices, to impute missing values and surface likely mislabels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    log2,
    row_number,
    split,
    struct,
    transform,
    when,
)

from tierhouse.functions.text import normalize_text, normalize_text_or_null, or_empty
from tierhouse.operators.joins import lookup
from tierhouse.plans.medallion.silver import build_product_dimension
from tierhouse.plans.model import PRODUCT_KEY, drop_null_keys
from tierhouse.sources.feeds import Feeds

# Pseudo-count added to the confidence denominator so that rare features cannot get high confidence.
_CONFIDENCE_SMOOTHING = 3.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from its highest-confidence feature (a decision list; Yarowsky, ACL 1994).

    Features are the name tokens, alone and crossed with the price bucket, plus a default feature shared by all
    products. A feature's confidence is the smoothed fraction of its products in its most frequent category. Each
    product's own label is subtracted from these counts, which is equivalent to leave-one-out training and requires
    only the top two categories per feature.
    """
    tokens = array_append(split(or_empty(normalize_text("product_name")), r"\s+"), "")
    price_bucket = floor(log2("price") * 2).cast("string")
    label = normalize_text_or_null("category").alias("stated_category")
    labelled = products.select(
        "product_id", label, tokens.alias("words"), price_bucket.alias("band")
    )
    crossed_tokens = transform("words", lambda token: concat_ws(" ", token, "band"))
    features = labelled.select(
        "product_id",
        "stated_category",
        explode(array_union("words", crossed_tokens)).alias("clue"),
    )

    counts = (
        features.dropna()
        .groupBy("clue", col("stated_category").alias("category"))
        .count()
    )
    frequency_window = Window.partitionBy("clue").orderBy(desc("count"), "category")
    rules = counts.select(
        "*",
        row_number().over(frequency_window).alias("place"),
        F.sum("count").over(Window.partitionBy("clue")).alias("total"),
    ).filter("place <= 2")

    loo_count = col("count") - col("category").eqNullSafe(col("stated_category")).cast(
        "int"
    )
    loo_total = col("total") - col("stated_category").isNotNull().cast("int")
    candidate = when(
        loo_count > 0,
        struct(
            (-loo_count / (loo_total + _CONFIDENCE_SMOOTHING)).alias("doubt"),
            "category",
        ),
    )
    rules_by_product = lookup(features, rules, ["clue"], "left").groupBy(
        "product_id", "stated_category"
    )
    return rules_by_product.agg(
        F.min(candidate)["category"].alias("predicted_category")
    )


def product_category_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's stated and predicted category, plus the two coalesced as `filled_category`."""
    products = build_product_dimension(
        drop_null_keys(Feeds(spark, folder).read("erp_products"), PRODUCT_KEY)
    )
    filled_category = coalesce("stated_category", "predicted_category")
    return predict_categories(products).withColumn("filled_category", filled_category)
