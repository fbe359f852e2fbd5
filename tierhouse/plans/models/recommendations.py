"""Top-k product recommendations based on brand affinity and popularity.

Customers tend to repurchase brands. A product's score is proportional to the probability that it is the customer's
next purchase under a mixture model: they either pick a brand according to their purchase history and then a product
by its popularity within that brand, or pick a product by overall popularity.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    substring_index,
    when,
)

from tierhouse.functions.text import normalize_text, or_empty
from tierhouse.functions.timestamps import utc_timestamp_lit
from tierhouse.operators.joins import lookup
from tierhouse.operators.ordering import with_global_row_number
from tierhouse.operators.star import flatten
from tierhouse.plans.medallion.silver import kept_orders, build_product_dimension
from tierhouse.plans.model import CUSTOMER_KEY, PRODUCT_KEY, drop_null_keys
from tierhouse.session import materialize, shuffle_partitions
from tierhouse.sources.feeds import Feeds

# Weight of the overall popularity prior, expressed as a number of the customer's own purchases.
PRIOR_PURCHASES = 5.0
# Key of the ranking across all products. It cannot collide with a brand, because brands are uppercase.
_OVERALL_RANKING = "overall"
# Long ranking scans are split into pages of this size and distributed across tasks, to avoid skew from heavy buyers.
_PAGE_SIZE = 10_000
# Number of top buyer counts kept per ranking for early termination. Scans that pass all of them are not pruned.
_HEAD = 64


def recommend_products(purchases: DataFrame, offers: int) -> DataFrame:
    """Rank the top `offers` unpurchased products per customer, from distinct `customer_id`, `product_id`, `brand`.

    Within a brand, and across brands a customer has never bought, scores follow the popularity ranking. If a customer
    has bought n products in a ranking, only its first n + `offers` positions can be recommended, so the result is
    exact without a cross join of customers and products. Positions that score below the customer's threshold from
    `_score_thresholds` cannot be recommended and are pruned.
    """
    exploded = purchases.withColumn(
        "chart", explode(array("brand", lit(_OVERALL_RANKING)))
    )
    buyer_counts = exploded.groupBy("chart", "product_id").agg(
        count("*").alias("buyers")
    )
    sort_columns = ["chart", "unpopularity", "product_id"]
    ranked_products = with_global_row_number(
        buyer_counts.withColumn("unpopularity", -col("buyers")), sort_columns, "place"
    )
    ranking_stats = ranked_products.groupBy("chart").agg(
        F.min("place").alias("top"),
        F.max("place").alias("bottom"),
        F.sum("buyers").alias("chart_buyers"),
    )
    total_purchases = (
        ranking_stats.filter(col("chart") == _OVERALL_RANKING)
        .select("chart_buyers")
        .scalar()
    )
    purchase_counts = exploded.groupBy("customer_id", "chart").agg(
        count("*").alias("owned")
    )
    brand_affinity = when(col("chart") == _OVERALL_RANKING, 0.0).otherwise(
        col("owned") / col("chart_buyers")
    )
    top_products = lookup(ranked_products, ranking_stats, ["chart"]).filter(
        col("place") < col("top") + _HEAD
    )
    top_counts = sort_array(collect_list("buyers"), asc=False).alias("head")
    ranking_heads = materialize(
        top_products.groupBy(*ranking_stats.columns).agg(top_counts), "chart-heads"
    )

    def with_weight(df: DataFrame) -> DataFrame:
        return lookup(df, ranking_heads, ["chart"]).withColumn(
            "weight", brand_affinity + PRIOR_PURCHASES / total_purchases
        )

    qualifying_count = size(
        F.filter(
            "head", lambda buyers: col("weight") * buyers >= coalesce("bar", lit(0.0))
        )
    )
    scan_length = least(
        col("owned") + offers, when(qualifying_count < _HEAD, qualifying_count)
    )
    scan_ranges = (
        with_weight(
            lookup(
                purchase_counts,
                _score_thresholds(with_weight(purchase_counts), offers),
                CUSTOMER_KEY,
                "left",
            )
        )
        .select(
            "customer_id",
            "weight",
            least("bottom", col("top") + scan_length - 1).alias("last"),
            "top",
        )
        .filter(col("last") >= col("top"))
    )
    # A page is only a few bytes until exploded, so set the partition count explicitly instead of letting Spark size it.
    num_partitions = shuffle_partitions(purchases.sparkSession)
    page_starts = explode(sequence("top", "last", lit(_PAGE_SIZE)))
    pages = scan_ranges.withColumn("first", page_starts).repartition(
        num_partitions, "customer_id", "first"
    )
    candidates = pages.withColumn(
        "place",
        explode(sequence("first", least("last", col("first") + _PAGE_SIZE - 1))),
    )
    scores = (
        lookup(candidates, ranked_products, ["place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("weight") * col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return scores.select("customer_id", rank.alias("offer_rank"), "product_id").filter(
        col("offer_rank") <= offers
    )


def _score_thresholds(customer_rankings: DataFrame, offers: int) -> DataFrame:
    """Return a lower bound, `bar`, on the score of each customer's top `offers` unpurchased products.

    If a customer has bought n products of a brand, its j-th best unpurchased product scores at least as high as
    position n + j. Brands are disjoint, so the scores at those positions can be pooled. Customers whose brands yield
    fewer than `offers` such scores get no row.
    """
    min_buyer_counts = F.slice(
        "head", least("owned", lit(_HEAD)).cast("int") + 1, offers
    ).alias("assured")
    brand_rankings = customer_rankings.filter(col("chart") != _OVERALL_RANKING).select(
        "customer_id", "weight", min_buyer_counts
    )
    buyer_counts = brand_rankings.repartition("customer_id").withColumn(
        "buyers", explode("assured")
    )
    scores = buyer_counts.select(
        "customer_id", (col("weight") * col("buyers")).alias("bar")
    )
    rank = row_number().over(Window.partitionBy("customer_id").orderBy(desc("bar")))
    return scores.withColumn("rank", rank).filter(col("rank") == offers).drop("rank")


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 10, 1), offers: int = 10
) -> DataFrame:
    """Rank recommendations for customers who ordered before `cutoff`. Brand is the first word of the product name."""
    feeds = Feeds(spark, folder)
    orders = kept_orders(
        drop_null_keys(feeds.orders(), CUSTOMER_KEY).filter(
            col("order_date") < utc_timestamp_lit(cutoff)
        )
    )
    brand = or_empty(substring_index(normalize_text("product_name"), " ", 1)).alias(
        "brand"
    )
    product_brands = build_product_dimension(feeds.read("erp_products")).select(
        "product_id", brand
    )
    purchases = flatten(orders, "items").select("customer_id", "product_id").distinct()
    return recommend_products(
        materialize(lookup(purchases, product_brands, PRODUCT_KEY), "purchases"), offers
    )
