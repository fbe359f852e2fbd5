"""Market basket analysis. A basket is the set of known products that share an order ID."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, struct

from tierhouse.operators.itemsets import find_frequent_pairs, frequent_sets
from tierhouse.plans.medallion.silver import build_fact_from_feeds
from tierhouse.session import materialize
from tierhouse.sources.feeds import Feeds


def _load_baskets(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the total number of baskets."""
    order_lines = build_fact_from_feeds(Feeds(spark, folder)).selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    basket_items = materialize(order_lines.distinct(), "baskets")
    return basket_items, basket_items.select("basket").distinct().count()


def basket_product_pairs(
    spark: SparkSession, folder: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with lift and confidence in both directions."""
    basket_items, total_baskets = _load_baskets(spark, folder)
    item = struct("item", "support")
    partner = struct(
        col("partner").alias("item"), col("partner_support").alias("support")
    )
    sorted_pair = [least(item, partner).alias("a"), greatest(item, partner).alias("b")]
    pairs = find_frequent_pairs(basket_items, min_baskets).select(*sorted_pair, "count")
    confidence = col("count") / col("a.support")
    return pairs.select(
        col("a.item").alias("product_a"),
        col("b.item").alias("product_b"),
        col("count").alias("basket_count"),
        confidence.alias("confidence_ab"),
        (col("count") / col("b.support")).alias("confidence_ba"),
        (confidence / (col("b.support") / total_baskets)).alias("lift"),
    )


def frequent_product_bundles(
    spark: SparkSession,
    folder: str,
    min_baskets: int = 5,
    inverse_min_support: int = 100_000,
) -> DataFrame:
    """Return frequent itemsets of three or four products.

    An itemset must appear in at least `min_baskets` baskets and have a support of at least 1 / `inverse_min_support`.
    """
    basket_items, total_baskets = _load_baskets(spark, folder)
    itemsets = frequent_sets(
        basket_items,
        max(min_baskets, math.ceil(total_baskets / inverse_min_support)),
        max_size=4,
    )
    bundles = itemsets.selectExpr(
        "items AS product_ids", "size(items) AS bundle_size", "count AS basket_count"
    )
    return bundles.filter("bundle_size >= 3")
