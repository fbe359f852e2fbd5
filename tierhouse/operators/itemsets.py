"""Exact frequent itemset mining over baskets, extending itemsets one item at a time.

The membership table has one row per `prefix`, `basket` and `item`: the basket contains the prefix and the item, and
that itemset is frequent, occurring in `support` baskets. Only frequent itemsets are extended, and only with items of
higher support (ties broken by item), so the most popular items come last and cause no fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from tierhouse.operators.joins import TILE_ROWS, lookup, tiled_inner_join
from tierhouse.operators.profiling import union_by_name
from tierhouse.session import materialize

# Baskets with up to this many frequent items generate their pairs directly, without prefix filtering.
MAX_SMALL_BASKET_SIZE = 32
# Each item defers `min_count // 2` baskets, clamped to these limits. Up to the upper limit, Spark applies the rank
# filter before the shuffle. The number affects only performance, never the result.
_FEWEST_SET_ASIDE, _MOST_SET_ASIDE = 4, 100

_GROUP_KEYS = ["basket", "prefix"]
_PAIR_KEYS = ["prefix", "item", "partner"]


def find_frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return `item`/`partner` pairs in at least `min_count` baskets, with their `count` and each item's support.

    `basket_items` must have distinct `basket` and `item` rows, and is read more than once. Pairs far outnumber items,
    so they are counted by integer id, and items and supports are joined back only to the frequent ones.
    """
    supports = _count_item_support(basket_items, min_count)
    # Materialize so that item ids are stable across lookups and task retries.
    indexed_items = materialize(
        supports.withColumn("number", monotonically_increasing_id()), "item-numbers"
    )
    frequent_pairs = _PairGenerator(
        _filter_frequent_items(basket_items, min_count, indexed_items), min_count
    ).frequent()
    id_pairs = frequent_pairs.selectExpr(
        "item AS number", "partner AS partner_number", "count"
    )
    partners = indexed_items.selectExpr(
        "number AS partner_number", "item AS partner", "support AS partner_support"
    )
    decoded_pairs = lookup(
        lookup(id_pairs, indexed_items, ["number"]), partners, ["partner_number"]
    )
    return decoded_pairs.select(
        "item", "support", "partner", "partner_support", "count"
    )


def frequent_sets(basket_items: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return itemsets of size 2 to `max_size` in at least `min_count` baskets, as sorted `items` with their `count`."""
    members = _filter_frequent_items(basket_items, min_count)
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        pair_generator = _PairGenerator(members, min_count)
        frequent_pairs = pair_generator.frequent()
        if size < max_size:
            frequent_pairs = materialize(frequent_pairs, "frequent-sets")
            extended = pair_generator.baskets_of(frequent_pairs).select(
                array_append("prefix", col("item")).alias("prefix"),
                "basket",
                col("partner").alias("item"),
                col("count").alias("support"),
            )
            members = materialize(extended, "set-members")
        items = sort_array(concat("prefix", array("item", "partner")))
        itemsets_by_size.append(frequent_pairs.select(items.alias("items"), "count"))
    return union_by_name(itemsets_by_size)


def _count_item_support(basket_items: DataFrame, min_count: int) -> DataFrame:
    return (
        basket_items.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_count)
    )


def _filter_frequent_items(
    basket_items: DataFrame, min_count: int, indexed_items: DataFrame | None = None
) -> DataFrame:
    """Build the initial membership table. If `indexed_items` is given, items are replaced by their `number`."""
    supports, item_col = (
        (_count_item_support(basket_items, min_count), "item")
        if indexed_items is None
        else (indexed_items, "number")
    )
    empty_prefix = F.slice(array(item_col), 1, 0).alias("prefix")
    members = lookup(basket_items, supports, ["item"]).select(
        empty_prefix, "basket", col(item_col).alias("item"), "support"
    )
    return materialize(members, "set-members")


class _PairGenerator:
    """Generate item pairs within each basket, covering all occurrences of every pair that can reach `min_count`.

    Large baskets are pruned with prefix filtering (Chaudhuri et al., ICDE 2006). Each item defers its k largest
    baskets, with k below `min_count`, so a pair is undercounted by at most the k largest baskets it occurs in. The
    remaining baskets generate candidate pairs whose count is within k of `min_count`, and the deferred baskets are
    used only to verify those candidates. A basket containing the whole catalogue therefore generates no candidates.
    If there are too many huge baskets to defer, a tiled join spreads their pairs across tasks.
    """

    def __init__(self, members: DataFrame, min_count: int):
        basket_sizes = members.groupBy(*_GROUP_KEYS).agg(count("*").alias("size"))
        large_baskets = materialize(
            basket_sizes.filter(col("size") > MAX_SMALL_BASKET_SIZE), "large-sizes"
        )
        size_window = Window.partitionBy("prefix", "item").orderBy(
            desc("size"), desc("basket")
        )
        max_deferred = min(
            max(min_count // 2, _FEWEST_SET_ASIDE), _MOST_SET_ASIDE, min_count - 1
        )
        self.min_count = min_count
        self.min_direct_count = min_count - max_deferred
        self.in_large = materialize(
            lookup(members, large_baskets, _GROUP_KEYS), "large-baskets"
        )
        max_basket_size = large_baskets.agg(F.max("size")).first()[0] or 0
        self.has_large = max_basket_size > 0
        self.set_aside = (
            self.in_large.withColumn("place", row_number().over(size_window))
            .filter(col("place") <= max_deferred)
            .select(*_GROUP_KEYS, "item")
        )
        direct_members = (
            members.join(self.set_aside, [*_GROUP_KEYS, "item"], "left_anti")
            if self.has_large
            else members
        )
        if max_basket_size > TILE_ROWS:
            direct_members = lookup(
                direct_members,
                large_baskets.filter(col("size") > TILE_ROWS),
                _GROUP_KEYS,
                "left",
            )
        self.direct = _generate_pairs(direct_members)

    def frequent(self) -> DataFrame:
        """Return the pairs that occur in at least `min_count` baskets, with their `count`."""
        counts = self.direct.groupBy(*_PAIR_KEYS).count()
        is_frequent = col("count") >= self.min_count
        if not self.has_large:
            return counts.filter(is_frequent)
        # Materialize to avoid regenerating the pairs for each downstream consumer.
        candidates = materialize(
            counts.filter(col("count") >= self.min_direct_count), "proposed-pairs"
        )
        total_counts = (
            self._set_aside_with(candidates)
            .groupBy(*_PAIR_KEYS)
            .agg((F.max("count") + count("*")).alias("count"))
        )
        return (
            candidates.unionByName(total_counts)
            .filter(is_frequent)
            .groupBy(*_PAIR_KEYS)
            .agg(F.max("count").alias("count"))
        )

    def baskets_of(self, pairs: DataFrame) -> DataFrame:
        """Return one row for each of `pairs` and each basket that contains it."""
        direct_matches = lookup(self.direct, pairs, _PAIR_KEYS)
        return (
            direct_matches.unionByName(self._set_aside_with(pairs))
            if self.has_large
            else direct_matches
        )

    def _set_aside_with(self, pairs: DataFrame) -> DataFrame:
        """Return the occurrences of `pairs` in baskets deferred by either of their items."""

        def verify_candidates(deferred_col: str, other_col: str) -> DataFrame:
            candidates = lookup(
                pairs,
                self.set_aside.withColumnRenamed("item", deferred_col),
                ["prefix", deferred_col],
            )
            large_basket_items = self.in_large.select(
                *_GROUP_KEYS, col("item").alias(other_col)
            )
            return candidates.join(
                large_basket_items, [*_GROUP_KEYS, other_col], "left_semi"
            )

        return (
            verify_candidates("item", "partner")
            .unionByName(verify_candidates("partner", "item"))
            .distinct()
        )


def _generate_pairs(members: DataFrame) -> DataFrame:
    is_ordered_pair = (
        "support < partner_support OR (support = partner_support AND item < partner)"
    )
    if "size" in members.columns:
        partners = members.withColumnsRenamed(
            {"item": "partner", "support": "partner_support"}
        )
        pairs = tiled_inner_join(members, partners, _GROUP_KEYS, "size")
    else:
        # Rename after the self-join so that both sides have the same plan and reuse one shuffle.
        joined = members.alias("own").join(members.alias("other"), _GROUP_KEYS)
        pairs = joined.selectExpr(
            "own.*", "other.item AS partner", "other.support AS partner_support"
        )
    return pairs.filter(is_ordered_pair).select("basket", *_PAIR_KEYS)
