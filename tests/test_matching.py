"""Tests for fuzzy matching, connected components and frequent itemsets against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import assert_same_rows
from tierhouse.operators.itemsets import (
    MAX_SMALL_BASKET_SIZE,
    _filter_frequent_items,
    _PairGenerator,
    frequent_sets,
)
from tierhouse.operators.joins import TILE_ROWS
from tierhouse.operators.matching import connected_components, find_fuzzy_matches


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def create_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item int")


def test_fuzzy_matches_equal_pairs_within_edit_distance_one(spark):
    rng = random.Random(1)
    base_strings = ["", "ab" * 20, "a" * 70]

    def generate_text() -> str:
        base = rng.choice(base_strings)
        insertion = "".join(rng.choices("ab😀", k=rng.randint(1, 3)))
        index = rng.choice([0, len(base) // 2, len(base)])
        return base[:index] + insertion + base[index:]

    records = [
        (record_id, rng.choice("xy"), generate_text()) for record_id in range(300)
    ]
    expected = [
        (a[0], b[0], int(a[2] != b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1] and (a[2] == b[2] or is_one_edit_apart(a[2], b[2]))
    ]
    assert_same_rows(
        find_fuzzy_matches(
            spark.createDataFrame(records, "id bigint, block string, text string")
        ),
        expected,
    )


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_fuzzy_matches_for_skewed_text_are_spread_across_partitions(spark):
    num_records = 6 * TILE_ROWS
    records_df = spark.range(num_records).selectExpr(
        "id", "'Elmby' AS block", "if(id = 0, 'Adam', 'Ada') AS text"
    )
    row_counts = count_rows_per_partition(find_fuzzy_matches(records_df))
    assert (
        sum(row_counts) == num_records * (num_records - 1) / 2
        and max(row_counts) < sum(row_counts) / 3
    )


def test_item_pairs_for_large_baskets_are_spread_across_partitions(spark):
    num_items = 3 * TILE_ROWS
    baskets_df = create_baskets_df(spark, [range(num_items)] * 3)
    row_counts = count_rows_per_partition(
        _PairGenerator(_filter_frequent_items(baskets_df, 1), 1).direct
    )
    assert len(row_counts) > 3 and max(row_counts) < sum(row_counts) / 3
    counts_df = (
        frequent_sets(baskets_df, min_count=2, max_size=2)
        .groupBy("count")
        .agg(count_distinct("items"))
    )
    assert_same_rows(counts_df, [(3, num_items * (num_items - 1) // 2)])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    ids = random.Random(1).sample(range(10_000), 600)
    chain = ids[:300]
    star = ids[300:550]
    cycle = ids[550:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, *cycle]),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize(
    ("min_count", "max_size"), [(1, 2), (3, 3), (5, 4), (7, 2), (10, 2)]
)
def test_frequent_itemset_counts_are_exact_for_small_and_large_baskets(
    spark, min_count, max_size
):
    rng = random.Random(1)
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(60)]
    baskets += [
        rng.sample(range(80), MAX_SMALL_BASKET_SIZE + rng.randint(1, 8))
        for _ in range(7)
    ]
    sizes = range(2, max_size + 1)
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(basket), size)
    )
    expected = [(items, count) for items, count in counts.items() if count >= min_count]
    assert_same_rows(
        frequent_sets(create_baskets_df(spark, baskets), min_count, max_size), expected
    )


def test_full_catalogue_baskets_are_not_expanded_into_all_pairs(spark):
    # Generating every item pair in the two large baskets would produce 900 million rows.
    catalogue = range(30_000)
    pairs = [(item, item + 1) for item in catalogue[::2]]
    itemsets_df = frequent_sets(
        create_baskets_df(spark, [catalogue, catalogue, *pairs]),
        min_count=3,
        max_size=2,
    )
    assert_same_rows(itemsets_df, [(pair, 3) for pair in pairs])
