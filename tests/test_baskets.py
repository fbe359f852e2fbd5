"""Tests that product pair counts are exact and minimize shuffle count and width, using synthetic orders."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.shuffles import get_query_plan, get_shuffled_columns
from tests.support import assert_table_matches_definition, assert_same_rows, night
from tierhouse.operators import itemsets
from tierhouse.operators.itemsets import MAX_SMALL_BASKET_SIZE, find_frequent_pairs
from tierhouse.operators.joins import TILE_ROWS
from tierhouse.plans.reports.baskets import basket_product_pairs
from tierhouse.session import materialize, settings

PRODUCTS = ["", " p-1", *(f"P-{i}" for i in range(TILE_ROWS))]
LARGE_BASKET = PRODUCTS[: MAX_SMALL_BASKET_SIZE + 5]


def create_baskets_df(spark, baskets):
    rows = [(basket_id, item) for basket_id, basket in baskets for item in basket]
    return spark.createDataFrame(rows, "basket bigint, item string")


def write_order_feeds(folder, orders):
    """Write order and product feeds with every record duplicated. Each order is (order_id, customer_id, product_ids)."""
    schemas = {name: table.schema for name, table in generate_edge_case_feeds().items()}

    def build_feed(name, records):
        feed_rows = [
            {**record, "arrival_no": arrival_no, "loaded_at": night(0)}
            for arrival_no, record in enumerate(records)
        ]
        return {name: pa.Table.from_pylist(2 * feed_rows, schemas[name])}

    order_records = [
        {
            "order_id": order_id,
            "customer_id": customer_id,
            "items": items and [{"product_id": item} for item in items],
        }
        for order_id, customer_id, items in orders
    ]
    product_records = [{"product_id": product_id} for product_id in (None, *PRODUCTS)]
    return write_feeds(
        folder,
        build_feed("shop_orders", order_records)
        | build_feed("erp_products", product_records),
    )


def test_pair_generation_runs_once_with_one_shuffle_and_numeric_ids(spark):
    with patch.object(itemsets, "materialize", wraps=materialize) as materialize_spy:
        pairs_df = find_frequent_pairs(
            create_baskets_df(spark, enumerate([LARGE_BASKET] * 4)), 3
        )
    step_dfs = [*(call.args[0] for call in materialize_spy.call_args_list), pairs_df]
    (pair_join_df,) = [
        df
        for df in step_dfs
        for _ in re.findall(r"Join condition: .*support", get_query_plan(df))
    ]
    assert "string" not in pair_join_df.schema.simpleString()
    assert "support" not in get_shuffled_columns(get_query_plan(pair_join_df))[-1]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(basket#\w+, prefix#\w+, \d+\)",
                    get_query_plan(pair_join_df),
                )
            )
            == 1
        )


@pytest.mark.parametrize(
    ("min_count", "largest"),
    [(1, 5), (3, len(LARGE_BASKET)), (7, len(LARGE_BASKET)), (3, len(PRODUCTS))],
)
def test_pairs_and_supports_match_brute_force_and_nulls_form_no_pairs(
    spark, min_count, largest
):
    rng = random.Random(1)
    baskets = [rng.sample(PRODUCTS[:12], rng.randint(1, 5)) for _ in range(60)]
    baskets += [
        rng.sample(PRODUCTS[:largest], largest - num_missing)
        for num_missing in (0, 0, 0, 1, 2, 3)
    ]
    null_id_basket = (None, LARGE_BASKET)
    supports = Counter(item for basket in (*baskets, LARGE_BASKET) for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    baskets_df = create_baskets_df(
        spark, [null_id_basket, *enumerate([*basket, None] for basket in baskets)]
    )
    actual = [
        (*sorted([row[:2], row[2:4]]), row[4])
        for row in find_frequent_pairs(baskets_df, min_count).collect()
    ]
    assert_same_rows(
        actual,
        [
            ((a, supports[a]), (b, supports[b]), n)
            for (a, b), n in pair_counts.items()
            if n >= min_count
        ],
    )


def test_pairs_are_exact_with_duplicate_null_id_and_empty_orders(spark, tmp_path):
    orders = [
        (order_id, 1, [*LARGE_BASKET, *LARGE_BASKET[:3], None, "UNKNOWN"])
        for order_id in (1, 2, 3, 4, None)
    ]
    orders += [
        (4, 1, LARGE_BASKET[:2]),
        (4, None, LARGE_BASKET[1:4]),
        (5, 1, []),
        (6, 1, None),
        (7, 1, [None]),
        (8, 1, LARGE_BASKET[:1]),
    ]
    folder = write_order_feeds(tmp_path, orders)
    pairs_df = basket_product_pairs(spark, folder)
    assert pairs_df.count() == len(LARGE_BASKET) * (len(LARGE_BASKET) - 1) // 2
    assert_table_matches_definition(pairs_df, folder, "basket_product_pairs")


def test_empty_order_feed_produces_no_pairs(spark, tmp_path):
    assert basket_product_pairs(spark, write_order_feeds(tmp_path, [])).collect() == []
