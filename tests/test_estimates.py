"""Tests that approximate aggregates stay within their documented error bounds."""

import math

import pyarrow as pa
import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.support import fetch_sql_rows, get_test_data_path
from tierhouse.plans.reports.estimates import (
    approx_distinct_buyers,
    approx_hot_keys,
    approx_order_value_quantiles,
    estimate_distinct_buyers,
    buyer_sketches,
)


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_folder):
    return (
        awkward_folder
        if request.param == "awkward"
        else get_test_data_path(request.param)
    )


def test_distinct_buyers_are_within_five_percent(spark, folder):
    exact_counts = fetch_sql_rows(
        folder,
        """SELECT product_category, date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id)
           FROM {served_sales} WHERE order_date IS NOT NULL GROUP BY product_category, ROLLUP (month)""",
    )
    estimates = {
        row[:2]: row.buyers_estimate
        for row in approx_distinct_buyers(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_merged_sketches_deduplicate_buyers_across_loads(spark):
    def build_sketches(start: int, end: int):
        sale_exprs = [
            "id AS customer_id",
            "string(NULL) AS product_category",
            "TIMESTAMP_NTZ '2025-03-09' AS order_date",
        ]
        return buyer_sketches(spark.range(start, end).selectExpr(*sale_exprs))

    estimates = estimate_distinct_buyers(
        build_sketches(0, 200_000).union(build_sketches(100_000, 300_000))
    ).collect()
    assert [row.buyers_estimate for row in estimates] == pytest.approx(
        [300_000, 300_000], rel=0.03
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    orders_sql = """SELECT order_date, sum(revenue) AS value FROM {served_sales}
                WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY order_id, customer_id, order_date"""
    monthly_sql = f"SELECT date_trunc('month', order_date)::DATE, list(value ORDER BY value) FROM ({orders_sql}) GROUP BY 1"
    values_by_month = dict(fetch_sql_rows(folder, monthly_sql))
    estimates = approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (month, percentile) for month in values_by_month for percentile in (50, 90, 99)
    )
    for month, percentile, count, estimate in estimates:
        values = values_by_month[month]
        min_rank = max(1, math.floor((percentile / 100 - 0.005) * count))
        max_rank = min(count, math.ceil((percentile / 100 + 0.005) * count))
        assert count == len(values)
        assert values[min_rank - 1] - 0.01 <= estimate <= values[max_rank - 1] + 0.01


def assert_hot_keys_found(spark, folder: str) -> None:
    exact_counts = fetch_sql_rows(
        folder,
        """SELECT key_type, key_value, count(*), sum(count(*)) OVER (PARTITION BY key_type)
           FROM (SELECT 'customer' AS key_type, customer_id::VARCHAR AS key_value FROM shop_orders
                 UNION ALL SELECT 'product', unnest(items).product_id FROM shop_orders)
           WHERE key_value IS NOT NULL GROUP BY key_type, key_value""",
    )
    hot_keys = {row[:2]: row for row in approx_hot_keys(spark, folder).collect()}
    assert set(hot_keys) >= {
        (key_type, key)
        for key_type, key, count, total in exact_counts
        if count >= 0.01 * total
    }
    assert set(hot_keys) <= {
        (key_type, key)
        for key_type, key, count, total in exact_counts
        if count >= 0.005 * total
    }
    for key_type, key, count, total in exact_counts:
        if (key_type, key) in hot_keys:
            assert hot_keys[key_type, key][2:] == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )


def test_detects_hot_keys_and_excludes_rare_keys(spark, folder):
    assert_hot_keys_found(spark, folder)


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    customer_ids = [
        -1 if i % 100 == 0 else -2 if i % 250 == 1 else i for i in range(60_000)
    ]
    schema = generate_edge_case_feeds()["shop_orders"].schema
    orders = pa.Table.from_pylist(
        [{"customer_id": customer_id} for customer_id in [*customer_ids, None]], schema
    )
    assert_hot_keys_found(spark, write_feeds(tmp_path, {"shop_orders": orders}))
