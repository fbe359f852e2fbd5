"""Model accuracy tests on a year of feed data, using held-out data and simple baselines."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, fetch_sql_rows, get_test_data_path
from tierhouse.plans.models.categories import product_category_fill
from tierhouse.plans.models.forecast import category_demand_forecast
from tierhouse.plans.models.recommendations import product_recommendations
from tierhouse.plans.models.repeat_purchase import repeat_purchase_scores
from tierhouse.plans.models.segments import customer_segments
from tierhouse.plans.models.unusual_orders import unusual_order_scores


@pytest.fixture(scope="module")
def folder():
    return get_test_data_path("sf0.01")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_segments_are_compact_and_well_separated(spark, folder):
    rows = customer_segments(spark, folder).collect()
    rfm_sql = """SELECT customer_id, DATE '2026-01-01' - max(order_date)::DATE, count(DISTINCT order_id),
                         round(coalesce(sum(revenue), 0), 2)
                  FROM {served_sales} WHERE year(order_date) = 2025 GROUP BY ALL"""
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(folder, rfm_sql))

    log_rfm = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() / (features**2).sum() <= 0.35


def test_repeat_scores_beat_constant_baseline_and_are_comparable_to_recency(
    spark, folder
):
    rows = repeat_purchase_scores(spark, folder).collect()
    history_sql = """SELECT customer_id, count(*), max(order_date) FROM {kept_orders}
              WHERE customer_id IS NOT NULL AND order_date < '2025-10-01' GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(folder, history_sql))

    holdout_rows = fetch_sql_rows(
        folder,
        "SELECT customer_id FROM {kept_orders} WHERE date_trunc('quarter', order_date) = '2025-10-01'",
    )
    scores_pdf = pd.DataFrame(row.asDict() for row in rows)
    labels = scores_pdf.customer_id.isin([customer for (customer,) in holdout_rows])
    probability = scores_pdf.repeat_probability
    assert (
        compute_roc_auc(probability, labels)
        >= compute_roc_auc(scores_pdf.last_order, labels) - 0.02
    )
    assert ((probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, folder):
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    purchases_sql = """SELECT DISTINCT customer_id, product_id, order_date < '2025-10-01' FROM {silver_fact_sales}
               WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""
    for customer, product, is_before_cutoff in fetch_sql_rows(folder, purchases_sql):
        (purchased if is_before_cutoff else holdout)[customer].add(product)
    for customer, _, product in product_recommendations(spark, folder).collect():
        recommended[customer].add(product)
    ranking = [
        product
        for product, _ in Counter(
            item for items in purchased.values() for item in items
        ).most_common()
    ]
    best_sellers = {
        customer: set(
            islice((item for item in ranking if item not in purchased[customer]), 10)
        )
        for customer in purchased
    }

    def count_hits(recommendations: dict[int, set[str]]) -> int:
        return sum(
            bool(recommendations[customer] & holdout[customer])
            for customer in purchased
        )

    assert all(
        len(recommended[customer] - purchased[customer])
        == len(recommended[customer])
        == len(best_sellers[customer])
        for customer in purchased
    )
    assert count_hits(recommended) > count_hits(best_sellers)


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    daily_demand_sql = """SELECT category, order_date::DATE, sum(quantity)
               FROM {silver_fact_sales} JOIN {silver_dim_products} USING (product_id)
               WHERE quantity > 0 AND category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    demand = Counter(
        {
            (category, day): units
            for category, day, units in fetch_sql_rows(folder, daily_demand_sql)
        }
    )
    forecast_start = date(2025, 12, 4)
    baseline = {
        (category, forecast_start + timedelta(offset)): demand[
            category, forecast_start + timedelta(offset % 7 - 7)
        ]
        for category in {category for category, day in demand if day < forecast_start}
        for offset in range(28)
    }
    forecast = {
        row[:2]: row.forecast_units
        for row in category_demand_forecast(spark, folder).collect()
    }

    def sum_absolute_errors(predictions: dict[tuple, float]) -> float:
        return sum(abs(units - demand[key]) for key, units in predictions.items())

    assert forecast.keys() == baseline.keys()
    assert sum_absolute_errors(forecast) < sum_absolute_errors(baseline)


def test_predicted_categories_match_most_stated_categories(spark, folder):
    products = product_category_fill(spark, folder).collect()
    assert all(
        row.filled_category == (row.stated_category or row.predicted_category)
        for row in products
    )
    assert all(row.predicted_category for row in products)
    assert (
        np.mean(
            [
                row.predicted_category == row.stated_category
                for row in products
                if row.stated_category
            ]
        )
        >= 0.7
    )


def test_anomaly_rate_is_low_and_extreme_orders_are_flagged(spark, folder):
    orders = unusual_order_scores(spark, folder).collect()
    expected_orders = fetch_sql_rows(
        folder, "SELECT DISTINCT order_id, customer_id, order_date FROM {served_sales}"
    )
    assert_same_rows([order[:3] for order in orders], expected_orders)
    assert np.mean([order.is_unusual for order in orders]) < 0.02
    assert all(
        order.is_unusual
        for order in orders
        if max(order.line_count, order.largest_quantity or 0) >= 100
    )
