"""Tests for the models on small inputs with known results. All shops, products and customers are synthetic."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tierhouse.operators.joins import lookup
from tierhouse.plans.models.categories import predict_categories
from tierhouse.plans.models.forecast import forecast_demand
from tierhouse.plans.models.recommendations import PRIOR_PURCHASES, recommend_products
from tierhouse.plans.models.repeat_purchase import predict_repeat_purchases
from tierhouse.plans.models.segments import with_segments
from tierhouse.plans.models.unusual_orders import score_orders
from tierhouse.sources.feeds import PRODUCT_SCHEMA

RFM_SCHEMA = (
    "customer_id bigint, recency_days int, order_count bigint, total_revenue double"
)
CUTOFF = date(2025, 10, 1)


def test_segmentation_recovers_known_clusters(spark):
    rng = random.Random(1)
    rfm_profiles = [(2, 80, 90_000.0), (300, 1, -40.0), (30, 8, 900.0)]
    customers = [
        (
            customer_id,
            recency + rng.randrange(2),
            order_count,
            revenue * rng.uniform(0.9, 1.1),
        )
        for customer_id, (recency, order_count, revenue) in enumerate(rfm_profiles * 30)
    ]
    segmented_rows = with_segments(
        spark.createDataFrame(customers, RFM_SCHEMA), segments=3
    ).collect()
    assignments = {(row.customer_id % 3, row.segment) for row in segmented_rows}
    assert sorted(segment for _, segment in assignments) == [0, 1, 2]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_segmentation_handles_few_or_identical_customers(spark, size):
    customers_df = spark.createDataFrame(
        [(customer_id, 5, 1, 0.0) for customer_id in range(size)], RFM_SCHEMA
    )
    assert_same_rows(
        with_segments(customers_df, segments=5).select("segment"), [(0,)] * size
    )


def test_repeat_purchase_scores_active_above_lapsed_customers_and_ignores_future_orders(
    spark,
):
    def score_customers(order_ages: list[tuple]) -> list[tuple]:
        cutoff_ts = datetime.combine(CUTOFF, datetime.min.time())
        orders = [
            (customer_id, None if days is None else cutoff_ts - timedelta(days))
            for customer_id, days in order_ages
        ]
        schema = "customer_id bigint, order_date timestamp_ntz"
        return collect_sorted_rows(
            predict_repeat_purchases(spark.createDataFrame(orders, schema), CUTOFF)
        )

    active_orders = [
        (customer_id, days)
        for customer_id in range(20)
        for days in range(1 + customer_id, 270, 25)
    ]
    lapsed_orders = [
        (customer_id, 100 + 3 * customer_id) for customer_id in range(20, 50)
    ]
    scored_rows = score_customers(active_orders + lapsed_orders)
    assert len(scored_rows) == 50
    assert all(
        probability > 0.8 if customer_id < 20 else probability < 0.2
        for customer_id, *_, probability in scored_rows
    )
    assert_same_rows(
        score_customers(
            [*active_orders, *lapsed_orders, (25, 0), (26, -30), (27, None), (99, -1)]
        ),
        scored_rows,
    )


def test_offers_are_the_best_of_scoring_every_product_for_every_buyer(spark):
    rng = random.Random(1)
    brand_by_product = {
        f"P{i:02}": rng.choice(["VEXO", "LUMO", "ORRA", ""]) for i in range(40)
    }
    products = list(brand_by_product)
    purchases_by_customer = {
        customer_id: set(rng.choices(products, range(40, 0, -1), k=rng.randint(1, 9)))
        for customer_id in range(60)
    }
    purchases_by_customer |= {60: set(products), 61: set(products[:-2])}
    product_counts = Counter(
        product for purchased in purchases_by_customer.values() for product in purchased
    )
    brand_counts = Counter(
        brand_by_product[product] for product in product_counts.elements()
    )

    def score(customer_id: int, product: str) -> float:
        brand = brand_by_product[product]
        brand_affinity = (
            sum(
                brand_by_product[other] == brand
                for other in purchases_by_customer[customer_id]
            )
            / brand_counts[brand]
        )
        return (
            brand_affinity + PRIOR_PURCHASES / product_counts.total()
        ) * product_counts[product]

    expected = []
    for customer_id, purchased in purchases_by_customer.items():
        top_products = sorted(
            (-score(customer_id, product), product)
            for product in products
            if product not in purchased
        )[:5]
        expected += [
            (customer_id, rank, product)
            for rank, (_, product) in enumerate(top_products, start=1)
        ]
    rows = [
        (customer_id, product, brand_by_product[product])
        for customer_id, purchased in purchases_by_customer.items()
        for product in purchased
    ]
    purchases_df = spark.createDataFrame(
        rows, "customer_id bigint, product_id string, brand string"
    )
    assert_same_rows(recommend_products(purchases_df, offers=5), expected)


def test_recommendations_stay_exact_when_rankings_exceed_head_size(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.plans.models.recommendations._HEAD", 4)
    test_offers_are_the_best_of_scoring_every_product_for_every_buyer(spark)


def test_recommendations_prune_ineligible_ranks_before_lookup(spark):
    # Customer n has purchased the first n + 1 products of each of the 20 brands.
    rows = [
        (n, f"{brand}-{rank:02}", str(brand))
        for n in range(12)
        for brand in range(20)
        for rank in range(n + 1)
    ]
    purchases_df = spark.createDataFrame(
        rows, "customer_id bigint, product_id string, brand string"
    )
    with patch(
        "tierhouse.plans.models.recommendations.lookup", wraps=lookup
    ) as lookup_spy:
        recommend_products(purchases_df, offers=10)
    (candidates_df,) = [
        call.args[0] for call in lookup_spy.call_args_list if call.args[2] == ["place"]
    ]
    assert candidates_df.filter("customer_id = 0").count() == 2 * 20


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    def baseline_units(day: date) -> float:
        return 30.0 if day.weekday() >= 5 else 10.0

    history_dates = [CUTOFF - timedelta(days) for days in range(1, 200)]
    rows = [
        ("Video", day, 5000.0 if day == history_dates[3] else baseline_units(day))
        for day in history_dates
    ]
    schema = "product_category string, day date, units double"
    demand_df = spark.createDataFrame(
        [*rows, ("Retired", date(1970, 1, 1), 1.0)], schema
    )
    forecast_dates = [CUTOFF + timedelta(days) for days in range(14)]
    expected = [("Video", day, baseline_units(day)) for day in forecast_dates] + [
        ("Retired", day, 0.0) for day in forecast_dates
    ]
    assert_same_rows(forecast_demand(demand_df, CUTOFF, days=14), expected)


def test_older_demand_history_affects_forecast(spark):
    def forecast_by_category(older_units: float) -> dict[str, float]:
        rows = [
            (
                "Video",
                CUTOFF - timedelta(days_ago),
                10.0 if days_ago < 200 else older_units,
            )
            for days_ago in range(1, 330)
        ]
        rows += [
            ("Spring", CUTOFF - timedelta(days_ago), 1.0)
            for days_ago in range(200, 260)
        ]
        demand_df = spark.createDataFrame(
            rows, "product_category string, day date, units double"
        )
        return {
            row.product_category: row.forecast_units
            for row in forecast_demand(demand_df, CUTOFF, days=1).collect()
        }

    flat_forecast = forecast_by_category(10.0)
    growth_forecast = forecast_by_category(5.0)
    assert (
        flat_forecast["Spring"] > 0
        and abs(flat_forecast["Video"] - growth_forecast["Video"]) > 0.05
    )


@pytest.mark.parametrize("stated", [None, " ", "Video", "Computers", "Garden"])
def test_category_is_predicted_from_name_without_label_leakage(spark, stated):
    screens = [(f"S{i}", f"Vexo Screen {i}", "video ", 300.0) for i in range(9)]
    laptops = [(f"L{i}", f"Vexo Laptop {i}", "Computers", None) for i in range(6)]
    test_products = [
        ("new", "LUMO  LAPTOP", stated, 0.0),
        ("nameless", None, None, -1.0),
    ]
    products_df = spark.createDataFrame(
        screens + laptops + test_products, PRODUCT_SCHEMA
    )
    predictions = {
        row.product_id: row.predicted_category
        for row in predict_categories(products_df).collect()
    }
    assert [
        predictions[product_id] for product_id in ("new", "nameless", "S1", "L1")
    ] == ["COMPUTERS", "VIDEO", "VIDEO", "COMPUTERS"]


def test_predicted_category_is_null_without_training_data(spark):
    products_df = spark.createDataFrame(
        [("A", "Screen", "Video", 1.0), ("B", "Cable", None, 1.0)], PRODUCT_SCHEMA
    )
    assert_same_rows(
        predict_categories(products_df), [("A", "VIDEO", None), ("B", None, "VIDEO")]
    )


def test_order_anomalies_use_per_customer_baseline(spark):
    rng = random.Random(1)
    retail_orders = [
        (customer_id, rng.randint(1, 3), rng.randint(1, 2), rng.uniform(50, 150))
        for customer_id in [*range(40)] * 30
    ]
    wholesale_orders = [(99, 2, 60, 120.0)] * 30
    expected_anomalies = {
        (1, 2, 60, 120.0): "quantity",
        (2, 2, 1, 90_000.0): "value",
        (100, 200, 1, 100.0): "basket_size",
    }
    incomplete_orders = [(3, 1, None, None), (4, 1, 1, math.nan)]
    rows = [*retail_orders, *wholesale_orders, *expected_anomalies, *incomplete_orders]
    schema = "customer_id bigint, line_count bigint, largest_quantity bigint, order_value double"
    scored_rows = score_orders(
        spark.createDataFrame(rows, schema), threshold=4.0
    ).collect()
    assert len(scored_rows) == len(rows)
    assert {
        row[:4]: row.reason for row in scored_rows if row.is_unusual
    } == expected_anomalies
