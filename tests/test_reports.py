"""Tests for reports and audits, comparing their output on synthetic data with hand-computed results."""

from datetime import date, datetime
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.support import assert_same_rows, night
from tierhouse.plans.quality.orders import (
    fact_snapshot_diff,
    layer_reconciliation,
    order_resend_conflicts,
)
from tierhouse.plans.reports.customers import gold_cohort_retention, gold_customer_value
from tierhouse.plans.reports.revenue import (
    gold_daily_trend,
    gold_revenue_cube,
    gold_top_products,
)
from tierhouse.plans.vault.audit import vault_integrity_audit

CUSTOMERS = [
    (1, "Old name", "Oldtown"),
    (1, "Ada Lund", "Elmby"),
    (2, None, None),
    (3, "\U0001f600e", "Elmby"),
]
PRODUCTS = [
    ("TV", "Screen", "Video", 99.0),
    ("TV", "Screen", "Video", 100.0),
    ("CB", "Cable", None, 0.333),
]
UNPRICED_PRODUCT = ("GIFT", "Voucher", "Gifts", None)
MAY_TIMESTAMP = "2025-05-01T12:00:00Z"


@pytest.fixture
def shop(tmp_path):
    """Return a function that writes test feeds and returns their folder.

    Records get their `arrival_no` in list order. An order tuple may include `loaded_at` as its last element.
    """
    schemas = {name: table.schema for name, table in generate_edge_case_feeds().items()}

    def build_feed(name, rows):
        columns = [column for column in schemas[name].names if column != "arrival_no"]
        records = [
            {"loaded_at": night(0), "arrival_no": i, **dict(zip(columns, row))}
            for i, row in enumerate(rows)
        ]
        return pa.Table.from_pylist(records, schemas[name])

    def write_shop_feeds(orders, products=(*PRODUCTS, UNPRICED_PRODUCT), updates=()):
        feeds = dict(
            shop_orders=orders,
            crm_customers=CUSTOMERS,
            erp_products=products,
            crm_customer_updates=updates,
        )
        return write_feeds(
            tmp_path, {name: build_feed(name, rows) for name, rows in feeds.items()}
        )

    return write_shop_feeds


def test_revenue_cube_distinguishes_null_groups_from_subtotals(spark, shop):
    folder = shop(
        [
            (1, 1, MAY_TIMESTAMP, [("TV", 9)]),
            (1, 1, MAY_TIMESTAMP, [("TV", 2), ("TV", -1), ("CB", 1)]),
            (1, 2, None, [("TV", 3)]),
            (2, 2, MAY_TIMESTAMP, [("GIFT", None)]),
            (3, 9, MAY_TIMESTAMP, [("TV", 1)]),
            (4, 1, MAY_TIMESTAMP, [("tv", 1)]),
        ]
    )
    assert_same_rows(
        gold_revenue_cube(spark, folder),
        [
            ("category_city", "Video", "Elmby", 1, 1, 100.0),
            ("category_city", "Video", None, 1, 3, 300.0),
            ("category_city", None, "Elmby", 1, 1, 0.33),
            ("category_city", "Gifts", None, 1, None, None),
            ("category", "Video", None, 1, 4, 400.0),
            ("category", None, None, 1, 1, 0.33),
            ("category", "Gifts", None, 1, None, None),
            ("city", None, "Elmby", 1, 2, 100.33),
            ("city", None, None, 2, 3, 300.0),
            ("total", None, None, 2, 5, 400.33),
        ],
    )


def test_daily_trend_uses_seven_day_window_and_resets_year_to_date(spark, shop):
    sales = [
        ("2024-12-26T10:00:00Z", 1),
        ("2025-01-01T01:00:00+02:00", 2),
        ("2025-01-01T00:00:00Z", 4),
        ("2025-01-02T00:00:00Z", -8),
        ("2025-01-03T00:00:00Z", None),
        ("pending", 16),
    ]
    orders = [
        (order_id, 1, timestamp, [("TV", quantity)])
        for order_id, (timestamp, quantity) in enumerate(sales)
    ]
    assert_same_rows(
        gold_daily_trend(
            spark, shop([*orders, (9, 1, MAY_TIMESTAMP, [("CB", 2), ("GIFT", 1)])])
        ),
        [
            ("Video", date(2024, 12, 26), 100.0, 100.0, 100.0),
            ("Video", date(2024, 12, 31), 200.0, 300.0, 300.0),
            ("Video", date(2025, 1, 1), 400.0, 700.0, 400.0),
            ("Video", date(2025, 1, 2), -800.0, -200.0, -400.0),
            (None, date(2025, 5, 1), 0.67, 0.67, 0.67),
        ],
    )


def test_top_products_breaks_ties_by_code_point_and_keeps_top_five(spark, shop):
    products = [(product_id, f" {product_id}", None, None) for product_id in "abBcdef"]
    items = [
        ("a", 5),
        ("B", 5),
        ("b", 9),
        ("b", -3),
        ("c", 0),
        ("d", -1),
        ("e", -1),
        ("f", None),
    ]
    orders = [
        (1, 1, MAY_TIMESTAMP, items),
        (2, 1, None, [("e", 99)]),
        (3, 1, "2025-06-01T00:00:00Z", [("e", 1)]),
    ]
    may_rows = [
        (1, "b", " b", 6),
        (2, "B", " B", 5),
        (3, "a", " a", 5),
        (4, "c", " c", 0),
        (5, "d", " d", -1),
    ]
    expected = [
        *((date(2025, 5, 1), None, *row) for row in may_rows),
        (date(2025, 6, 1), None, 1, "e", " e", 1),
    ]
    assert_same_rows(gold_top_products(spark, shop(orders, products)), expected)


def test_customer_value_includes_undated_sales_and_measures_gaps_in_calendar_days(
    spark, shop
):
    timestamps = [
        "2025-05-01T23:59:00Z",
        "2025-05-04T00:01:00Z",
        "2025-05-04T20:00:00Z",
        "2025-05-05T00:00:00Z",
        None,
    ]
    orders = [
        (min(i, 3), 1, timestamp, [("CB", 1)]) for i, timestamp in enumerate(timestamps)
    ]
    orders += [
        (7, 1, None, [("CB", 1)]),
        (8, 2, None, [("GIFT", 1)]),
        (9, 3, MAY_TIMESTAMP, [("TV", 1), ("TV", None)]),
    ]
    assert_same_rows(
        gold_customer_value(spark, shop(orders)),
        [
            (
                1,
                "Ada***",
                5,
                2.0,
                datetime(2025, 5, 1, 23, 59),
                datetime(2025, 5, 5),
                3,
            ),
            (2, None, 1, None, None, None, None),
            (
                3,
                "\U0001f600e***",
                1,
                100.0,
                datetime(2025, 5, 1, 12),
                datetime(2025, 5, 1, 12),
                None,
            ),
        ],
    )


def test_cohort_retention_counts_distinct_customers_per_utc_month(spark, shop):
    sales = [
        (1, "2024-12-31T23:59:59Z"),
        (1, "2025-01-01T00:00:00Z"),
        (1, "2025-01-20T00:00:00Z"),
        (2, "2025-01-01T01:00:00+02:00"),
        (2, MAY_TIMESTAMP),
        (3, None),
        (3, MAY_TIMESTAMP),
    ]
    folder = shop(
        [(order_id, *sale, [("GIFT", None)]) for order_id, sale in enumerate(sales)]
    )
    december_cohort = [
        (date(2024, 12, 1), *row)
        for row in [(0, 2, 2, 1.0), (1, 1, 2, 0.5), (5, 1, 2, 0.5)]
    ]
    assert_same_rows(
        gold_cohort_retention(spark, folder),
        [*december_cohort, (date(2025, 5, 1), 0, 1, 1, 1.0)],
    )


def test_reconciliation_attributes_dropped_items_to_first_matching_rule(spark, shop):
    folder = shop(
        [
            (None, 9, MAY_TIMESTAMP, [("XX", 1), None], night(1)),
            (1, 1, MAY_TIMESTAMP, [("TV", 1), ("XX", 1), None], night(1)),
            (1, 1, "2025-05-01T14:00:00+02:00", [("TV", 1), ("tv", 1), None], night(2)),
            (2, None, MAY_TIMESTAMP, [("XX", 1), ("TV", 1)], night(2)),
            (3, 9, None, [("CB", None)], night(2)),
            (4, 1, MAY_TIMESTAMP, None, night(3)),
            (5, 9, MAY_TIMESTAMP, [], night(3)),
        ]
    )
    assert_same_rows(
        layer_reconciliation(spark, folder),
        [
            (night(1), 2, 5, 2, 3, 0, 0, 0),
            (night(2), 3, 6, 0, 0, 3, 2, 1),
            (night(3), 2, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_fact_snapshots_are_compared_as_multisets(spark, shop):
    cutoff = datetime(2025, 12, 1)
    folder = shop(
        [
            (1, 1, MAY_TIMESTAMP, [("TV", 1), ("TV", 2), ("CB", 1), ("GIFT", None)]),
            (1, 1, MAY_TIMESTAMP, [("TV", 2), ("TV", 1), ("CB", 1), ("CB", 1)], cutoff),
            (2, None, None, [("TV", 1), ("TV", 3), ("CB", None)]),
            (2, None, "pending", [("TV", 2), ("TV", 2), ("CB", None)], cutoff),
            (3, 1, MAY_TIMESTAMP, [("TV", None), ("XX", 1)], cutoff),
            (4, 1, MAY_TIMESTAMP, [("TV", 1)]),
        ]
    )
    assert_same_rows(
        fact_snapshot_diff(spark, folder),
        [
            (1, "CB", "changed", 1, 2, 1, 2),
            (1, "GIFT", "removed", 1, 0, None, None),
            (2, "TV", "changed", 2, 2, 4, 4),
            (3, "TV", "added", 0, 1, None, None),
        ],
    )


def test_resend_conflicts_compare_parsed_values_and_ignore_formatting(spark, shop):
    items = [("TV", 1), ("CB", 1)]
    folder = shop(
        [
            (1, 1, MAY_TIMESTAMP, items),
            (1, 1, MAY_TIMESTAMP, items),
            (1, 1, "2025-05-01T14:00:00+02:00", items, night(5)),
            (2, None, None, None),
            (2, 1, "pending", []),
            (3, None, None, items),
            (3, None, MAY_TIMESTAMP, items[::-1]),
            (4, 1, MAY_TIMESTAMP, items),
            (None, 1, MAY_TIMESTAMP, items),
            (None, 2, MAY_TIMESTAMP, items),
        ]
    )
    assert_same_rows(
        order_resend_conflicts(spark, folder),
        [
            (1, 3, 2, False, False, False, night(5)),
            (2, 2, 1, True, False, True, night(0)),
            (3, 2, 1, False, True, True, night(0)),
        ],
    )


def test_vault_audit_counts_distinct_links_and_reports_null_keys_once(spark, shop):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    orders = [
        (1, 9, MAY_TIMESTAMP, [("TV", 1), (" tv", 2), ("XX", 1)]),
        (2, None, MAY_TIMESTAMP, [None]),
        (3, None, MAY_TIMESTAMP, [("cb", 1)]),
    ]
    products = [*PRODUCTS, ("tv ", None, None, None), (None, None, None, None)]
    folder = shop(
        orders,
        products,
        updates=[(9, "Di", "Elmby"), (9, "Di", "Oakport"), (1, "Ada", "Oakport")],
    )
    assert_same_rows(
        vault_integrity_audit(spark, folder),
        [
            ("link_without_customer", sha256_hex("9"), 2),
            ("link_without_customer", None, 2),
            ("link_without_product", sha256_hex("XX"), 1),
            ("link_without_product", None, 1),
            ("satellite_without_customer", sha256_hex("9"), 1),
            ("shared_product_key", sha256_hex("TV"), 2),
        ],
    )
