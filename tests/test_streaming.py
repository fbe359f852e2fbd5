"""Tests that streaming output matches the SQL definitions despite out-of-order records and query restarts."""

import math

import pyarrow as pa
import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.stops import stopping_before
from tests.support import (
    assert_table_matches_definition,
    assert_same_rows,
    night,
    collect_sorted_rows,
    run_sql,
)
from tierhouse import Table
from tierhouse.definitions import load_sql_definition
from tierhouse.plans.model import ORDER_KEY
from tierhouse.streaming.jobs import start_stream

STREAMED_FEEDS = ["shop_orders", "crm_customer_updates", "erp_product_updates"]
TABLES = {
    "fact": (Table.SILVER_FACT_SALES_LIVE, "stream_fact_sales"),
    "daily-revenue": (Table.GOLD_DAILY_REVENUE, "stream_daily_revenue"),
    "held-orders": (Table.SILVER_HELD_ORDERS, "stream_orders_await_customer"),
    "customers": (Table.SILVER_DIM_CUSTOMERS_LIVE, "stream_scd1_customers"),
    "customer-history": (Table.SILVER_CUSTOMER_HISTORY_LIVE, "stream_scd2_customers"),
    "product-hub": (Table.HUB_PRODUCT_LIVE, "stream_vault_hub_product"),
}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes part 0, 1 or 2 of the shuffled feeds.

    Records from one delivery are split across parts, and some records are duplicated in every part.
    """
    feeds = generate_edge_case_feeds(seed=2)
    write_feeds(
        tmp_path,
        {name: table for name, table in feeds.items() if name not in STREAMED_FEEDS},
    )

    def select_part(table: pa.Table, part: int) -> pa.Table:
        return table.take([i for i in range(len(table)) if i % 3 == part or i % 7 == 0])

    return lambda part: write_feeds(
        tmp_path,
        {name: select_part(feeds[name], part) for name in STREAMED_FEEDS},
        part,
    )


def run_stream_with_restart(name, warehouse, deliver, interruption):
    start_stream(name, warehouse, deliver(0)).awaitTermination()
    with interruption:
        start_stream(name, warehouse, deliver(1)).awaitTermination()
    start_stream(name, warehouse, deliver(2)).awaitTermination()


@pytest.mark.parametrize("name", TABLES)
def test_output_is_independent_of_read_order_and_restarts(
    warehouse, deliver, tmp_path, name
):
    interrupt_last_write = stopping_before(
        "append_once", call=2 if name == "held-orders" else 1
    )
    run_stream_with_restart(name, warehouse, deliver, interrupt_last_write)
    table, definition_name = TABLES[name]
    assert_table_matches_definition(
        warehouse.read(table), str(tmp_path), definition_name
    )


def test_each_order_is_emitted_exactly_once_and_unchanged(warehouse, deliver, tmp_path):
    run_stream_with_restart(
        "unique-orders", warehouse, deliver, stopping_before("_insert")
    )
    columns = [*ORDER_KEY, "items", "arrival_no"]
    emitted_rows = collect_sorted_rows(
        warehouse.read(Table.SILVER_UNIQUE_ORDERS).select(*columns)
    )
    source_sql = f"SELECT {', '.join(columns)} FROM ({load_sql_definition('dated_orders')}) WHERE order_id IS NOT NULL"
    source_rows = collect_sorted_rows(run_sql(str(tmp_path), source_sql).fetchall())
    assert set(emitted_rows) <= set(source_rows)
    assert_same_rows(
        [row[:3] for row in emitted_rows], {row[:3] for row in source_rows}
    )


@pytest.fixture
def send(tmp_path):
    schemas = {name: table.schema for name, table in generate_edge_case_feeds().items()}

    def write_records(feed, part, *rows):
        records = [
            {**row, "arrival_no": 10 * part + i, "loaded_at": night(part)}
            for i, row in enumerate(rows)
        ]
        return write_feeds(
            tmp_path, {feed: pa.Table.from_pylist(records, schemas[feed])}, part
        )

    write_records("crm_customers", 0, {"customer_id": 1})
    return write_records


def order(order_id, quantity, *product_ids):
    items = [
        {"product_id": product_id, "quantity": quantity} for product_id in product_ids
    ]
    return {"order_id": order_id, "customer_id": 1, "items": items}


def total_revenue(warehouse, folder):
    start_stream("daily-revenue", warehouse, folder).awaitTermination()
    return warehouse.read(Table.GOLD_DAILY_REVENUE).first().total_revenue


def test_daily_revenue_recovers_after_retracting_items_with_huge_or_nan_prices(
    warehouse, send
):
    prices = {"TV": 10.5, "PC": math.nan, "CAM": 1e200}
    send(
        "erp_products",
        0,
        *(
            {"product_id": product_id, "price": price}
            for product_id, price in prices.items()
        ),
    )
    assert math.isnan(
        total_revenue(warehouse, send("shop_orders", 0, order(1, 2, *prices)))
    )
    assert total_revenue(warehouse, send("shop_orders", 1, order(1, 2, "TV"))) == 21.0


@pytest.mark.parametrize("batches", ["one", "two", "two with a stop"])
def test_quantity_correction_leaves_no_rounding_error(warehouse, send, batches):
    send("erp_products", 0, {"product_id": "TV", "price": 499.99})
    folder = send(
        "shop_orders", 0, order(1, 1, "TV"), order(2, 4_006_381_333_931, "TV")
    )
    if batches != "one":
        assert total_revenue(warehouse, folder) > 1e15
    send("shop_orders", 1, order(2, 1, "TV"))
    if batches == "two with a stop":
        with stopping_before("append_once"):
            total_revenue(warehouse, folder)
    assert total_revenue(warehouse, folder) == 999.98


@pytest.mark.parametrize("name", ["customers", "daily-revenue"])
def test_running_stream_picks_up_new_files(warehouse, deliver, tmp_path, name):
    query = start_stream(name, warehouse, deliver(0), every="100 milliseconds")
    try:
        for part in (1, 2):
            query.processAllAvailable()
            deliver(part)
        query.processAllAvailable()
    finally:
        query.stop()
    table, definition_name = TABLES[name]
    assert_table_matches_definition(
        warehouse.read(table), str(tmp_path), definition_name
    )
