"""Tests that the inventory counts the rows visible to readers without scanning table data."""

from unittest.mock import patch

import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.shuffles import get_query_plan
from tests.stops import stopping_before
from tests.support import assert_table_matches_definition, assert_same_rows
from tierhouse import Table, Warehouse
from tierhouse.plans import platform
from tierhouse.plans.platform import inventory, warehouse_across_runs
from tierhouse.session import materialize
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import LOAD_ID, generate_schema_name
from tierhouse.tables import SALES_VIEW

ORDERS = Table.BRONZE_ORDERS
FACT = Table.SILVER_FACT_SALES
MERGED = Table.SILVER_DIM_CUSTOMERS_TYPE1


@pytest.fixture
def keys(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "key int"
    )


def test_table_row_counts_come_from_parquet_footers(spark, warehouse, keys):
    warehouse.overwrite(FACT, keys(1, 1, None))
    for load_id in ("001", "2025-01-01 02:00"):
        warehouse.append_once(ORDERS, keys(None, None), load_id)
    plans = []
    original_v1_sources = spark.conf.get("spark.sql.sources.useV1SourceList")

    def materialize_spy(df, label):
        plans.append(get_query_plan(df))
        return materialize(df, label)

    with patch.object(platform, "materialize", materialize_spy):
        assert_same_rows(
            inventory(warehouse), [(str(ORDERS), "table", 4), (str(FACT), "table", 3)]
        )
    assert [plan.count("PushedAggregation: [COUNT(*)]") for plan in plans] == [2]
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == original_v1_sources


def test_counts_match_visible_rows_after_upserts_and_interrupted_writes(
    spark, tmp_path, keys
):
    warehouse = Warehouse(
        spark, generate_schema_name(), str(tmp_path / "the warehouse")
    )
    warehouse.create(Table.BRONZE_PRODUCTS, "key int", partition_by=LOAD_ID)
    warehouse.append_once(ORDERS, keys(1, 2), "whole")
    keys(3).write.parquet(f"{warehouse.location()}/{ORDERS}/{LOAD_ID}=unfinished")
    warehouse.create_view(
        SALES_VIEW, f"SELECT key FROM {warehouse.qualified(ORDERS)} WHERE key > 1"
    )
    for batch_df in (keys(1, 2), keys(2, None)):
        UpsertTable(warehouse, MERGED, "key int", ["key"]).upsert(batch_df)
    warehouse.overwrite(FACT, keys(1))
    with stopping_before("_rename", call=2):
        warehouse.overwrite(FACT, keys(1, 2, 3, 4))

    counts = {row.object_name: row[1:] for row in inventory(warehouse).collect()}
    expected_table_counts = {Table.BRONZE_PRODUCTS: 0, ORDERS: 2, MERGED: 3, FACT: 4}
    assert counts == {
        name: ("table", row_count) for name, row_count in expected_table_counts.items()
    } | {SALES_VIEW: ("view", 1)}


def test_empty_feeds_produce_empty_tables(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        {name: table[:0] for name, table in generate_edge_case_feeds().items()},
    )
    assert_table_matches_definition(
        warehouse_across_runs(spark, folder), folder, "warehouse_across_runs"
    )
