"""Tests that a table's bucket count is derived from the size of its initial load."""

import math
import re

import pytest

from tests.shuffles import writes_into
from tests.support import assert_table_matches_definition, night
from tierhouse import Feeds, Table
from tierhouse.plans.medallion import incremental
from tierhouse.session import settings
from tierhouse.sources.feeds import FeedStreams
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import BUCKETS_SETTING
from tierhouse.streaming.orders import follow_fact


@pytest.fixture
def feeds(spark, awkward_folder, monkeypatch):
    """Yield feeds whose orders require five buckets, in a session that would otherwise default to two."""
    feeds = Feeds(spark, awkward_folder)
    monkeypatch.setattr(
        "tierhouse.sources.warehouse.RECORDS_PER_BUCKET",
        math.ceil(feeds.orders().count() / 5),
    )
    with settings(spark, {BUCKETS_SETTING: "2", "spark.sql.shuffle.partitions": "2"}):
        spark.conf.unset(BUCKETS_SETTING)
        yield feeds


def test_large_initial_load_increases_bucket_count(warehouse, feeds):
    incremental.load_fact(warehouse, feeds.orders(), feeds.read("erp_products"))
    fact_table = incremental.get_incremental_fact_table(warehouse)
    assert (
        len(fact_table.read().inputFiles())
        == warehouse.buckets(fact_table.storage)
        == 5
    )
    assert_table_matches_definition(
        fact_table.read(), feeds.folder, "fact_incremental_load"
    )


def test_non_empty_table_is_not_rebucketed(warehouse, feeds):
    incremental.load_fact(
        warehouse, feeds.orders(), feeds.read("erp_products"), through=night(100)
    )
    fact_table = incremental.get_incremental_fact_table(warehouse)
    files_before = set(fact_table.read().inputFiles())
    warehouse.make_room(fact_table.storage, 10**6)
    assert files_before and set(fact_table.read().inputFiles()) == files_before


def test_late_products_are_reconciled_after_bucket_resize(warehouse, feeds):
    incremental.reconcile_late_products(warehouse, feeds.read("erp_products"))
    incremental.load_fact(warehouse, feeds.orders(), feeds.read("erp_products"))
    incremental.reconcile_late_products(warehouse, feeds.product_records())
    fact_table = incremental.get_incremental_fact_table(warehouse)
    assert warehouse.buckets(fact_table.storage) == 5
    assert_table_matches_definition(
        fact_table.read(), feeds.folder, "fact_late_products"
    )


def test_first_micro_batch_sets_bucket_count_and_preserves_stream_progress(
    spark, warehouse, feeds
):
    for _ in range(2):
        follow_fact(
            warehouse,
            FeedStreams(spark, feeds.folder).orders(),
            feeds.read("erp_products"),
        ).awaitTermination()
    fact_table = incremental.get_incremental_fact_table(warehouse)
    assert (
        len(fact_table.read().inputFiles())
        == warehouse.buckets(fact_table.storage)
        == 5
    )
    assert_table_matches_definition(
        fact_table.read(), feeds.folder, "stream_fact_sales"
    )


def test_orders_are_repartitioned_to_bucket_count_before_sort(spark, warehouse, feeds):
    with writes_into(spark, Table.SILVER_FACT_SALES_LIVE) as plans:
        incremental.load_fact(warehouse, feeds.orders(), feeds.read("erp_products"))
    plan_before_sort = plans[-1].partition(") Sort\n")[0]
    assert re.findall(r"hashpartitioning\(order_id.*, (\d+)\)", plan_before_sort) == [
        "5"
    ]
    assert plans[-1].count("hashpartitioning(order_id") == 1


def test_product_join_avoids_sort_with_fewer_partitions_than_buckets(spark, feeds):
    with writes_into(spark, Table.SILVER_FACT_SALES_LIVE) as plans:
        fact_df = incremental.fact_late_products(spark, feeds.folder)
    (load_plan,) = (plan for plan in plans if "shop_orders" in plan)
    assert (
        "ShuffledHashJoin LeftOuter BuildRight" in load_plan
        and "SortMergeJoin" not in load_plan
    )
    assert_table_matches_definition(fact_df, feeds.folder, "fact_late_products")


def test_codegen_method_limit_is_lowered_only_during_late_product_reconciliation(
    spark, feeds, monkeypatch
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    original_look_up = UpsertTable.look_up
    observed_limits = []

    def look_up_spy(table, batch):
        observed_limits.append(spark.conf.get(limit_key))
        return original_look_up(table, batch)

    monkeypatch.setattr(UpsertTable, "look_up", look_up_spy)
    with settings(spark, {limit_key: "50000"}):
        incremental.fact_late_products(spark, feeds.folder)
        assert observed_limits == ["8000"] and spark.conf.get(limit_key) == "50000"
