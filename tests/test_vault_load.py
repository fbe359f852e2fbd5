"""Tests that the full vault load scans orders once and writes the same rows as loading each table separately."""

import re
from unittest.mock import Mock, patch

import pytest

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.shuffles import writes_into
from tests.support import assert_table_matches_definition
from tierhouse import Feeds, Table
from tierhouse.plans.model import BATCH_TIME, INITIAL_LOAD_TIME
from tierhouse.plans.vault.full_load import (
    SNAPSHOT_BUILDERS,
    Sources,
    get_latest_changes,
    run_vault_load,
    vault_full_load,
)


@pytest.fixture
def feeds(spark, awkward_folder):
    return Feeds(spark, awkward_folder)


def load(warehouse, feeds, sources):
    run_vault_load(
        warehouse,
        sources,
        INITIAL_LOAD_TIME,
        get_latest_changes(feeds.read("crm_customer_updates")),
        BATCH_TIME,
    )


def assert_satellite_has_all_items(warehouse, folder):
    assert_table_matches_definition(
        warehouse.read(Table.LINK_ORDER), folder, "vault_link_order"
    )
    assert_table_matches_definition(
        warehouse.read(Table.SAT_LINK_ORDER_DETAILS), folder, "vault_sat_link_order"
    )


def test_orders_are_scanned_once_including_nulls_resends_and_empty_arrays(
    spark, warehouse, feeds
):
    sources = Sources.from_feeds(feeds)
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    orders_df = spark.createDataFrame(
        sources.orders.rdd.map(count_read), sources.orders.schema
    )
    load(warehouse, feeds, Sources(sources.customers, sources.products, orders_df))
    assert_satellite_has_all_items(warehouse, feeds.folder)
    assert read_count.value == sources.orders.count()


def test_persists_only_required_columns_with_disk_only_storage(spark, warehouse, feeds):
    with writes_into(spark, Table.SAT_LINK_ORDER_DETAILS) as plans:
        load(warehouse, feeds, Sources.from_feeds(feeds))
    ((columns, storage_level),) = re.findall(
        r"InMemoryRelation\nArguments: \[(.*?)\].*?StorageLevel\((.*?)\)", *plans
    )
    assert re.findall(r"(\w+)#", columns) == [
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
    ]
    assert "disk" in storage_level and "memory" not in storage_level


def test_interrupted_load_unpersists_items_and_can_be_retried(spark, warehouse, feeds):
    def get_persisted_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    sources = Sources.from_feeds(feeds)
    initial_rdd_ids = get_persisted_rdd_ids()
    failing_builders = {
        Table.SAT_LINK_ORDER_DETAILS: Mock(
            side_effect=InterruptedError("stopped on purpose")
        )
    }
    with patch.dict(SNAPSHOT_BUILDERS, failing_builders), pytest.raises(
        InterruptedError
    ):
        load(warehouse, feeds, sources)
    assert get_persisted_rdd_ids() <= initial_rdd_ids
    load(warehouse, feeds, sources)
    assert get_persisted_rdd_ids() <= initial_rdd_ids
    assert_satellite_has_all_items(warehouse, feeds.folder)


def test_empty_feeds_produce_empty_vault(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        {name: table[:0] for name, table in generate_edge_case_feeds().items()},
    )
    assert vault_full_load(spark, folder).collect() == []
