"""Tests that incremental loads match their SQL definitions regardless of batch boundaries or interruptions."""

import pytest
from tests.support import assert_table_matches_definition, night
from tierhouse import Feeds, Table
from tierhouse.plans.medallion.incremental import reconcile_late_products, load_fact
from tierhouse.sources.upserts import storage_of


@pytest.fixture(scope="module")
def feeds(spark, awkward_folder):
    return Feeds(spark, awkward_folder)


def test_order_lines_for_late_arriving_products_are_loaded_exactly_once(
    warehouse, feeds, awkward_folder
):
    load_fact(warehouse, feeds.orders(), feeds.read("erp_products"), through=night(100))
    load_fact(warehouse, feeds.orders(), feeds.product_records())
    for _ in range(2):
        reconcile_late_products(warehouse, feeds.product_records())
    assert_table_matches_definition(
        warehouse.read(Table.SILVER_FACT_SALES_LIVE),
        awkward_folder,
        "fact_late_products",
    )
    assert len(warehouse.partitions(storage_of(Table.SILVER_FACT_SALES_LIVE))) == 3
