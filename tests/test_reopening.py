"""Tests that a new process can reopen an existing warehouse without a metastore."""

import os
import subprocess
import sys
from pathlib import Path

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.stops import stopping_before
from tests.support import assert_table_matches_definition, assert_same_rows
from tierhouse import Table, Warehouse
from tierhouse.plans.reset import reset_warehouse
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import generate_schema_name
from tierhouse.streaming.jobs import start_stream


def reopen_warehouse(spark, base_dir):
    """Open the warehouse under a new schema name, so that the catalog has no entries for its existing tables."""
    return Warehouse(spark, generate_schema_name(), str(base_dir / "the warehouse"))


def test_interrupted_stream_resumes_in_another_process(spark, tmp_path):
    feeds = generate_edge_case_feeds()
    updates = feeds.pop("crm_customer_updates")
    original = reopen_warehouse(spark, tmp_path)
    folder = write_feeds(
        tmp_path / "feeds", feeds | {"crm_customer_updates": updates[:40]}
    )
    start_stream("customers", original, folder).awaitTermination()
    write_feeds(tmp_path / "feeds", {"crm_customer_updates": updates[40:80]}, part=1)
    with stopping_before("append_once"):
        start_stream("customers", original, folder).awaitTermination()
    write_feeds(tmp_path / "feeds", {"crm_customer_updates": updates[80:]}, part=2)

    command = [
        "stream",
        "customers",
        "--schema",
        original.schema,
        "--location",
        original.location(),
        "--feeds",
        folder,
    ]
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.sql.shuffle.partitions=2 pyspark-shell",
    }
    subprocess.run(
        [sys.executable, "-m", "tierhouse", *command], cwd=tmp_path, env=env, check=True
    )
    customers_df = reopen_warehouse(spark, tmp_path).read(
        Table.SILVER_DIM_CUSTOMERS_LIVE
    )
    assert_table_matches_definition(customers_df, folder, "stream_scd1_customers")


def test_reopen_restores_schemas_properties_and_interrupted_writes(spark, tmp_path):
    original = reopen_warehouse(spark, tmp_path)
    prices = Table.SILVER_PRODUCT_PRICES
    products = Table.SILVER_DIM_PRODUCTS
    original.create(Table.BRONZE_ORDERS, "at timestamp_ntz", partition_by="load_id")
    original.add_columns(Table.BRONZE_ORDERS, "items array<struct<quantity: bigint>>")
    original.set_properties(Table.BRONZE_ORDERS, note='["it\'s"]')
    for value in ("old", "new"):
        UpsertTable(original, prices, "key int, value string", ["key"]).upsert(
            spark.sql(f"SELECT 1 key, '{value}' value")
        )
    original.overwrite(products, spark.sql("SELECT 'old' AS value"))
    with stopping_before("_rename", call=2):
        original.overwrite(products, spark.sql("SELECT 'new' AS value"))
    files = set(tmp_path.rglob("*.parquet"))

    reopened = reopen_warehouse(spark, tmp_path)
    reopened.reopen()
    assert (
        reopened.tables() == original.tables()
        and set(tmp_path.rglob("*.parquet")) == files
    )
    assert (
        reopened.read(Table.BRONZE_ORDERS).schema
        == original.read(Table.BRONZE_ORDERS).schema
    )
    assert reopened.properties(Table.BRONZE_ORDERS) == original.properties(
        Table.BRONZE_ORDERS
    )
    assert_same_rows(reopened.read(prices), [(1, "new")])
    assert_same_rows(reopened.read(products), [("new",)])
    assert_same_rows(
        reopened.store(products, spark.sql("SELECT 'next' AS value")), [("next",)]
    )

    reset_warehouse(reopened)
    assert reopen_warehouse(spark, tmp_path).tables() == [] and not list(
        tmp_path.rglob("*.parquet")
    )
