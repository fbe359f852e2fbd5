"""Query plan tests for scans and shuffles. Auto-broadcast is disabled so small inputs are planned like large tables."""

import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_table_matches_definition, night
from tierhouse import Feeds, Table, Warehouse
from tierhouse.functions.hashing import row_hash
from tierhouse.operators.dedupe import keep_latest
from tierhouse.operators.joins import lookup
from tierhouse.operators.keys import filter_by_batch_keys
from tierhouse.plans.history.merges import (
    SCD_TABLES,
    SCD_STORAGE_TABLES,
    initialize_scd_table,
    merge_customers,
    get_scd_table,
)
from tierhouse.plans.medallion.incremental import get_incremental_fact_table, load_fact
from tierhouse.plans.medallion.silver import build_fact_from_feeds
from tierhouse.plans.model import INITIAL_LOAD_TIME, ORDER_KEY
from tierhouse.plans.vault.full_load import SNAPSHOT_BUILDERS, Sources, vault_link_order
from tierhouse.session import settings, configure_session
from tierhouse.sources.upserts import UpsertTable


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def feeds(spark, awkward_folder):
    return Feeds(spark, awkward_folder)


@pytest.fixture(scope="module")
def amended_fact(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    for cutoff in (night(100), None):
        load_fact(warehouse, feeds.orders(), feeds.read("erp_products"), cutoff)
    return get_incremental_fact_table(warehouse)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_fact_plan_prunes_product_columns_and_pushes_down_order_filter(plan_of, feeds):
    plan = plan_of(build_fact_from_feeds(feeds))
    assert "ReadSchema: struct<product_id:string>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "loaded_at" not in plan


def test_order_link_shuffles_keys_once_before_hashing(plan_of, feeds):
    plan = plan_of(
        SNAPSHOT_BUILDERS[Table.LINK_ORDER](
            Sources.from_feeds(feeds), INITIAL_LOAD_TIME
        )
    )
    assert count_shuffles(plan) == 1 and plan.index(") Exchange") < plan.index("sha2")
    assert "quantity" not in plan and "order_date" not in plan


def test_order_link_files_are_compressed_and_clustered_by_customer(
    spark, awkward_folder
):
    paths = [
        uri.removeprefix("file:")
        for uri in vault_link_order(spark, awkward_folder).inputFiles()
    ]
    assert paths
    for file in map(pq.ParquetFile, paths):
        key_runs = [
            customer_key
            for customer_key, _ in groupby(file.read()["customer_hash_key"].to_pylist())
        ]
        assert (
            len(key_runs) == len(set(key_runs))
            and file.metadata.row_group(0).column(0).compression == "ZSTD"
        )


def test_superseded_order_versions_are_filtered_without_shuffle(
    plan_of, amended_fact, awkward_folder
):
    plan = plan_of(amended_fact.read())
    assert (
        ") Window\n" in plan
        and plan.count(") Scan parquet") == 1
        and count_shuffles(plan) == 0
    )
    assert_table_matches_definition(
        amended_fact.read(), awkward_folder, "fact_incremental_load"
    )


def test_filter_by_batch_keys_shuffles_only_the_batch(plan_of, amended_fact, feeds):
    stored_df = amended_fact.warehouse.read(amended_fact.storage)
    matched_df = filter_by_batch_keys(stored_df, feeds.orders(), ORDER_KEY)
    assert count_shuffles(plan_of(matched_df)) == 1
    assert matched_df.count() == stored_df.count()


def test_lookup_pushes_down_key_ranges_to_scan(spark, plan_of, warehouse):
    table = UpsertTable(warehouse, "things", "key bigint, value bigint", ["key"])
    table.upsert(spark.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS value"))
    matched_df = table.look_up(
        spark.createDataFrame([(7,), (9,), (90_000,), (None,)], "key bigint")
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan_of(matched_df))
    assert (
        re.findall(r"row_key.key,(\d+)", pushed_filters) == ["7", "9", "90000", "90000"]
        and count_shuffles(plan_of(matched_df)) == 1
    )
    assert sorted(row.value for row in matched_df.collect()) == [0, 7, 9, 90_000]


@pytest.mark.parametrize(("scd_type", "written"), [(0, 1), (1, 2), (2, 3), (3, 2)])
def test_small_batch_merges_without_rewriting_or_shuffling_large_table(
    spark, plan_of, warehouse, scd_type, written
):
    size = 200_000
    customers_df = spark.range(size + 1).selectExpr(
        "id AS customer_id", "'Ada' AS customer_name", "'Elmby' AS city"
    )
    batch_df = customers_df.filter(f"customer_id IN (7, {size})").replace(
        "Elmby", "Oakport"
    )
    batch_df, dimension_df = (
        df.withColumn("row_hash", row_hash("city")) for df in (batch_df, customers_df)
    )
    warehouse.overwrite(
        Table.SILVER_DIM_CUSTOMERS, dimension_df.filter(f"customer_id < {size}")
    )
    initialize_scd_table(warehouse, scd_type, night(0))
    initial_files = set(warehouse.read(SCD_STORAGE_TABLES[scd_type]).inputFiles())

    for _ in range(2):
        merge_customers(warehouse, scd_type, batch_df, night(1))
    stored_df = warehouse.read(SCD_STORAGE_TABLES[scd_type])
    assert (
        initial_files < set(stored_df.inputFiles())
        and stored_df.count() == size + written
    )
    if scd_type:
        assert (
            count_shuffles(
                plan_of(get_scd_table(warehouse, scd_type).look_up(batch_df))
            )
            == 1
        )
    assert count_shuffles(plan_of(warehouse.read(SCD_TABLES[scd_type]))) == 0


def test_lookup_splits_skewed_join_key_across_partitions(spark):
    size = 90_000
    skewed_df = spark.range(size, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    dimension_df = keep_latest(
        spark.range(size).selectExpr("id AS key", "id AS arrival_no"),
        ["key"],
        ["arrival_no"],
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(configure_session(spark), small_partition_conf):
        partition_stats_df = (
            lookup(skewed_df, dimension_df, ["key"])
            .groupBy(spark_partition_id())
            .agg(count("*"), F.max("text"))
        )
        row_counts = [row[1] for row in partition_stats_df.collect()]
    assert sum(row_counts) == size and max(row_counts) < size / 5


def test_incremental_load_prunes_already_loaded_partitions(
    spark, warehouse, feeds, awkward_folder, tmp_path
):
    partitioned_feeds = Feeds(spark, str(tmp_path))
    products_df = feeds.read("erp_products")
    feeds.read("shop_orders").write.partitionBy("loaded_at").parquet(
        partitioned_feeds.path("shop_orders")
    )
    load_fact(warehouse, partitioned_feeds.orders(), products_df, through=night(100))

    # Corrupt the January 2025 files so the load fails if it reads them again.
    loaded_files = list(tmp_path.glob("*/loaded_at=2025-01-*/*.parquet"))
    for file in loaded_files:
        file.write_text("damaged")
    load_fact(warehouse, partitioned_feeds.orders(), products_df)
    assert loaded_files
    assert_table_matches_definition(
        get_incremental_fact_table(warehouse).read(),
        awkward_folder,
        "fact_incremental_load",
    )
