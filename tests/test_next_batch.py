"""Tests for the daily SCD history job with split, replayed and interrupted batches."""

from pyspark.sql.functions import col

from tests.stops import stopping_before
from tests.support import assert_table_matches_definition, assert_same_rows, night
from tierhouse import Feeds, Table, Warehouse
from tierhouse.functions.timestamps import utc_timestamp_lit
from tierhouse.plans.history.merges import (
    SCD_TABLES,
    MERGED_AT,
    initialize_scd_table,
    prepare_customer_batch,
    merge_customers,
)
from tierhouse.plans.history.next_batch import (
    apply_customer_batches,
    read_history_tables,
)
from tierhouse.plans.medallion.silver import build_customer_dimension
from tierhouse.plans.model import INITIAL_LOAD_TIME


def create_loaded_warehouse(feeds):
    warehouse = Warehouse.scratch(feeds.spark)
    warehouse.append(Table.BRONZE_CUSTOMERS, feeds.read("crm_customers"))
    warehouse.overwrite(
        Table.SILVER_DIM_CUSTOMERS,
        build_customer_dimension(feeds.read("crm_customers")),
    )
    return warehouse


def batches(feeds, *days):
    return feeds.read("crm_customer_updates").filter(
        col("loaded_at").isin([utc_timestamp_lit(night(day)) for day in days])
    )


def test_split_replayed_and_interrupted_batches_match_table_definition(
    spark, awkward_folder
):
    feeds = Feeds(spark, awkward_folder)
    warehouse = create_loaded_warehouse(feeds)
    assert apply_customer_batches(warehouse, batches(feeds, -1, 1, 2)) == [night(-1)]
    with stopping_before("set_properties", call=3):
        apply_customer_batches(warehouse, batches(feeds, 2, 31, 60, 180))
    backdated_df = batches(feeds, 380).withColumn(
        "loaded_at", utc_timestamp_lit(night(100))
    )
    assert apply_customer_batches(
        warehouse, batches(feeds, 1, 181, 340, 370, 380).union(backdated_df)
    ) == [night(100)]
    assert_table_matches_definition(
        read_history_tables(warehouse), awkward_folder, "history_next_batch_run"
    )


def test_multi_batch_load_matches_sequential_merges(spark, awkward_folder):
    feeds = Feeds(spark, awkward_folder)
    bulk_warehouse = create_loaded_warehouse(feeds)
    sequential_warehouse = create_loaded_warehouse(feeds)
    apply_customer_batches(bulk_warehouse, batches(feeds, 1, 2, 31))
    initialize_scd_table(sequential_warehouse, 3, INITIAL_LOAD_TIME)
    for day in (1, 2, 31):
        merge_customers(
            sequential_warehouse,
            3,
            prepare_customer_batch(batches(feeds, day)),
            night(day),
        )
    assert_same_rows(
        *(
            warehouse.read(SCD_TABLES[3]).drop(MERGED_AT)
            for warehouse in (bulk_warehouse, sequential_warehouse)
        )
    )
