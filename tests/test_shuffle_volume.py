"""Tests that the large jobs limit the number and width of the rows they shuffle."""

from tests.shuffles import get_query_plan, get_shuffled_columns
from tests.support import assert_table_matches_definition
from tierhouse import Feeds, Table
from tierhouse.plans.medallion.silver import build_fact_from_feeds
from tierhouse.plans.quality.orders import fact_grain_violations
from tierhouse.plans.reports.revenue import revenue_cube
from tierhouse.plans.vault.full_load import vault_full_load


def test_fact_composite_key_is_not_shuffled(spark, awkward_folder):
    fact_df = build_fact_from_feeds(Feeds(spark, awkward_folder))
    shuffled_columns = get_shuffled_columns(get_query_plan(fact_df))
    assert shuffled_columns and not any(
        "order_item_pk" in columns for columns in shuffled_columns
    )
    assert_table_matches_definition(fact_df, awkward_folder, "silver_fact_sales")


def test_grain_check_filters_out_unique_keys_before_distinct_count(
    spark, awkward_folder
):
    violations_df = fact_grain_violations(spark, awkward_folder)
    plan = get_query_plan(violations_df)
    assert plan.index(" > 1)") < plan.index("count(distinct")
    assert_table_matches_definition(
        violations_df, awkward_folder, "fact_grain_violations"
    )


def test_cube_expands_only_aggregates_and_counts_distinct_orders_per_group(spark):
    rows = [
        (1, "A", "X"),
        (1, "A", None),
        (1, None, "X"),
        (1, "A", "X"),
        (2, None, None),
        (None, "B", "X"),
    ]
    sales_df = spark.createDataFrame(
        rows, "order_id bigint, product_category string, delivery_city string"
    )
    cube_df = revenue_cube(sales_df.selectExpr("*", "1L AS quantity", "2D AS revenue"))
    assert "order_id" not in get_query_plan(cube_df).split(") Expand\n")[1]
    assert {row[:3]: row.order_count for row in cube_df.collect()} == {
        ("category_city", "A", "X"): 1,
        ("category_city", "A", None): 1,
        ("category_city", None, "X"): 1,
        ("category_city", None, None): 1,
        ("category_city", "B", "X"): 0,
        ("category", "A", None): 1,
        ("category", "B", None): 0,
        ("category", None, None): 2,
        ("city", None, "X"): 1,
        ("city", None, None): 2,
        ("total", None, None): 2,
    }


def test_key_summary_shares_one_shuffle_between_satellite_and_parent(
    spark, awkward_folder
):
    summary_df = vault_full_load(spark, awkward_folder)
    assert len(get_shuffled_columns(get_query_plan(summary_df))) == 3
    assert_table_matches_definition(summary_df, awkward_folder, "vault_full_load")
