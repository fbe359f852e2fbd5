"""Daily revenue aggregates, maintained incrementally from the order stream.

Late and resent orders can be up to a year old, so recomputing the affected days would scan a year of sales for
every micro-batch. Instead, each batch adds its order lines to the totals and subtracts the lines it replaces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.timestamps import truncate_to_day
from tierhouse.operators.joins import (
    lookup,
    filter_newer_versions,
    semi_join_null_safe,
    with_match_flag,
)
from tierhouse.operators.profiling import union_by_name
from tierhouse.operators.star import flatten
from tierhouse.plans.medallion.silver import kept_orders, build_product_dimension
from tierhouse.plans.model import CUSTOMER_KEY, ORDER_KEY, ORDER_KEY_SCHEMA, PRODUCT_KEY
from tierhouse.session import cached
from tierhouse.sources.feeds import Feeds, FeedStreams
from tierhouse.sources.upserts import UpsertTable
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.runner import start_foreach_batch
from tierhouse.tables import Table

_GROUP_KEY = ["order_day", "product_category"]
# Each sale's contribution to the running sums. The counts distinguish a sum with no non-null inputs, reported as
# null, from a sum of zero. Revenue is summed as a decimal so that subtracting a replaced line is exact. Amounts too
# large for the decimal type are summed separately. Non-finite amounts are only counted, NaN as both +inf and -inf.
_IS_OVERSIZED_REVENUE = "abs(revenue) >= 1e24 AND abs(revenue) < double('inf')"
_RUNNING_SUMS = {
    "line_count": "1",
    "quantity_count": "int(quantity IS NOT NULL)",
    "quantity_sum": "cast(quantity AS decimal(38))",
    "revenue_count": "int(revenue IS NOT NULL)",
    "revenue_sum": "cast(if(abs(revenue) < 1e24, revenue, 0) AS decimal(38, 9))",
    "vast_count": f"int({_IS_OVERSIZED_REVENUE})",
    "vast_sum": f"if({_IS_OVERSIZED_REVENUE}, revenue, 0)",
    "infinite_gains": "int(revenue IN (double('inf'), double('nan')))",
    "infinite_losses": "int(revenue IN (double('-inf'), double('nan')))",
}
_TOTAL_REVENUE_EXPR = """
    double(round(revenue_sum, 2)) + vast_sum
    + if(infinite_gains > 0, double('inf'), 0) - if(infinite_losses > 0, double('inf'), 0)
"""
_TOTALS_SCHEMA = (
    "order_day date, product_category string, line_count bigint, units_sold bigint, total_revenue double, "
    "quantity_count bigint, quantity_sum decimal(38), revenue_count bigint, revenue_sum decimal(38, 9), "
    "vast_count bigint, vast_sum double, infinite_gains bigint, infinite_losses bigint"
)
_LINE_SCHEMA = f"{ORDER_KEY_SCHEMA}, arrival_no bigint, product_category string, quantity bigint, revenue double, is_sale boolean"


def follow_daily_revenue(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains line count, units sold and revenue per day and product category.

    Lines are stored with their computed revenue, so replacing one subtracts its original amount even after a price
    change.
    """
    priced_lines_table = UpsertTable(
        warehouse, Table.GOLD_PRICED_LINES, _LINE_SCHEMA, ORDER_KEY, shown="is_sale"
    )
    warehouse.create(Table.GOLD_DAILY_REVENUE, _TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_orders = kept_orders(batch_df)
        with priced_lines_table.stored_rows(batch_orders) as existing_lines:
            newer_orders = filter_newer_versions(
                batch_orders, existing_lines, ORDER_KEY, "arrival_no"
            )
            with cached(
                _build_priced_lines(newer_orders, customers, products)
            ) as new_lines:
                # Update the totals first: after the upsert, a replayed batch could no longer read the replaced lines.
                _update_totals_idempotently(
                    warehouse,
                    load_id,
                    added=new_lines,
                    removed=semi_join_null_safe(
                        existing_lines, newer_orders, ORDER_KEY
                    ),
                )
                priced_lines_table.upsert(new_lines)

    return start_foreach_batch(
        warehouse, Table.GOLD_DAILY_REVENUE, orders, process_batch, every
    )


def _build_priced_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Explode each order into at least one priced line. `is_sale` flags lines with a matching customer and product."""
    items = flatten(
        with_match_flag(orders, customers, CUSTOMER_KEY, "has_customer"),
        "items",
        keep_empty=True,
    )
    prices = build_product_dimension(products).select(
        *PRODUCT_KEY, "category", "price", lit(True).alias("has_product")
    )
    return lookup(items, prices, PRODUCT_KEY, "left").selectExpr(
        *ORDER_KEY,
        "arrival_no",
        "category AS product_category",
        "quantity",
        "quantity * price AS revenue",
        "has_customer AND has_product IS NOT NULL AS is_sale",
    )


def _compute_deltas(lines: DataFrame, sign: str) -> DataFrame:
    delta_columns = (
        expr(f"{sign}({expression})").alias(name)
        for name, expression in _RUNNING_SUMS.items()
    )
    return lines.filter("is_sale").select(
        truncate_to_day("order_date").alias("order_day"),
        "product_category",
        *delta_columns,
    )


def _update_totals_idempotently(
    warehouse: Warehouse, load_id: str, added: DataFrame, removed: DataFrame
) -> None:
    """Apply one batch's deltas to the totals. `load_id` is recorded in the same write, so a replay is a no-op."""
    table = Table.GOLD_DAILY_REVENUE
    properties = warehouse.properties(table)
    if properties.get("last_load") == load_id:
        return
    totals_and_deltas = union_by_name(
        [
            warehouse.read(table),
            _compute_deltas(added, "+"),
            _compute_deltas(removed, "-"),
        ]
    )
    sums = totals_and_deltas.groupBy(*_GROUP_KEY).agg(
        *(F.sum(column).alias(column) for column in _RUNNING_SUMS)
    )
    non_empty_groups = sums.filter("line_count > 0").withColumn(
        "vast_sum", expr("if(vast_count > 0, vast_sum, 0)")
    )
    totals = non_empty_groups.withColumns(
        {
            "units_sold": when(
                col("quantity_count") > 0, col("quantity_sum").try_cast("bigint")
            ),
            "total_revenue": when(col("revenue_count") > 0, expr(_TOTAL_REVENUE_EXPR)),
        }
    )
    warehouse.overwrite(table, totals, properties={**properties, "last_load": load_id})


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available orders and return the daily totals per product category."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    customers = feeds.read("crm_customers")
    products = feeds.read("erp_products")
    follow_daily_revenue(
        warehouse, FeedStreams(spark, folder).orders(), customers, products
    ).awaitTermination()
    return warehouse.read(Table.GOLD_DAILY_REVENUE).select(
        *_GROUP_KEY, "line_count", "units_sold", "total_revenue"
    )
