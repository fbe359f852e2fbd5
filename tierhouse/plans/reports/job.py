"""Reporting job that rebuilds the gold dashboard tables from the stored silver star schema."""

from functools import partial

from tierhouse.plans.medallion.gold import stored_sales
from tierhouse.plans.reports.customers import cohort_retention, customer_value
from tierhouse.plans.reports.estimates import buyer_sketches
from tierhouse.plans.reports.revenue import daily_trend, revenue_cube, top_products
from tierhouse.session import run_concurrently
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

REPORTS = {
    Table.GOLD_REVENUE_CUBE: revenue_cube,
    Table.GOLD_DAILY_TREND: daily_trend,
    Table.GOLD_TOP_PRODUCTS: top_products,
    Table.GOLD_CUSTOMER_VALUE: customer_value,
    Table.GOLD_COHORT_RETENTION: cohort_retention,
    Table.GOLD_BUYER_SKETCHES: buyer_sketches,
}


def publish_reports(warehouse: Warehouse) -> None:
    """Overwrite each table in `REPORTS`. A failed report keeps its previous rows and does not block the others."""
    sales = stored_sales(warehouse)
    steps = (
        partial(warehouse.overwrite, table, build_report(sales))
        for table, build_report in REPORTS.items()
    )
    run_concurrently(warehouse.spark, *steps)
