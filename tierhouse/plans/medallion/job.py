"""End-to-end medallion job, from source files to the serving view."""

import logging

from pyspark.sql import DataFrame

from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.medallion.bronze import (
    ingest_customers,
    ingest_orders,
    ingest_products,
)
from tierhouse.plans.medallion.export import CUSTOMER_FILES, ORDER_FILES, PRODUCT_FILES
from tierhouse.plans.medallion.gold import create_sales_view
from tierhouse.plans.medallion.silver import (
    build_customer_dimension,
    kept_orders,
    build_product_dimension,
    build_sales_fact,
    write_star_schema,
)
from tierhouse.plans.model import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tierhouse.plans.quality.sources import profile_business_key
from tierhouse.session import run_concurrently
from tierhouse.sources.files import is_complete
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

logger = logging.getLogger(__name__)


def run_medallion(
    warehouse: Warehouse, source_folder: str, by_header: bool = False
) -> DataFrame:
    """Ingest new files into bronze, report duplicate ids, rebuild silver, and return the serving view.

    `source_folder` contains `customers.csv`, `products.parquet` and `orders.json`, each a file or a folder of files.
    Previously ingested files are skipped, so an interrupted job can safely be rerun.
    See `ingest_customers` for `by_header`, which is always enabled for a folder written by `export_sources`.
    """
    spark = warehouse.spark
    customers_path = f"{source_folder}/{CUSTOMER_FILES}"
    by_header = by_header or is_complete(spark, source_folder)
    run_concurrently(
        spark,
        lambda: ingest_customers(
            warehouse, customers_path, by_header=by_header
        ).awaitTermination(),
        lambda: ingest_products(
            warehouse, f"{source_folder}/{PRODUCT_FILES}"
        ).awaitTermination(),
        lambda: ingest_orders(
            warehouse, f"{source_folder}/{ORDER_FILES}"
        ).awaitTermination(),
    )
    run_concurrently(
        spark, lambda: report_duplicates(warehouse), lambda: rebuild_silver(warehouse)
    )
    return create_sales_view(warehouse)


def report_duplicates(warehouse: Warehouse) -> dict[str, int]:
    """Log and return the number of duplicated business keys in each bronze table."""
    business_keys = {
        Table.BRONZE_CUSTOMERS: "customer_id",
        Table.BRONZE_PRODUCTS: "product_id",
        Table.BRONZE_ORDERS: "order_id",
    }
    profile = union_by_name(
        profile_business_key(table.value, warehouse.read(table), key)
        for table, key in business_keys.items()
    )
    duplicate_counts = {
        row.source_table: row.duplicate_keys for row in profile.collect()
    }
    for table, count in duplicate_counts.items():
        logger.log(
            logging.WARNING if count else logging.INFO,
            "%s: %d duplicate %s values",
            table,
            count,
            business_keys[table],
        )
    return duplicate_counts


def rebuild_silver(warehouse: Warehouse) -> None:
    """Rebuild the silver star schema from all bronze data.

    Export names sort by date, so the greatest `source_file` is the latest. Within an export, attribute values break
    ties to keep deduplication deterministic. For products, `arrival_no` takes precedence if the ERP provides it.
    """
    products = warehouse.read(Table.BRONZE_PRODUCTS)
    product_order_by = ["arrival_no"] if "arrival_no" in products.columns else []
    write_star_schema(
        warehouse,
        build_customer_dimension(
            warehouse.read(Table.BRONZE_CUSTOMERS),
            ["source_file", *CUSTOMER_ATTRIBUTES],
        ),
        build_product_dimension(
            products, [*product_order_by, "source_file", *PRODUCT_ATTRIBUTES]
        ),
        build_sales_fact(
            kept_orders(warehouse.read(Table.BRONZE_ORDERS), ["source_file", "items"]),
            products,
        ),
    )
