"""Export the three sources using the file formats and names that the medallion job ingests."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tierhouse.operators.profiling import union_by_name
from tierhouse.session import run_concurrently, scratch_path
from tierhouse.sources.feeds import (
    CUSTOMER_SCHEMA,
    ITEMS_SCHEMA,
    ORDER_SCHEMA,
    PRODUCT_SCHEMA,
    Feeds,
)
from tierhouse.sources.files import list_complete_folders, mark_complete, write_files
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

CUSTOMER_FILES = "customers.csv"
PRODUCT_FILES = "products.parquet"
ORDER_FILES = "orders.json"

# Maps each file format to its (feed name, folder name, schema).
_EXPORT_SPECS = {
    "csv": (
        "crm_customers",
        CUSTOMER_FILES,
        "city string, customer_id bigint, customer_name string",
    ),
    "parquet": ("erp_products", PRODUCT_FILES, PRODUCT_SCHEMA),
    "json": ("shop_orders", ORDER_FILES, ORDER_SCHEMA),
}
_EXPORT_TABLES = {
    "csv": Table.EXPORT_CUSTOMERS,
    "parquet": Table.EXPORT_PRODUCTS,
    "json": Table.EXPORT_ORDERS,
}


def export_sources(feeds: Feeds, export_root: str) -> str:
    """Write customers as CSV, products as Parquet and orders as JSON Lines, and return the export path.

    Each export goes to a new folder in `export_root`, which `get_latest_export_path` returns only after all three
    sources are written. Readers therefore never see a partial or mixed export, and nothing in `export_root` is deleted.
    Executors write the files using the feeds' own data types, so a nullable id is never coerced to a float.
    """
    export_path = (
        f"{export_root.rstrip('/')}/export-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )

    def export_feed(file_format: str) -> None:
        feed_name, folder_name, schema = _EXPORT_SPECS[file_format]
        write_files(
            feeds.read(feed_name).to(StructType.fromDDL(schema)),
            _export_data_path(export_path, folder_name),
            file_format,
        )

    run_concurrently(
        feeds.spark,
        *(partial(export_feed, file_format) for file_format in _EXPORT_SPECS),
    )
    mark_complete(feeds.spark, export_path)
    return export_path


def _export_data_path(export_path: str, folder_name: str) -> str:
    """Return a source's partition path, which sets `source_file` to the export name so it sorts chronologically."""
    return f"{export_path}/{folder_name}/source_file={export_path.rpartition('/')[2]}"


def publish_export(warehouse: Warehouse, export_root: str) -> None:
    """Point `export_customers`, `export_products` and `export_orders` at the latest complete export."""
    export_path = get_latest_export_path(warehouse.spark, export_root)
    for file_format, (_, folder_name, schema) in _EXPORT_SPECS.items():
        warehouse.point_at(
            _EXPORT_TABLES[file_format],
            _export_data_path(export_path, folder_name),
            file_format,
            schema,
        )


def get_latest_export_path(spark: SparkSession, export_root: str) -> str:
    """Return the path of the latest complete export in `export_root`."""
    export_paths = list_complete_folders(spark, export_root)
    if not export_paths:
        raise FileNotFoundError(f"{export_root} holds no complete export.")
    return export_paths[-1]


def read_export(spark: SparkSession, export_root: str) -> DataFrame:
    """Return all rows of the latest export, labeled by `file_format`. Columns missing from a source are null."""
    warehouse = Warehouse.scratch(spark)
    publish_export(warehouse, export_root)
    combined = union_by_name(
        warehouse.read(table).withColumn("file_format", lit(file_format))
        for file_format, table in _EXPORT_TABLES.items()
    )
    schema = f"{CUSTOMER_SCHEMA}, {PRODUCT_SCHEMA}, order_id bigint, order_date string, {ITEMS_SCHEMA}"
    return combined.to(StructType.fromDDL(f"file_format string, {schema}"))


def source_format_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three sources and return the rows read back from the exported files."""
    export_root = scratch_path(spark, "export")
    export_sources(Feeds(spark, folder), export_root)
    return read_export(spark, export_root)
