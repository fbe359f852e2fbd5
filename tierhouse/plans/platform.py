"""The whole platform as runs that share nothing but the warehouse's location."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tierhouse.functions.timestamps import (
    TimestampLike,
    to_naive_utc,
    utc_timestamp_lit,
)
from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.history.merges import (
    SCD_TABLES,
    rebuild_scd_tables,
    prepare_customer_batch,
)
from tierhouse.plans.medallion.gold import create_sales_view
from tierhouse.plans.medallion.silver import (
    build_customer_dimension,
    kept_orders,
    build_product_dimension,
    build_sales_fact,
    write_star_schema,
)
from tierhouse.plans.model import BATCH_TIME, INITIAL_LOAD_TIME
from tierhouse.plans.vault.full_load import SNAPSHOT_BUILDERS, Sources, run_vault_load
from tierhouse.session import (
    cached,
    materialize,
    run_concurrently,
    scratch_path,
    settings,
)
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.upserts import storage_of
from tierhouse.sources.warehouse import Warehouse, generate_schema_name
from tierhouse.tables import SALES_VIEW, Table

_BRONZE_TABLES = [Table.BRONZE_CUSTOMERS, Table.BRONZE_PRODUCTS, Table.BRONZE_ORDERS]
_STAR_SCHEMA_TABLES = [
    Table.SILVER_DIM_CUSTOMERS,
    Table.SILVER_DIM_PRODUCTS,
    Table.SILVER_FACT_SALES,
]
PLATFORM_OBJECTS = [
    *_BRONZE_TABLES,
    *_STAR_SCHEMA_TABLES,
    SALES_VIEW,
    *SCD_TABLES.values(),
    *SNAPSHOT_BUILDERS,
]

# Parquet footers store row counts. Only Spark's V2 reader pushes counts down to them, and only for files read by path.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def ingest_and_refresh_star(
    warehouse: Warehouse, batches: dict[Table, DataFrame], load_id: str
) -> None:
    """Append each batch to its bronze table, idempotently per `load_id`, then refresh the star schema and its view."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        *(
            partial(warehouse.append_once, table, df, load_id)
            for table, df in batches.items()
        ),
    )
    bronze = Sources.from_bronze(warehouse)
    fact = build_sales_fact(kept_orders(bronze.orders), bronze.products)
    write_star_schema(
        warehouse,
        build_customer_dimension(bronze.customers),
        build_product_dimension(bronze.products),
        fact,
    )
    create_sales_view(warehouse)


def build_history_and_vault(
    warehouse: Warehouse,
    updates: DataFrame,
    opening_time: TimestampLike,
    batch_time: TimestampLike,
) -> None:
    """Build the SCD tables from stored silver and the Data Vault from stored bronze, with `updates` as the batch."""
    with cached(prepare_customer_batch(updates)) as batch:
        run_concurrently(
            warehouse.spark,
            lambda: rebuild_scd_tables(warehouse, batch, batch_time, opening_time),
            lambda: run_vault_load(
                warehouse,
                Sources.from_bronze(warehouse),
                opening_time,
                batch,
                batch_time,
            ),
        )


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return the `row_count` of each existing `PLATFORM_OBJECTS` entry. Views with backing storage count as tables."""
    views = warehouse.views()

    def count_rows(name: str) -> DataFrame:
        df = warehouse.read(name) if name in views else warehouse.read_by_path(name)
        is_view = name in views and not warehouse.exists(storage_of(name))
        return df.agg(
            lit(str(name)).alias("object_name"),
            lit("view" if is_view else "table").alias("object_type"),
            count("*").alias("row_count"),
        )

    with settings(warehouse.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        counts = materialize(
            union_by_name(
                count_rows(name) for name in PLATFORM_OBJECTS if warehouse.exists(name)
            ),
            "inventory",
        )
    # A pushed-down count returns null for an empty table.
    return counts.fillna(0, "row_count")


def warehouse_across_runs(
    spark: SparkSession, folder: str, handover: TimestampLike = datetime(2025, 12, 1)
) -> DataFrame:
    """Return each object's row count before and after a second run loads the orders delivered from `handover` on."""
    location = scratch_path(spark, "warehouse")
    sources = Sources.from_feeds(Feeds(spark, folder))
    is_first_run = col("loaded_at") < utc_timestamp_lit(handover)
    load_suffix = f"{to_naive_utc(handover):%Y%m%dT%H%M%S}"
    initial_batches = dict(
        zip(
            _BRONZE_TABLES,
            [sources.customers, sources.products, sources.orders.filter(is_first_run)],
        )
    )
    ingest_and_refresh_star(
        Warehouse(spark, generate_schema_name(), location),
        initial_batches,
        f"before-{load_suffix}",
    )

    # A new schema name simulates a fresh process: the first run's tables are not registered under it in the catalog.
    reopened = Warehouse(spark, generate_schema_name(), location)
    initial_counts = inventory(reopened).selectExpr(
        "object_name", "row_count AS rows_found"
    )
    ingest_and_refresh_star(
        reopened,
        {Table.BRONZE_ORDERS: sources.orders.filter(~is_first_run)},
        f"from-{load_suffix}",
    )
    build_history_and_vault(
        reopened,
        Feeds(spark, folder).read("crm_customer_updates"),
        INITIAL_LOAD_TIME,
        BATCH_TIME,
    )
    counts = inventory(reopened).join(initial_counts, "object_name", "left")
    return counts.select("object_name", "object_type", "rows_found", "row_count")
