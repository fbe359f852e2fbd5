"""Erase customer PII on request. Keys and timestamps are preserved, so sales still join to their customer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from tierhouse.operators.joins import lookup
from tierhouse.operators.keys import ROW_KEY
from tierhouse.operators.profiling import union_by_name
from tierhouse.plans.history.merges import MERGED_AT
from tierhouse.plans.history.timelines import CUSTOMER_HISTORY
from tierhouse.plans.model import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY, drop_null_keys
from tierhouse.plans.vault.incremental import CUSTOMER_SATELLITE
from tierhouse.plans.vault.model import CUSTOMER_HUB
from tierhouse.session import cached, run_concurrently
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.upserts import storage_of
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

# Hashes of name and city could be brute-forced, so they are erased too.
PII_COLUMNS = [
    *CUSTOMER_ATTRIBUTES,
    "current_city",
    "previous_city",
    "email",
    "row_hash",
    "hash_diff",
]
# The first of these columns present in a table is used as its row timestamp.
_ROW_TIMESTAMP_COLUMNS = ["loaded_at", "start_date", "load_datetime", MERGED_AT]


def get_erasure_requests(deletions: DataFrame) -> DataFrame:
    """Return the deletion records that request erasure and have a non-null customer key."""
    return drop_null_keys(deletions, CUSTOMER_KEY).filter(
        lower(trim("reason")) == "erasure"
    )


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> None:
    """Set `PII_COLUMNS` to null for the customers in `requests`, which must have `customer_id` and `loaded_at`.

    Covers every pipeline table that contains customer names, including closed versions and superseded rows. Rows
    timestamped after the customer's latest request are kept; rows without a timestamp are erased. A table with PII to
    erase is rewritten atomically and its old files are deleted. Other tables are only scanned, so a rerun writes
    nothing. Source feeds, exported files and rejected lines are not covered.
    """
    table_listing = " ".join(warehouse.tables())
    views = warehouse.views()
    candidate_tables = [
        name
        for table in Table
        if table is not Table.EXPORT_CUSTOMERS
        for name in (table, storage_of(table))
    ]
    stored_tables = [
        name
        for name in candidate_tables
        if name in table_listing and name not in views and warehouse.exists(name)
    ]
    pii_tables = [
        name
        for name in stored_tables
        if "customer_name" in warehouse.read(name).columns
    ]
    with cached(_get_latest_requests(requests)) as latest_requests:
        run_concurrently(
            warehouse.spark,
            *(
                partial(_erase_table_pii, warehouse, table, latest_requests)
                for table in pii_tables
            ),
        )


def _get_latest_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*CUSTOMER_KEY).agg(F.max("loaded_at").alias("_asked_at"))


def _erase_table_pii(warehouse: Warehouse, table: str, asked: DataFrame) -> None:
    flagged = _with_erasure_flag(warehouse.recover(table), asked)
    pii_columns = [column for column in PII_COLUMNS if column in flagged.columns]
    if not flagged.filter("is_erased").dropna(how="all", subset=pii_columns).isEmpty():
        redacted_columns = {
            column: when(~col("is_erased"), col(column)) for column in pii_columns
        }
        warehouse.overwrite(
            table, flagged.withColumns(redacted_columns).drop("is_erased")
        )


def _with_erasure_flag(df: DataFrame, asked: DataFrame) -> DataFrame:
    if CUSTOMER_HUB.hash_column in df.columns:
        table_key = col(CUSTOMER_HUB.hash_column)
        request_key = CUSTOMER_HUB.hash()
    else:
        request_key = col(CUSTOMER_HUB.key)
        table_key = (
            col(ROW_KEY)[CUSTOMER_HUB.key] if ROW_KEY in df.columns else request_key
        )
    row_time = next(
        (col(column) for column in _ROW_TIMESTAMP_COLUMNS if column in df.columns),
        lit(None),
    )
    keyed_requests = asked.select(request_key.alias("_customer"), "_asked_at")
    is_erased = (coalesce(row_time, "_asked_at") <= col("_asked_at")).eqNullSafe(True)
    joined = lookup(
        df.withColumn("_customer", table_key), keyed_requests, ["_customer"], "left"
    )
    return joined.withColumn("is_erased", is_erased).drop("_customer", "_asked_at")


def store_customer_records(warehouse: Warehouse, feeds: Feeds) -> None:
    """Load the CRM export and its updates into bronze, the SCD Type 2 history and the customer satellite."""
    records = feeds.customer_records()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_once(
            Table.BRONZE_CUSTOMERS, records.drop("feed_rank"), "crm"
        ),
        lambda: CUSTOMER_HISTORY.load(warehouse, records),
        lambda: CUSTOMER_SATELLITE.load(warehouse, records),
    )


def erasure_report(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the bronze, history and satellite customer rows, flagging those covered by one of the `requests`."""

    def build_table_report(
        label: str, table: str, key_column: str, time_column: str, hash_expr: str
    ) -> DataFrame:
        return _with_erasure_flag(
            warehouse.read(table), _get_latest_requests(requests)
        ).selectExpr(
            f"'{label}' AS target_table",
            f"string({key_column}) AS customer_key",
            f"{time_column} AS row_time",
            *CUSTOMER_ATTRIBUTES,
            f"string({hash_expr}) AS change_hash",
            "is_erased",
        )

    return union_by_name(
        [
            build_table_report(
                "bronze", Table.BRONZE_CUSTOMERS, CUSTOMER_HUB.key, "loaded_at", "NULL"
            ),
            build_table_report(
                "history",
                CUSTOMER_HISTORY.table,
                CUSTOMER_HUB.key,
                "start_date",
                "row_hash",
            ),
            build_table_report(
                "satellite",
                CUSTOMER_SATELLITE.table,
                CUSTOMER_HUB.hash_column,
                "load_datetime",
                "hash_diff",
            ),
        ]
    )


def customer_erasure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer tables, apply all erasure requests and return the bronze, history and satellite rows."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)
    requests = get_erasure_requests(feeds.read("crm_customer_deletions"))
    store_customer_records(warehouse, feeds)
    erase_customers(warehouse, requests)
    return erasure_report(warehouse, requests)
