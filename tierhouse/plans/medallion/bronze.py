"""Bronze layer: ingest source files into append-only tables, typed but otherwise unchanged.

Both nightly and continuous ingestion use a file stream, so each file is ingested exactly once across job
restarts. Lines that do not match the schema are quarantined along with their source file name and path.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    schema_of_variant,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.text import is_single_json_object
from tierhouse.functions.timestamps import parse_iso
from tierhouse.operators.profiling import union_by_name
from tierhouse.session import run_concurrently
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.files import (
    CSV_DIALECT,
    parse_csv_line,
    read_file_stream,
    group_files_by_header,
    parse_json_line,
    read_line_stream,
    read_csv_records,
    with_provenance,
)
from tierhouse.sources.warehouse import LOAD_ID, Warehouse
from tierhouse.streaming.runner import start_foreach_batch
from tierhouse.tables import Table

CUSTOMER_CSV_HEADER = ["city", "customer_id", "customer_name"]
PROVENANCE_COLUMNS = ["source_file", "source_file_path"]

# Data type and validation regex for each of the CRM's non-string columns.
_CUSTOMER_TYPES = {
    "customer_id": ("bigint", r"[+-]?\d+"),
    "enrolled_on": ("date", r"\d{4}-\d\d-\d\d"),
}

# Fields are read as variants where Spark would otherwise coerce a number to a string, or drop an id like `57.0`.
_ORDER_JSON_SCHEMA = "order_id bigint, customer_id variant, order_date variant, items array<struct<product_id variant, quantity bigint>>"


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse the CRM's CSV lines. Set `rejected_line` unless there are three fields and the id is an integer or null."""
    fields = parse_csv_line("line", CUSTOMER_CSV_HEADER)
    records = lines.filter(col("line") != ",".join(CUSTOMER_CSV_HEADER)).withColumn(
        "fields", fields
    )
    raw_id = col("fields.customer_id")
    customer_id = _cast_customer_field(raw_id, "customer_id")
    is_valid = col("fields.malformed").isNull() & (
        raw_id.isNull() | customer_id.isNotNull()
    )
    return records.select(
        customer_id.alias("customer_id"),
        "fields.customer_name",
        "fields.city",
        *PROVENANCE_COLUMNS,
        _rejected_line_column(is_valid),
    )


def parse_customer_records(records: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse CSV records using `header`. Set `rejected_line` unless each column has one field of the expected type.

    All records are rejected if the header lacks `customer_id` or has an empty, duplicate or reserved column name.
    """
    valid_names = {*header} - {"", *PROVENANCE_COLUMNS, LOAD_ID, "rejected_line"}
    is_valid_header = "customer_id" in valid_names and len(valid_names) == len(header)
    raw_fields = {
        name: col("fields")[index]
        for index, name in enumerate(header)
        if is_valid_header
    }
    is_valid = lit(is_valid_header) & col("malformed").isNull()
    for name in raw_fields.keys() & _CUSTOMER_TYPES:
        is_valid &= (
            raw_fields[name].isNull()
            | _cast_customer_field(raw_fields[name], name).isNotNull()
        )
    csv_line = to_csv(
        struct(*(col("fields")[index] for index in range(len(header)))), CSV_DIALECT
    )
    typed_columns = [
        _cast_customer_field(raw_value, name).alias(name)
        for name, raw_value in raw_fields.items()
    ]
    return records.withColumn("line", coalesce("malformed", csv_line)).select(
        *typed_columns, *PROVENANCE_COLUMNS, _rejected_line_column(is_valid)
    )


def _cast_customer_field(raw_value: Column, name: str) -> Column:
    if name not in _CUSTOMER_TYPES:
        return raw_value
    data_type, pattern = _CUSTOMER_TYPES[name]
    return when(raw_value.rlike(rf"^{pattern}\z"), raw_value.try_cast(data_type))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse the shop's JSON lines. Set `rejected_line` unless the line is a single object with the expected types."""
    records = lines.withColumn("order", parse_json_line("line", _ORDER_JSON_SCHEMA))
    raw_id = col("order.customer_id")
    decimal_id = raw_id.try_cast("decimal(38,18)")
    customer_id = when(decimal_id % 1 == 0, decimal_id.try_cast("bigint"))
    is_valid = (
        is_single_json_object("line")
        & col("order.malformed").isNull()
        & (
            _has_json_type(raw_id, "VOID")
            | (_has_json_type(raw_id, "BIGINT|DECIMAL") & customer_id.isNotNull())
        )
        & _has_json_type(col("order.order_date"), "VOID|STRING")
        & coalesce(
            forall(
                "order.items",
                lambda item: _has_json_type(item.product_id, "VOID|STRING"),
            ),
            lit(True),
        )
    )
    orders = records.select(
        "order.order_id",
        customer_id.alias("customer_id"),
        col("order.order_date").cast("string").alias("order_date"),
        col("order.items")
        .cast("array<struct<product_id: string, quantity: bigint>>")
        .alias("items"),
        *PROVENANCE_COLUMNS,
        _rejected_line_column(is_valid),
    )
    return orders.withColumn("order_date", parse_iso("order_date"))


def _has_json_type(value: Column, type_pattern: str) -> Column:
    return coalesce(schema_of_variant(value), lit("VOID")).rlike(f"^({type_pattern})")


def _rejected_line_column(is_valid: Column) -> Column:
    return when(is_valid, None).otherwise(col("line")).alias("rejected_line")


def ingest_customers(
    warehouse: Warehouse,
    path: str,
    trigger_interval: str | None = None,
    by_header: bool = False,
) -> StreamingQuery:
    """Start streaming the CRM's CSV file or folder into `bronze_customers`.

    Files with the default layout are read line by line, so large files are split across tasks and an unbalanced
    quote corrupts only one line. A file with a different header that includes `customer_id` is parsed using that
    header: its records may span lines, and its new columns are added to the table. With `by_header`, every file is
    parsed using its header.
    """

    def parse_batch(lines: DataFrame) -> DataFrame:
        files_by_header = {
            header: files
            for header, files in group_files_by_header(lines).items()
            if by_header
            or ("customer_id" in header and list(header) != CUSTOMER_CSV_HEADER)
        }
        default_layout_lines = lines.filter(
            ~col("source_file_path").isin(
                [file for files in files_by_header.values() for file in files]
            )
        )
        parsed_by_header = (
            parse_customer_records(
                read_csv_records(lines.sparkSession, files, len(header), path), header
            )
            for header, files in files_by_header.items()
        )
        return union_by_name(
            [
                parse_customer_lines(
                    lines.limit(0) if by_header else default_layout_lines
                ),
                *parsed_by_header,
            ]
        )

    stream = read_line_stream(warehouse.spark, path)
    table = Table.BRONZE_CUSTOMERS
    write_batch = _create_batch_writer(
        warehouse, parse_customer_lines(stream), table, Table.REJECTED_CUSTOMER_RECORDS
    )
    return start_foreach_batch(
        warehouse,
        table,
        stream,
        lambda lines, load_id: write_batch(parse_batch(lines), load_id),
        trigger_interval,
        path,
    )


def ingest_orders(
    warehouse: Warehouse, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start streaming the shop's JSON Lines file or folder into `bronze_orders`."""
    records = parse_order_lines(read_line_stream(warehouse.spark, path))
    write_batch = _create_batch_writer(
        warehouse, records, Table.BRONZE_ORDERS, Table.REJECTED_ORDER_RECORDS
    )
    return start_foreach_batch(
        warehouse, Table.BRONZE_ORDERS, records, write_batch, trigger_interval, path
    )


def ingest_products(
    warehouse: Warehouse, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start streaming the ERP's Parquet file or folder into `bronze_products`, using its schema at startup."""
    spark = warehouse.spark
    table = Table.BRONZE_PRODUCTS
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    records = with_provenance(read_file_stream(spark, path, "parquet", schema))
    warehouse.create(table, records.schema, partition_by=LOAD_ID)
    return start_foreach_batch(
        warehouse,
        table,
        records,
        lambda batch, load_id: warehouse.append_once(table, batch, load_id),
        trigger_interval,
        path,
    )


def _create_batch_writer(
    warehouse: Warehouse, records: DataFrame, table: str, rejected_table: str
) -> Callable[..., None]:
    """Create the tables for accepted and rejected `records`, and return a function that writes a batch to them."""

    def select_accepted(df: DataFrame) -> DataFrame:
        return df.filter("rejected_line IS NULL").drop("rejected_line")

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter("rejected_line IS NOT NULL").select(
            "rejected_line", *PROVENANCE_COLUMNS
        )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        batch.persist()
        try:
            warehouse.append_once(table, select_accepted(batch), load_id)
            warehouse.append_once(rejected_table, select_rejected(batch), load_id)
        finally:
            batch.unpersist()

    warehouse.create(table, select_accepted(records).schema, partition_by=LOAD_ID)
    warehouse.create(
        rejected_table, select_rejected(records).schema, partition_by=LOAD_ID
    )
    return write_batch


def delivery_counts(warehouse: Warehouse) -> DataFrame:
    """Return per-delivery and cumulative row counts for every `bronze_*` table that has a `loaded_at` column."""
    tables = {name: warehouse.read(name) for name in warehouse.tables("bronze_*")}
    counts = union_by_name(
        df.groupBy(lit(name).alias("table_name"), "loaded_at").agg(
            count("*").alias("rows_loaded")
        )
        for name, df in tables.items()
        if "loaded_at" in df.columns
    )
    running_total = F.sum("rows_loaded").over(
        Window.partitionBy("table_name").orderBy("loaded_at")
    )
    return counts.withColumn("rows_so_far", running_total)


def order_file_report(warehouse: Warehouse) -> DataFrame:
    """Return the accepted and rejected row counts, item count and latest order time for each ingested order export."""
    orders = warehouse.read(Table.BRONZE_ORDERS)
    accepted = orders.select(
        "source_file", "order_date", array_size("items").alias("items")
    )
    lines = union_by_name(
        [
            accepted,
            warehouse.read(Table.REJECTED_ORDER_RECORDS).select(
                "source_file", "rejected_line"
            ),
        ]
    )
    return lines.groupBy("source_file").agg(
        count_if(col("rejected_line").isNull()).alias("accepted_rows"),
        count("rejected_line").alias("rejected_rows"),
        coalesce(F.sum("items"), lit(0)).alias("item_count"),
        F.max("order_date").alias("last_order_date"),
    )


def bronze_products_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ERP's export into bronze and return every row unchanged, with its source file path."""
    warehouse = Warehouse.scratch(spark)
    ingest_products(
        warehouse, Feeds(spark, folder).path("erp_products")
    ).awaitTermination()
    return warehouse.read(Table.BRONZE_PRODUCTS).drop("source_file", LOAD_ID)


def bronze_append_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Append the initial exports and then the updates to bronze, and return the row counts for each delivery."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, folder)

    def append_feeds(table: str, *feed_names: str) -> None:
        for feed_name in feed_names:
            warehouse.append_once(
                table, feeds.read(feed_name).drop("changed_at"), load_id=feed_name
            )

    run_concurrently(
        spark,
        lambda: append_feeds(
            Table.BRONZE_CUSTOMERS, "crm_customers", "crm_customer_updates"
        ),
        lambda: append_feeds(
            Table.BRONZE_PRODUCTS, "erp_products", "erp_product_updates"
        ),
        lambda: append_feeds(Table.BRONZE_ORDERS, "shop_orders"),
    )
    return delivery_counts(warehouse)
