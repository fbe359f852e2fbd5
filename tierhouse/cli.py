"""Load and query a retailer's lakehouse with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierhouse.functions.timestamps import utc_timestamp_lit
from tierhouse.plans.history.merges import read_customer_batch, run_all_scd_types
from tierhouse.plans.history.next_batch import apply_customer_batches
from tierhouse.plans.medallion.export import export_sources, publish_export
from tierhouse.plans.medallion.job import run_medallion
from tierhouse.plans.model import INITIAL_LOAD_TIME
from tierhouse.plans.nightly import load_status, run_nightly
from tierhouse.plans.privacy import erase_customers, get_erasure_requests
from tierhouse.plans.reports.job import publish_reports
from tierhouse.plans.reset import reset_warehouse
from tierhouse.plans.vault.full_load import Sources, run_vault_load
from tierhouse.queries import discover_queries
from tierhouse.session import session_builder
from tierhouse.sources.compaction import compact_loads
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.jobs import STREAMS, start_stream
from tierhouse.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)


def _export(options: argparse.Namespace) -> None:
    """Export the feeds as CSV, Parquet and JSON Lines files for `medallion` to ingest, and print the output folder."""
    print(
        export_sources(
            Feeds(session_builder().getOrCreate(), options.feeds), options.target
        )
    )
    if options.schema:
        publish_export(_create_warehouse(options), options.target)


def _medallion(options: argparse.Namespace) -> None:
    """Ingest new export files into bronze, rebuild the silver star schema and create the serving view."""
    run_medallion(_create_warehouse(options), options.sources, options.by_header)


def _reports(options: argparse.Namespace) -> None:
    """Rebuild the gold report tables from the silver star schema."""
    publish_reports(_create_warehouse(options))


def _history(options: argparse.Namespace) -> None:
    """Apply a customer batch to four new copies of the customer dimension, one for each of SCD types 0 to 3."""
    run_all_scd_types(
        _create_warehouse(options),
        options.batch,
        options.batch_time,
        options.opening_time,
    )


def _vault(options: argparse.Namespace) -> None:
    """Rebuild the hubs, link and satellites from bronze, then apply a customer batch as an insert-only load."""
    warehouse = _create_warehouse(options)
    batch_df = read_customer_batch(warehouse.spark, options.batch)
    run_vault_load(
        warehouse,
        Sources.from_bronze(warehouse),
        options.opening_time,
        batch_df,
        options.batch_time,
    )


def _next_batch(options: argparse.Namespace) -> None:
    """Apply an incremental customer batch to the existing SCD type 0 to 3 tables and the customer satellite."""
    warehouse = _create_warehouse(options)
    load_metadata = {
        "arrival_no": lit(0),
        "loaded_at": utc_timestamp_lit(options.batch_time),
    }
    batch_df = read_customer_batch(warehouse.spark, options.batch).withColumns(
        load_metadata
    )
    if apply_customer_batches(warehouse, batch_df, options.opening_time):
        raise SystemExit("The batch is back-dated and was not applied.")


def _erase(options: argparse.Namespace) -> None:
    """Erase personal data from all stored tables for customers with an erasure request."""
    warehouse = _create_warehouse(options)
    erase_customers(
        warehouse,
        get_erasure_requests(
            Feeds(warehouse.spark, options.feeds).read("crm_customer_deletions")
        ),
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact the small loads of a bronze table into a few large files."""
    compact_loads(
        _create_warehouse(options), options.table, options.max_rows, options.order_by
    )


def _nightly(options: argparse.Namespace) -> None:
    """Merge pending deliveries into the fact table, the history tables and the vault."""
    warehouse = _create_warehouse(options)
    run_nightly(warehouse, Feeds(warehouse.spark, options.feeds), options.through)
    _show(load_status(warehouse))


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming query that updates one table as feed files arrive."""
    start_stream(
        options.name, _create_warehouse(options), options.feeds, options.every
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a named query against the feeds."""
    # Use an in-memory catalog so that scratch schemas created by queries do not accumulate in the metastore.
    spark = (
        session_builder()
        .config("spark.sql.catalogImplementation", "in-memory")
        .getOrCreate()
    )
    result_df = discover_queries()[options.name](spark, options.feeds)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _reset(options: argparse.Namespace) -> None:
    """Drop all tables and views created by the jobs and delete their data."""
    reset_warehouse(_create_warehouse(options))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(session_builder().getOrCreate(), options.schema, options.location)


def _show(df: DataFrame) -> None:
    df.show(truncate=64)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    schema, feeds, batch = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    schema.add_argument(
        "--schema", required=True, help="the catalog schema that holds the warehouse"
    )
    schema.add_argument(
        "--location",
        help="where the schema keeps its files (default: Spark's warehouse folder)",
    )
    feeds.add_argument(
        "--feeds", required=True, help="the folder of feeds, each named <feed>.parquet"
    )
    batch.add_argument(
        "--batch", required=True, help="a JSON-lines file or folder of customer records"
    )
    batch.add_argument(
        "--batch-time",
        default=datetime.now(UTC),
        help="when the batch applies (default: now)",
        **time_kwargs,
    )
    batch.add_argument(
        "--opening-time",
        default=INITIAL_LOAD_TIME,
        help="when the rows before it were loaded",
        **time_kwargs,
    )

    export = add_command("export", _export, feeds)
    export.add_argument("--target", required=True, help="the folder to export to")
    export.add_argument(
        "--schema", help="a schema whose tables export_* are to show the newest export"
    )
    export.add_argument("--location", help="where that schema keeps its files")
    medallion = add_command("medallion", _medallion, schema)
    medallion.add_argument("--sources", required=True, help="the folder of exports")
    medallion.add_argument(
        "--by-header", action="store_true", help="let all CSV records span lines"
    )
    add_command("reports", _reports, schema)
    add_command("history", _history, schema, batch)
    add_command("vault", _vault, schema, batch)
    add_command("next-batch", _next_batch, schema, batch)
    add_command("erase", _erase, schema, feeds)
    compact = add_command("compact", _compact, schema)
    compact.add_argument(
        "table",
        choices=[
            table.value for table in Table if table.startswith(("bronze", "rejected"))
        ],
    )
    compact.add_argument(
        "--max-rows",
        type=int,
        default=1_000_000,
        help="the most rows that a file may hold",
    )
    compact.add_argument(
        "--order-by",
        default="source_file",
        help="the column by which files follow each other",
    )
    add_command("nightly", _nightly, schema, feeds).add_argument(
        "--through", help="the last delivery to merge", **time_kwargs
    )
    stream = add_command("stream", _stream, schema, feeds)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="run until stopped, at an interval such as '1 minute' (default: catch up)",
    )
    query = add_command("query", _query, feeds)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `tierhouse list`"
    )
    query.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet (default: show the first rows)",
    )
    add_command("list", _list)
    add_command("reset", _reset, schema)
    return parser
