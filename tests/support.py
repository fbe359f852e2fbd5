"""Helpers for building small inputs and comparing results regardless of row order."""

import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tierhouse.definitions import load_sql_definition, expand_sql_references
from tierhouse.session import session_builder
from tierhouse.sources.warehouse import BUCKETS_SETTING


def create_spark_session(folder: Path) -> SparkSession:
    """Create a local session with a time zone far from UTC to expose results that depend on the session time zone."""
    spark = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(BUCKETS_SETTING, "3")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .config("spark.checkpoint.dir", str(folder / "scratch"))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_test_data_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def night(day: int) -> datetime:
    """Return the nightly load timestamp (02:00) `day` days after 2025-01-01."""
    return datetime(2025, 1, 1, 2) + timedelta(days=day)


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB over views of the tables in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(statement)


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    """Run a statement and return its rows, expanding `{name}` placeholders to the library's SQL definitions."""
    return run_sql(folder, expand_sql_references(statement)).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, converting nested lists and structs to tuples too."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    expected = run_sql(folder, statement)
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def assert_table_matches_definition(
    df: DataFrame, folder: str, definition_name: str
) -> None:
    """Assert that `df` matches the named SQL definition, comparing only the columns that the definition returns."""
    expected = run_sql(folder, load_sql_definition(definition_name))
    assert_same_rows(df.select(*expected.columns), expected.fetchall())


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
