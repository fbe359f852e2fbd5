"""Helpers for inspecting shuffles in query and table write plans with automatic broadcast joins disabled."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tierhouse.session import settings

_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, _NO_BROADCAST_CONF), redirect_stdout(
        io.StringIO()
    ) as output:
        df.select("*").explain("formatted")
    return output.getvalue()


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle (Exchange node) in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


@contextmanager
def writes_into(spark: SparkSession, table: str) -> Iterator[list[str]]:
    """Capture the query plan of each insert into `table` made within the context."""
    plans = []
    original_insert_into = DataFrameWriter.insertInto

    def capturing_insert_into(writer, table_name, **kwargs):
        if table_name.endswith(f"{table}`"):
            # Spark removes a redundant repartition below a write, but not at the plan root. The limit mimics the write.
            plans.append(get_query_plan(writer._df.limit(10**9)))
        original_insert_into(writer, table_name, **kwargs)

    with settings(spark, _NO_BROADCAST_CONF), patch.object(
        DataFrameWriter, "insertInto", capturing_insert_into
    ):
        yield plans
