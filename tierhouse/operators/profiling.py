"""Key and column profiling, and diffs between two builds of a table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    row_number,
    trim,
    when,
)
from pyspark.sql.types import StringType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each key, including null keys."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return count_rows_by_key(df, keys).filter("row_count > 1")


def profile_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness metrics for `keys`."""
    total_rows = coalesce(F.sum("row_count"), lit(0))
    return count_rows_by_key(df, keys).agg(
        lit(",".join(keys)).alias("key_column"),
        total_rows.alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("row_count") > 1).alias("duplicate_keys"),
        (total_rows - count("*")).alias("surplus_rows"),
    )


def profile_columns(df: DataFrame, prefix: str = "") -> DataFrame:
    """Return one row per column with null and exact distinct counts, plus blank count and max length for strings.

    Each column is scanned separately and aggregated to value counts before the metrics are computed.
    """

    def profile_column(name: str) -> DataFrame:
        value = col("value")
        is_string = isinstance(df.schema[name].dataType, StringType)

        def count_where(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, col("row_count"))), lit(0))

        return count_rows_by_key(df.select(col(name).alias("value")), ["value"]).agg(
            lit(prefix + name).alias("column_name"),
            count_where(lit(True)).alias("value_count"),
            count_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            (
                count_where(trim(value) == "")
                if is_string
                else lit(None).cast("bigint")
            ).alias("blank_count"),
            (F.max(length(value)) if is_string else lit(None).cast("int")).alias(
                "max_length"
            ),
        )

    return union_by_name(map(profile_column, df.columns))


def preview_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered as `preview_position`. Each task emits only its top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        "preview_position", row_number().over(Window.orderBy(*order_by))
    )


def diff_by_key(
    old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Return the keys whose rows differ between two builds, compared as multisets, with each side's count and sum."""
    combined = union_by_name(
        [old.withColumn("_is_old", lit(True)), new.withColumn("_is_old", lit(False))]
    )
    row_counts = combined.groupBy(*old.columns).agg(
        count_if("_is_old").alias("old_lines"),
        count_if(~col("_is_old")).alias("new_lines"),
    )
    totals = row_counts.groupBy(*keys).agg(
        expr("bool_or(old_lines <> new_lines)").alias("differs"),
        *(F.sum(f"{side}_lines").alias(f"{side}_lines") for side in ("old", "new")),
        *(
            F.sum(expr(f"nullif({side}_lines, 0) * {measure}")).alias(
                f"{side}_{measure}"
            )
            for side in ("old", "new")
        ),
    )
    change_type = expr(
        "CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed' ELSE 'changed' END"
    )
    return totals.filter("differs").select(
        *keys,
        change_type.alias("change_type"),
        "old_lines",
        "new_lines",
        f"old_{measure}",
        f"new_{measure}",
    )
