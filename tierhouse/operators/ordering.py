"""Ordered window operations on sequences too large for a single task.

Rows are range partitioned into slices, which adapts to the data distribution. Each slice is processed
independently, and only a few boundary rows are combined across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tierhouse.session import materialize


def with_range_slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range partition by `order_by` and add each row's partition id as `_slice`."""
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def slice_windows(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return two per-key windows: one within a slice, and one over the boundary (`_edge`) rows of all slices."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    boundary_window = Window.partitionBy(
        *keys, when(~col("_edge"), col("_slice"))
    ).orderBy(*order_by)
    return slice_window, boundary_window


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row, or null. `order_by` must have no ties."""
    slice_window, boundary_window = slice_windows(keys, order_by)
    previous_row = lag(struct(*columns))
    return (
        with_range_slice(df, [*keys, *order_by])
        .withColumn("previous", previous_row.over(slice_window))
        .withColumn(
            "_edge",
            col("previous").isNull() | lead("_slice").over(slice_window).isNull(),
        )
        .withColumn(
            "previous", coalesce("previous", previous_row.over(boundary_window))
        )
        .drop("_slice", "_edge")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global row number starting at 1, sorted by `order_by` ascending with nulls first.

    Tied rows get consecutive numbers within one slice, so `order_by` should break ties in large groups to avoid skew.
    """
    ordered = with_range_slice(df, order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        ordered.withColumn("_serial", monotonically_increasing_id()), "numbered"
    )
    # One row per shuffle partition, so both the unpartitioned window and the broadcast are bounded.
    slice_stats = numbered.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_slice"))
    offsets = slice_stats.select(
        "_slice", (cumulative_count - col("last_serial")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return numbered.join(broadcast(offsets), "_slice").select(
        row_number.alias(output_column), *df.columns
    )
