"""Key lookups of a batch in a large stored table whose composite key is packed into one struct column.

A null-safe join compares expressions over its key columns, so Spark shuffles even a table that is bucketed by them.
Struct equality is already null-safe: an equi-join on the struct returns the same rows and uses the bucketing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, struct
from pyspark.sql.types import IntegralType

ROW_KEY = "row_key"

# A gap smaller than one cell (2**_CELL_BITS keys) is too short to skip in a Parquet file.
_CELL_BITS = 12
_MOST_CELLS = 10_000
_MOST_RANGES = 64


def pack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the `keys` columns into the `ROW_KEY` struct."""
    return df.withColumn(ROW_KEY, struct(*keys)).drop(*keys)


def unpack_keys(df: DataFrame) -> DataFrame:
    """Expand the `ROW_KEY` struct back into top-level columns."""
    return df.select(f"{ROW_KEY}.*", "*").drop(ROW_KEY)


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `stored` rows whose packed key is in `batch`, with the key unpacked. The match is null-safe."""
    return unpack_keys(stored.join(pack_keys(batch, keys), ROW_KEY, "left_semi"))


def build_key_range_filter(batch: DataFrame, key: str, stored_key: str) -> Column:
    """Build a range predicate on `stored_key` that covers every `key` in `batch`, for data skipping on sorted files.

    The predicate excludes the widest gaps between the batch's keys, computed from a bounded min/max summary.
    For non-integer keys it is always true.
    """
    if not isinstance(batch.schema[key].dataType, IntegralType):
        return lit(True)
    for bits in range(_CELL_BITS, 64, 8):
        summary = batch.groupBy(shiftright(col(key).cast("long"), bits)).agg(
            F.min(key), F.max(key)
        )
        cells = summary.coalesce(1).take(_MOST_CELLS + 1)
        if len(cells) <= _MOST_CELLS:
            break
    ranges = sorted(
        (min_key, max_key) for cell, min_key, max_key in cells if cell is not None
    )
    gaps = [
        (end, start)
        for (_, end), (start, _) in zip(ranges, ranges[1:])
        if start - end > 2**_CELL_BITS
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MOST_RANGES - 1]
    bounds = (
        sorted(
            [
                ranges[0][0],
                ranges[-1][1],
                *(bound for gap in widest_gaps for bound in gap),
            ]
        )
        if ranges
        else []
    )
    predicates = [
        f"({stored_key} >= {start} AND {stored_key} <= {end})"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    if len(ranges) < len(cells):
        predicates.append(f"{stored_key} IS NULL")
    return expr(" OR ".join(predicates) or "false")
