"""Deterministic deduplication: keep one row per key, selected by an explicit ordering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the full row with the greatest `order_by` value for each key. Null is treated as a regular key.

    Implemented as an aggregation, so hot keys are partially aggregated before the shuffle and unused columns are
    pruned. A single `order_by` column must not be null; with multiple columns, nulls sort lowest. Rows that tie
    should be exact duplicates.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `keep_latest`, but keep the row with the smallest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str, Column], Column],
) -> DataFrame:
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
