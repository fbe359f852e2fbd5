"""Slowly changing dimensions (SCD): merge a batch with one row per key as type 0, 1, 2 or 3.

Both the dimension and the batch have a `row_hash` of their attribute columns. A null stored hash counts as a change,
so a row inserted by type 0 can still be updated later. Applying a batch is idempotent.

Each type has two forms: one returns only the changed rows, which is all that a stored table has to write, and the
other returns the full updated dimension.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tierhouse.functions.timestamps import TimestampLike, utc_timestamp_lit
from tierhouse.operators.joins import lookup
from tierhouse.operators.merge import enforce_unique_keys

_HASH_DIFFERS = "NOT (target.row_hash <=> source.row_hash)"


def find_new_members(
    dimension: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys and `columns` of the batch rows whose key is not in the dimension."""
    return enforce_unique_keys(batch.select(*keys, *columns), keys).join(
        dimension, list(keys), "left_anti"
    )


def type0(
    dimension: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply SCD type 0: insert new keys with `columns` and never update existing rows."""
    return dimension.unionByName(
        find_new_members(dimension, batch, keys, columns), allowMissingColumns=True
    )


def overwritten(
    dimension: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the rows that SCD type 1 or 3 inserts or updates, using a single join.

    Where the hash differs, `columns` are overwritten with the batch's values. `previous` maps each type 3 column,
    which is also overwritten, to the column that receives its prior value. Other attributes are unchanged.
    """
    previous = previous or {}
    assignments = {column: f"target.`{column}`" for column in dimension.columns}
    for column in assignments.keys() & batch.columns:
        assignments[column] = (
            f"if(target.{keys[0]} IS NULL, source.`{column}`, {assignments[column]})"
        )
    assignments |= {
        column: f"source.`{column}`"
        for column in (*keys, *columns, *previous, "row_hash")
    }
    assignments |= {
        previous_column: f"target.`{column}`"
        for column, previous_column in previous.items()
    }
    return _find_new_or_changed(dimension, batch, keys).selectExpr(
        *(f"{value} AS `{name}`" for name, value in assignments.items())
    )


def type1(
    dimension: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Apply SCD type 1: overwrite `columns` where the hash differs, and insert new keys."""
    return type3(dimension, batch, keys, previous={}, overwrite=columns)


def type3(
    dimension: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    previous: Mapping[str, str],
    overwrite: Sequence[str] = (),
) -> DataFrame:
    """Apply SCD type 3: keep the previous value alongside the current one (see `overwritten`), and insert new keys."""
    changed = overwritten(dimension, batch, keys, overwrite, previous)
    return (
        dimension.join(changed, list(keys), "left_anti")
        .select(dimension.columns)
        .union(changed)
    )


def open_versions(df: DataFrame, load_time: TimestampLike) -> DataFrame:
    """Mark each row as a current SCD type 2 version, valid from `load_time`."""
    return df.withColumns(
        {
            "is_current": lit(True),
            "start_date": utc_timestamp_lit(load_time),
            "end_date": lit(None).cast("timestamp_ntz"),
        }
    )


def new_versions(
    history: DataFrame, batch: DataFrame, keys: Sequence[str], load_time: TimestampLike
) -> DataFrame:
    """Return the rows that SCD type 2 closes or inserts, using a single join. Assumes at most one current row per key."""
    source_keys = [f"source.{key}" for key in keys]
    closed = {column: col(f"target.`{column}`") for column in history.columns}
    closed |= {
        "is_current": lit(False),
        "end_date": _validated_end_time(load_time, "target.start_date", source_keys),
    }
    inserted = {
        column: col(f"source.`{column}`") if column in batch.columns else lit(None)
        for column in closed
    }
    inserted |= {"is_current": lit(True), "start_date": utc_timestamp_lit(load_time)}
    closed, inserted = (
        struct(*(value.alias(name) for name, value in row.items()))
        for row in (closed, inserted)
    )
    versions = array_compact(array(when(col("target.is_current"), closed), inserted))
    return _find_new_or_changed(history.filter("is_current"), batch, keys).select(
        inline(versions)
    )


def type2(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    load_time: TimestampLike,
    trust_dates: bool = True,
) -> DataFrame:
    """Apply SCD type 2: close the current rows whose hash differs from the batch's, and insert the new versions.

    A batch row is inserted unless a current row has the same key and hash. The history may be inconsistent: a key can
    have several current rows or none. Rows that are already closed pass through without a shuffle.

    The query fails if it would close a version that starts after `load_time`, unless `trust_dates` is False.
    """
    batch = enforce_unique_keys(batch, keys)
    is_current = col("is_current").eqNullSafe(True)
    current = history.filter(is_current)
    batch_hashes = batch.select(*keys, col("row_hash").alias("_new_hash"))
    should_close = col("_new_hash").isNotNull() & ~col("row_hash").eqNullSafe(
        col("_new_hash")
    )
    closed_at = (
        _validated_end_time(load_time, "start_date", keys)
        if trust_dates
        else utc_timestamp_lit(load_time)
    )
    updated = lookup(current, batch_hashes, keys, "left").withColumns(
        {
            "is_current": ~should_close,
            "end_date": when(should_close, closed_at).otherwise(col("end_date")),
        }
    )
    join_keys = [*keys, "row_hash"]
    inserted = open_versions(
        batch.join(current.select(*join_keys).distinct(), join_keys, "left_anti"),
        load_time,
    )
    merged = updated.unionByName(inserted, allowMissingColumns=True).select(
        *history.columns
    )
    return history.filter(~is_current).unionByName(merged)


def _find_new_or_changed(
    dimension: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new or changed batch rows (`source`), left joined to their dimension rows (`target`)."""
    join_condition = [col(f"source.{key}") == col(f"target.{key}") for key in keys]
    return (
        enforce_unique_keys(batch, keys)
        .alias("source")
        .join(dimension.alias("target"), join_condition, "left")
        .filter(_HASH_DIFFERS)
    )


def _validated_end_time(
    load_time: TimestampLike, start_column: str, keys: Sequence[str]
) -> Column:
    error_message = concat(
        lit("Back-dated load: there is a later version of "),
        struct(*keys).cast("string"),
    )
    return when(
        col(start_column) > utc_timestamp_lit(load_time), raise_error(error_message)
    ).otherwise(utc_timestamp_lit(load_time))
