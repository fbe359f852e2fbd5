"""Skew-resistant joins for tables with hot keys. None of them forces a broadcast."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tierhouse.functions.timestamps import epoch_seconds
from tierhouse.session import shuffle_partitions

# Approximate number of rows on each side of a tile in `tiled_inner_join`.
TILE_ROWS = 256


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a dimension with few rows per key. Null keys never match.

    Spark broadcasts a small dimension; otherwise adaptive query execution splits skewed partitions. Splitting requires
    both sides to come directly from the join's own shuffle, which is skipped for a dimension that was just grouped by
    the join key. Wrapping the key in a no-op expression forces that shuffle.
    """
    rekeyed_dimension = dimension.withColumns(
        {key: when(col(key).isNotNull(), col(key)) for key in keys}
    )
    return rows.join(rekeyed_dimension, list(keys), how)


def known(rows: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `dimension`, which may have duplicate keys. Null keys never match."""
    return lookup(rows, dimension.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def find_orphans(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `dimension`, including those with a null key."""
    return lookup(rows, dimension.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def with_match_flag(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key exists in `dimension`."""
    dimension_keys = dimension.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, dimension_keys, keys, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def left_join_null_safe(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the non-key columns of `right`, which must have at most one row per key. Keys are compared null-safely."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    return rows.join(
        right.withColumnsRenamed(key_aliases), _null_safe_join_conditions(keys), "left"
    ).drop(*key_aliases.values())


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `left` rows whose key is in `right`, which has few rows per key. Keys are compared null-safely."""
    return left.join(
        _select_with_other_prefix(right, keys),
        _null_safe_join_conditions(keys),
        "left_semi",
    )


def anti_join_null_safe(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `right`, which has few rows per key. Keys are compared null-safely."""
    return rows.join(
        _select_with_other_prefix(right, keys),
        _null_safe_join_conditions(keys),
        "left_anti",
    )


def filter_new_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet in `existing`. Keys are compared null-safely.

    The existing keys are first semi-joined to the batch, so a small batch never causes a large table to be shuffled.
    """
    return anti_join_null_safe(
        batch, semi_join_null_safe(existing.select(*keys), batch, keys).distinct(), keys
    )


def filter_newer_versions(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the batch rows whose `version_col` exceeds their key's existing maximum. Keys are compared null-safely."""
    max_versions = existing.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    is_stale = col(version_col) <= col(f"_other_{version_col}")
    return batch.join(
        _select_with_other_prefix(max_versions, [*keys, version_col]),
        [*_null_safe_join_conditions(keys), is_stale],
        "left_anti",
    )


def tiled_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Inner join on keys with many rows on both sides. `size_col` holds each key's row count on the larger side.

    Spark balances tasks by input size and cannot detect that such a key produces quadratic output. Each side of a key
    is therefore hashed into blocks, and every pair of blocks (a tile) is joined separately, spreading the key across
    tasks. A null `size_col` marks a key with few rows.
    """
    num_blocks = greatest(ceil(col(size_col) / TILE_ROWS), lit(1))
    tile_keys = [*keys, "_left_block", "_right_block"]

    def salt_and_replicate(
        rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        block = pmod(xxhash64(*rows.columns), num_blocks).alias(block_col)
        tiled = rows.select(
            "*", block, explode(sequence(lit(0), num_blocks - 1)).alias(other_block_col)
        ).drop(size_col)
        return tiled.repartition(shuffle_partitions(rows.sparkSession), *tile_keys)

    return (
        salt_and_replicate(left, *tile_keys[-2:])
        .join(salt_and_replicate(right, *reversed(tile_keys[-2:])), tile_keys)
        .drop(*tile_keys[-2:])
    )


def _select_with_other_prefix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*(col(column).alias(f"_other_{column}") for column in columns))


def _null_safe_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]


def as_of(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    then: Mapping[str, str],
    now: Mapping[str, str],
) -> DataFrame:
    """Point-in-time join: add values from the version valid at `time_col` (`then`) and the current version (`now`).

    `history` must be a valid SCD type 2 table; `then` and `now` map output names to its columns. Each event produces
    exactly one row, with nulls where no version matches.

    A range join on the key alone would compare every event of a hot key with every one of its versions. Instead, each
    key's history is split into as many equal-width time bins as it has versions, and events join on key and bin. This
    at most doubles the history, spreads the key across tasks and leaves only a few versions to check per event.
    """
    key_window = Window.partitionBy(*keys)
    start_seconds = epoch_seconds("start_date")
    version_count = count("*").over(key_window)
    origin = F.min(start_seconds).over(key_window)
    history_with_bins = history.withColumns(
        {
            "_origin": origin,
            "_width": floor(
                (F.max(start_seconds).over(key_window) - origin) / version_count
            )
            + 1,
            "_last_period": version_count - 1,
        }
    )

    def bin_index(column: str) -> Column:
        return least(
            floor((epoch_seconds(column) - col("_origin")) / col("_width")),
            "_last_period",
        )

    def alias_columns(columns: Mapping[str, str]) -> list[Column]:
        return [col(column).alias(name) for name, column in columns.items()]

    current = history_with_bins.filter("is_current").select(
        *keys, "_origin", "_width", "_last_period", *alias_columns(now)
    )
    binned_versions = history_with_bins.select(
        *(col(key).alias(f"_version_{key}") for key in keys),
        explode(sequence(bin_index("start_date"), bin_index("end_date"))).alias(
            "_version_period"
        ),
        col("start_date").alias("_from"),
        col("end_date").alias("_until"),
        *alias_columns(then),
    )
    binned_events = lookup(events, current, keys, "left").withColumn(
        "_period", bin_index(time_col)
    )
    conditions = [col(key) == col(f"_version_{key}") for key in keys] + [
        col("_period") == col("_version_period"),
        col("_from") <= col(time_col),
        col("_until").isNull() | (col(time_col) < col("_until")),
    ]
    return binned_events.join(binned_versions, conditions, "left").select(
        *events.columns, *then, *now
    )
