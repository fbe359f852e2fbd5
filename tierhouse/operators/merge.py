"""MERGE semantics and change detection for tables without native MERGE support. Nothing is modified in place."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    count_if,
    expr,
    first,
    lit,
    row_number,
    struct,
)

Expression = Column | str


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    when: Expression = "true",
    update: Mapping[str, Expression] | None = None,
    insert: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Return the target with matched rows updated and unmatched source rows inserted.

    Expressions are Columns or SQL strings that reference columns as `target.x` and `source.x`. Null keys never match.

    Args:
        when: condition that a matched row must satisfy to be updated.
        update: column assignments for matched rows. Other columns are unchanged.
        insert: column assignments for inserted rows. Other columns are null. Defaults to the columns shared by source
            and target; an empty mapping disables inserts.

    The query fails if multiple source rows would update one target row, because the result would depend on their order.
    """
    if insert is None:
        insert = {
            column: f"source.{column}"
            for column in source.columns
            if column in target.columns
        }
    target_keys = [col(f"target.{key}") for key in keys]
    join_condition = [
        target_key == col(f"source.{key}") for key, target_key in zip(keys, target_keys)
    ]
    numbered = target.withColumn(
        "_place", row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    )
    is_update = (col(f"source.{keys[0]}").isNotNull() & _to_column(when)).eqNullSafe(
        True
    ) & lit(bool(update))
    target_row_window = Window.partitionBy(*target_keys, "_place")
    matches = (
        numbered.alias("target")
        .join(source.alias("source"), join_condition, "left")
        .withColumns(
            {
                "_updates": count_if(is_update).over(target_row_window),
                "_choice": row_number().over(
                    target_row_window.orderBy(is_update.desc())
                ),
            }
        )
    )
    deduplicated = matches.filter(
        assert_true(col("_updates") <= 1, _duplicate_key_message(target_keys)).isNull()
    ).filter("_choice = 1")

    def resolve_column(column: str) -> Column:
        target_value = col(f"target.{column}")
        return (
            F.when(is_update, _to_column(update[column])).otherwise(target_value)
            if column in (update or {})
            else target_value
        )

    merged = deduplicated.select(
        *(resolve_column(column).alias(column) for column in target.columns)
    )
    if not insert:
        return merged
    unmatched = source.alias("source").join(
        target.alias("target"), join_condition, "left_anti"
    )
    return merged.union(
        unmatched.select(
            *(_to_column(insert.get(column, "null")) for column in target.columns)
        )
    )


def find_changed_groups(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of `new` for each key whose rows differ from those in `old`. Null keys form a group too."""
    combined = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in old.columns)
    checksum_diff = expr(
        f"sum(_sign * cast(xxhash64({hash_inputs}) AS decimal(20)))"
    ).over(Window.partitionBy(*keys))
    return (
        combined.withColumn("_balance", checksum_diff)
        .filter("_sign = 1 AND _balance <> 0")
        .drop("_sign", "_balance")
    )


def compute_changeset(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows inserted or updated from `old` to `new`, plus a tombstone of null values for each deleted key.

    Both inputs must have the same columns, one row per key, and no null keys.
    """
    values = struct(*(column for column in new.columns if column not in keys))
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    return joined.filter("NOT (old <=> new)").select(*keys, "new.*")


def enforce_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with a uniqueness check that fails the query and reports the duplicate key."""
    values = [
        first(column).alias(column) for column in df.columns if column not in keys
    ]
    counted = df.groupBy(*keys).agg(count("*").alias("_rows"), *values)
    return counted.filter(
        assert_true(col("_rows") == 1, _duplicate_key_message(keys)).isNull()
    ).select(*df.columns)


def _duplicate_key_message(keys: Sequence[Expression]) -> Column:
    return concat(
        lit("Ambiguous merge: the batch repeats the key "), struct(*keys).cast("string")
    )


def _to_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression
