"""Build and audit slowly changing dimension (SCD) histories from many timestamped states at once.

A state is a key's full record effective from `start_date`; a key has at most one state per timestamp. A version is a
state that differs from the previous one, valid in `[start_date, end_date)`.

States timestamped by delivery are limited to one per key per nightly batch, so a single window handles them even if
the key is hot in the feed. States with arbitrary timestamps have no such bound and use `build_scd2_versions_sliced`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from tierhouse.operators.joins import filter_newer_versions
from tierhouse.operators.ordering import (
    with_range_slice,
    slice_windows,
    with_previous_row,
)

ComparedColumns = Sequence[Column | str]


def detect_changes(
    states: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: ComparedColumns
) -> DataFrame:
    """Keep each key's first state and every state that differs from the previous one, using null-safe comparison."""
    return _drop_consecutive_duplicates(
        states, Window.partitionBy(*keys).orderBy(time_col), tracked_cols
    )


def build_scd2_versions(
    states: DataFrame, keys: Sequence[str], tracked_cols: ComparedColumns
) -> DataFrame:
    """Build an SCD type 2 history from states. A, B, A produces three versions; an unchanged state adds none."""
    window = Window.partitionBy(*keys).orderBy("start_date")
    versions = _drop_consecutive_duplicates(states, window, tracked_cols).withColumn(
        "end_date", lead("start_date").over(window)
    )
    return _with_current_flag(versions, states.columns)


def build_scd2_versions_sliced(
    states: DataFrame, keys: Sequence[str], tracked_cols: ComparedColumns
) -> DataFrame:
    """Like `build_scd2_versions`, but scales to keys with any number of states.

    Each range slice is versioned independently. Its first version may duplicate the previous slice's last version,
    which is then closed by the second one instead. The first two rows and the last row of each slice are therefore
    compared across slices.
    """
    slice_window, cross_slice_window = slice_windows(keys, ["start_date"])
    next_start_date = lead("start_date")
    slice_versions = (
        _drop_consecutive_duplicates(
            with_range_slice(states, [*keys, "start_date"]), slice_window, tracked_cols
        )
        .withColumns(
            {
                "end_date": next_start_date.over(slice_window),
                "_position": F.row_number().over(slice_window),
            }
        )
        .withColumn("_edge", (col("_position") <= 2) | col("end_date").isNull())
    )
    merged_versions = (
        slice_versions.withColumn(
            "_continues",
            (col("_position") == 1) & _repeats(tracked_cols, cross_slice_window),
        )
        .filter("NOT _continues")
        .withColumn(
            "end_date", coalesce("end_date", next_start_date.over(cross_slice_window))
        )
    )
    return _with_current_flag(merged_versions, states.columns)


def extend_history(
    history: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    tracked_cols: ComparedColumns,
) -> DataFrame:
    """Extend a valid SCD type 2 history with states from any number of later batches.

    Only the current rows are recomputed. States that are not newer than a key's current version have already been
    applied and are skipped.
    """
    current = history.filter("is_current").drop("is_current", "end_date")
    new_states = filter_newer_versions(states, current, keys, "start_date")
    updated_versions = build_scd2_versions(
        current.unionByName(new_states, allowMissingColumns=True), keys, tracked_cols
    )
    return updated_versions.unionByName(history.filter("NOT is_current"))


def apply_latest_changes(
    dimension: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    update_cols: Sequence[str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Upsert states from any number of batches into an SCD type 1 or 3 dimension, as if merged sequentially.

    A state whose `row_hash` differs from the preceding one updates that hash, `time_col` and `update_cols`, and moves
    the old values to the columns that `previous` maps them to. States not newer than the stored `time_col` are skipped.
    """
    timeline = dimension.unionByName(
        filter_newer_versions(states, dimension, keys, time_col),
        allowMissingColumns=True,
    )
    window = Window.partitionBy(*keys).orderBy(time_col)
    row_number = F.row_number().over(window)
    preserved_cols = [
        column
        for column in dimension.columns
        if column not in {*keys, *update_cols, time_col, "row_hash"}
    ]
    column_exprs = {column: first(column).over(window) for column in preserved_cols}
    for column, previous_col in previous.items():
        column_exprs[previous_col] = when(
            row_number > 1, lag(column).over(window)
        ).otherwise(col(previous_col))
    changes = detect_changes(timeline, keys, time_col, ["row_hash"]).withColumns(
        column_exprs | {"_next": lead(time_col).over(window)}
    )
    return changes.filter("_next IS NULL").select(*dimension.columns)


def build_monthly_snapshots(
    history: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Expand each version to one row per `snapshot_date` (00:00 on the first of a month) at which it is valid."""

    def month_start_before(column: str) -> Column:
        """Return the latest month start that is strictly before the timestamp."""
        return trunc(
            (col(column) - expr("INTERVAL '0.000001' SECOND")).cast("date"), "month"
        )

    month_ranges = history.withColumns(
        {
            "_first": greatest(
                add_months(month_start_before("start_date"), 1),
                trunc(lit(first_date), "month"),
            ),
            "_last": least(month_start_before("end_date"), lit(last_date)),
        }
    )
    months = sequence("_first", "_last", expr("INTERVAL 1 MONTH"))
    return month_ranges.filter("_first <= _last").select(
        *history.columns, explode(months).alias("snapshot_date")
    )


def audit_scd2_history(history: DataFrame, key: str) -> DataFrame:
    """Count integrity violations in an SCD type 2 table per key and `fault`. A valid table returns no rows.

    The fault types are `null_key` (these rows are excluded from the other checks), `no_current`, `many_current`,
    `wrong_flag`, `bad_interval`, and `gap` or `overlap` between consecutive valid intervals.
    """
    intervals = history.groupBy(key, "start_date", "end_date").agg(
        count("*").alias("copies"),
        count_if("is_current").alias("current"),
        count_if(~col("is_current").eqNullSafe(col("end_date").isNull())).alias(
            "wrong_flag"
        ),
    )
    is_valid_interval = expr(
        "start_date IS NOT NULL AND (end_date IS NULL OR end_date > start_date)"
    )
    order_by = ["start_date", col("end_date").asc_nulls_last()]
    with_previous = with_previous_row(
        intervals.withColumn("sound", is_valid_interval),
        [key, "sound"],
        order_by,
        ["end_date"],
    )
    overlaps_previous = "previous IS NOT NULL AND (previous.end_date IS NULL OR previous.end_date > start_date)"
    counts = with_previous.groupBy(key).agg(
        expr(f"sum(if({key} IS NULL, copies, 0))").alias("null_key"),
        expr("if(sum(current) = 0, 1L, 0L)").alias("no_current"),
        expr("if(sum(current) > 1, sum(current), 0)").alias("many_current"),
        F.sum("wrong_flag").alias("wrong_flag"),
        expr("sum(if(sound, 0, copies))").alias("bad_interval"),
        expr("count_if(sound AND previous.end_date < start_date)").alias("gap"),
        # Each duplicate of an interval counts as one additional overlap.
        expr(
            f"count_if(sound AND {overlaps_previous}) + sum(if(sound, copies - 1, 0))"
        ).alias("overlap"),
    )
    violations = counts.unpivot(key, None, "fault", "fault_count")
    return violations.filter(
        f"fault_count > 0 AND ({key} IS NOT NULL OR fault = 'null_key')"
    )


def _repeats(tracked_cols: ComparedColumns, window: WindowSpec) -> Column:
    state = struct(*tracked_cols)
    return lag(state).over(window).eqNullSafe(state)


def _drop_consecutive_duplicates(
    states: DataFrame, window: WindowSpec, tracked_cols: ComparedColumns
) -> DataFrame:
    return (
        states.withColumn("_repeats", _repeats(tracked_cols, window))
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def _with_current_flag(versions: DataFrame, state_cols: Sequence[str]) -> DataFrame:
    value_cols = [column for column in state_cols if column != "start_date"]
    return versions.select(
        *value_cols,
        col("end_date").isNull().alias("is_current"),
        "start_date",
        "end_date",
    )
