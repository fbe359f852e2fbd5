"""Tests that partitioned ordering operators match a single pass over the full sequence."""

import random
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, night
from tierhouse.operators.history import (
    build_monthly_snapshots,
    audit_scd2_history,
    build_scd2_versions_sliced,
    build_scd2_versions,
)
from tierhouse.operators.ordering import with_global_row_number, with_previous_row

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("change_rate", [0.0, 0.03, 0.5, 1.0])
def test_sliced_scd2_versions_match_single_window_result(spark, change_rate):
    rng, rows, value = random.Random(1), [], None
    for day in range(300):
        value = rng.choice([None, "a", "b"]) if rng.random() < change_rate else value
        rows.append((rng.choice([1, 1, 1, 1, 2, day]), value, night(day)))
    states_df = spark.createDataFrame(
        rows, "key int, value string, start_date timestamp_ntz"
    )
    versions_df = build_scd2_versions_sliced(states_df, ["key"], ["value"])
    assert_same_rows(versions_df, build_scd2_versions(states_df, ["key"], ["value"]))
    assert audit_scd2_history(versions_df, "key").isEmpty()


def test_previous_row_is_found_across_partition_boundaries(spark):
    row_counts = {None: 30, 1: 200, 2: 1, 3: 2}
    rows = [(key, step) for key, count in row_counts.items() for step in range(count)]
    lagged_df = with_previous_row(
        spark.createDataFrame(rows, "key int, step int"), ["key"], ["step"], ["step"]
    )
    assert_same_rows(
        lagged_df, [(key, step, (step - 1,) if step else None) for key, step in rows]
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    words = random.Random(1).choices(
        [None, "", " b", "B", "b", "é", "😀", *map(str, range(50))], k=400
    )
    numbered_df = with_global_row_number(
        spark.createDataFrame([(word,) for word in words], "word string"),
        ["word"],
        "position",
    )
    assert_same_rows(
        numbered_df,
        enumerate(
            sorted(words, key=lambda word: (word is not None, word or "")), start=1
        ),
    )


def test_monthly_snapshots_use_inclusive_start_and_exclusive_end(spark):
    rows = [
        ("on the stroke", datetime(2025, 2, 1), datetime(2025, 3, 1)),
        ("between two", datetime(2025, 2, 1, 0, 0, 0, 1), datetime(2025, 3, 1)),
        ("open", datetime(2025, 2, 15), None),
        ("too early", datetime(2024, 1, 1), datetime(2024, 6, 1)),
    ]
    history_df = spark.createDataFrame(
        rows, "label string, start_date timestamp_ntz, end_date timestamp_ntz"
    )
    assert_same_rows(
        build_monthly_snapshots(history_df, date(2025, 1, 1), date(2025, 4, 1)).select(
            "label", "snapshot_date"
        ),
        [
            ("on the stroke", date(2025, 2, 1)),
            ("open", date(2025, 3, 1)),
            ("open", date(2025, 4, 1)),
        ],
    )
