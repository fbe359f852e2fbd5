"""Tests for deduplication, flattening, and the handling of null and duplicate join keys."""

import random

import pytest

from tests.support import assert_same_rows, night
from tierhouse.operators.dedupe import keep_earliest, keep_latest
from tierhouse.operators.history import build_scd2_versions
from tierhouse.operators.joins import (
    filter_new_keys,
    as_of,
    left_join_null_safe,
    known,
    filter_newer_versions,
    find_orphans,
    with_match_flag,
)
from tierhouse.operators.star import flatten


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value int")


def test_deduplication_keeps_all_columns_of_selected_row(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (1, 2, None),
        (None, 3, "first"),
        (None, 4, "second"),
    ]
    df = spark.createDataFrame(rows, "key int, arrival int, text string")
    assert_same_rows(
        keep_latest(df, ["key"], ["arrival"]), [(1, 2, None), (None, 4, "second")]
    )
    assert_same_rows(
        keep_earliest(df, ["key"], ["arrival"]), [(1, 1, "old"), (None, 3, "first")]
    )


def test_flatten_keeps_null_elements_and_optionally_empty_arrays(spark):
    rows = [(1, [("a",), None]), (2, []), (3, None)]
    orders_df = spark.createDataFrame(
        rows, "id int, items array<struct<product: string>>"
    )
    assert_same_rows(flatten(orders_df, "items"), [(1, "a"), (1, None)])
    assert_same_rows(
        flatten(orders_df, "items", keep_empty=True),
        [(1, "a"), (1, None), (2, None), (3, None)],
    )


def test_lookups_do_not_fan_out_or_match_null_keys(pairs):
    fact_df = pairs((1, 10), (1, 10), (2, 20), (None, 30))
    dimension_df = pairs((1, 0), (1, 1), (None, 2))
    assert_same_rows(known(fact_df, dimension_df, ["key"]), [(1, 10), (1, 10)])
    assert_same_rows(
        find_orphans(fact_df, dimension_df, ["key"]), [(2, 20), (None, 30)]
    )
    expected_flagged = [(1, 10, True), (1, 10, True), (2, 20, False), (None, 30, False)]
    assert_same_rows(
        with_match_flag(fact_df, dimension_df, ["key"], "found"), expected_flagged
    )


def test_joins_against_existing_rows_are_null_safe(pairs):
    batch_df = pairs((1, 5), (2, 5), (3, 5), (None, 5))
    existing_df = pairs((1, 4), (2, 5), (None, 6))
    assert_same_rows(filter_new_keys(batch_df, existing_df, ["key"]), [(3, 5)])
    assert_same_rows(
        filter_newer_versions(batch_df, existing_df, ["key"], "value"), [(1, 5), (3, 5)]
    )
    assert_same_rows(
        left_join_null_safe(batch_df.drop("value"), existing_df, ["key"]),
        [(1, 4), (2, 5), (3, None), (None, 6)],
    )


def test_as_of_join_matches_brute_force(spark):
    start_days_by_key = {
        1: sorted(random.Random(1).sample(range(60), 25)),
        2: [10],
        3: [0, 1, 2, 3, 59],
    }
    versions = [
        (key, day, night(day))
        for key, days in start_days_by_key.items()
        for day in days
    ]
    history_df = build_scd2_versions(
        spark.createDataFrame(versions, "key int, day int, start_date timestamp_ntz"),
        ["key"],
        ["day"],
    )
    events = [
        (key, time)
        for key in (1, 1, 2, 3, 4, None)
        for time in (None, *map(night, [*range(-2, 62), 9000]))
    ]

    def brute_force_as_of(key, time):
        days = start_days_by_key.get(key, [])
        eligible_days = [day for day in days if time and night(day) <= time]
        return key, time, max(eligible_days, default=None), max(days, default=None)

    events_df = spark.createDataFrame(events, "key int, time timestamp_ntz")
    joined_df = as_of(
        events_df,
        history_df,
        ["key"],
        "time",
        then={"day_then": "day"},
        now={"day_now": "day"},
    )
    assert_same_rows(joined_df, [brute_force_as_of(*event) for event in events])
