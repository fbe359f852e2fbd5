"""Tests for the hashing, text masking and timestamp column functions."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import Column

from tierhouse.functions.hashing import exact_hash_diff, hash_diff, hash_key, row_hash
from tierhouse.functions.text import mask_text
from tierhouse.functions.timestamps import parse_iso, utc_timestamp_lit


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, schema: str, *rows) -> list:
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in spark.createDataFrame(tuples, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    ("kind", "key"),
    [
        ("int", 12_000_000),
        ("bigint", 12_000_000),
        ("double", 1.2e7),
        ("string", " 12000000 "),
    ],
)
def test_hash_key_is_consistent_across_data_types(evaluate, kind, key):
    assert evaluate(hash_key("key"), f"key {kind}", key, None) == [
        sha256("12000000"),
        None,
    ]


def test_hash_key_normalizes_only_case_and_surrounding_spaces(evaluate):
    hashes = evaluate(hash_key("key"), "key string", " tv-é ", "tv-é\t", "7.0")
    assert hashes == [*map(sha256, ["TV-É", "TV-É\t", "7.0"])]


def test_hash_key_delimits_composite_key_columns(evaluate):
    hashes = evaluate(
        hash_key("a", "b"), "a int, b int", (12, 3), (1, 23), (None, 5), (5, None)
    )
    assert hashes == [*map(sha256, ["12||3", "1||23", "||5", "5||"])]


def test_row_hash_treats_null_as_empty_and_is_case_sensitive(evaluate):
    null_hash, empty_hash, uppercase_hash = evaluate(
        row_hash("a", "b"), "a string, b string", ("x", None), ("x", ""), ("X", "")
    )
    assert null_hash == empty_hash == hashlib.md5(b"x||").hexdigest() != uppercase_hash


def test_hash_diff_skips_nulls_unless_null_guard_is_set(evaluate):
    schema_and_rows = ["a string, b string", (" x", None), (None, "X")]
    assert evaluate(hash_diff("a", "b"), *schema_and_rows) == [sha256("X"), sha256("X")]
    assert evaluate(hash_diff("a", "b", null_guard=True), *schema_and_rows) == [
        sha256("X||"),
        sha256("||X"),
    ]


def test_exact_hash_diff_distinguishes_nulls_case_and_delimiters(evaluate):
    rows = [("x", None), ("x", ""), (None, "x"), ("X", ""), ("x||", ""), ("x", "||")]
    assert len(
        set(evaluate(exact_hash_diff("a", "b"), "a string, b string", *rows))
    ) == len(rows)


def test_mask_text_counts_code_points(evaluate):
    schema_and_rows = ["name string", "Mira Holt", "😀😀😀😀", "Al", "", None]
    assert evaluate(mask_text("name"), *schema_and_rows) == [
        "Mir***",
        "😀😀😀***",
        "Al***",
        "***",
        None,
    ]
    assert evaluate(mask_text("name", min_hidden=2), *schema_and_rows) == [
        "Mir***",
        "😀😀***",
        "***",
        "***",
        None,
    ]


def test_parse_iso_normalizes_equivalent_formats_to_utc(evaluate):
    # On this date, daylight saving time moves the session time zone from 02:00 to 03:00.
    time_strings = [
        "02:30:00.000Z",
        "02:30:00Z",
        "02:30Z",
        "02:30:00",
        "04:30:00+02:00",
        "01:00:00.0-0130",
        "05:30+03",
    ]
    timestamps = evaluate(
        parse_iso("text"),
        "text string",
        *(f"2025-03-09T{time}" for time in time_strings),
    )
    assert timestamps == [datetime(2025, 3, 9, 2, 30)] * len(time_strings)


def test_parse_iso_supports_basic_format_and_decimal_comma(evaluate):
    expected_by_input = {
        "20250309T170538Z": datetime(2025, 3, 9, 17, 5, 38),
        "20250309T0230": datetime(2025, 3, 9, 2, 30),
        "20250309T190538,25+0200": datetime(2025, 3, 9, 17, 5, 38, 250_000),
        "2025-03-09T17:05:38,5Z": datetime(2025, 3, 9, 17, 5, 38, 500_000),
        "2025-03-09T19:05:38.000001+02": datetime(2025, 3, 9, 17, 5, 38, 1),
        "2025-0309T1705": None,
    }
    assert evaluate(parse_iso("text"), "text string", *expected_by_input) == list(
        expected_by_input.values()
    )


def test_parse_iso_returns_null_for_invalid_input(evaluate):
    texts = [
        None,
        "",
        "pending",
        "now",
        "2025",
        "17/03/2025",
        "2025-02-30T10:00:00Z",
        "2025-03-09T25:00:00Z",
        "T10:00",
    ]
    assert evaluate(parse_iso("text"), "text string", *texts) == [None] * len(texts)


def test_timestamp_literals_are_converted_to_utc(evaluate):
    assert evaluate(utc_timestamp_lit("2025-01-01T01:00+02:00"), "unused int", 0) == [
        datetime(2024, 12, 31, 23)
    ]
