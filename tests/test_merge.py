"""Tests for the generic merge operator and slowly changing dimension (SCD) types 0 to 3."""

from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, night
from tierhouse.functions.hashing import row_hash
from tierhouse.operators import scd
from tierhouse.operators.merge import merge
from tierhouse.sources.upserts import UpsertTable

ATTRIBUTE_COLUMNS = ["name", "city"]
TARGET_ROWS = [
    (1, "Ada", "Elmby"),
    (2, "Ben", None),
    (3, "Cy", "Elmby"),
    (None, "Nobody", "Elmby"),
]
SOURCE_ROWS = [(1, "Ada Lund", "Oakport"), (2, "Ben", ""), (4, "Di", "Oakport")]
SCD_STRATEGIES = {
    "type 0": partial(scd.type0, columns=ATTRIBUTE_COLUMNS),
    "type 1": partial(scd.type1, columns=ATTRIBUTE_COLUMNS),
    "type 2": partial(scd.type2, load_time=night(1)),
    "type 3": partial(scd.type3, previous={"city": "previous_city"}),
}


@pytest.fixture
def prices(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, label string, price int")


@pytest.fixture
def table(warehouse, prices):
    return UpsertTable(warehouse, "prices", prices().schema, ["id"])


@pytest.fixture
def people(spark):
    def create_hashed_df(rows):
        df = spark.createDataFrame(rows, "id int, name string, city string")
        return df.withColumn("row_hash", row_hash(*ATTRIBUTE_COLUMNS))

    return create_hashed_df


@pytest.fixture
def dimension(people):
    return scd.open_versions(people(TARGET_ROWS), night(0)).selectExpr(
        "*", "string(NULL) AS previous_city"
    )


def test_merge_updates_only_specified_columns_when_condition_matches(prices):
    merged_df = merge(
        prices((1, "a", 10), (2, "b", 10), (3, "c", None), (None, "d", 10)),
        prices((1, "x", 20), (2, "x", 5), (3, "x", 20), (4, "x", 20), (None, "x", 20)),
        ["id"],
        when="source.price > target.price",
        update={"price": "source.price"},
        insert={"id": "source.id", "price": "source.price * 2"},
    )
    inserted_rows = [(4, None, 40), (None, None, 40)]
    assert_same_rows(
        merged_df,
        [(1, "a", 20), (2, "b", 10), (3, "c", None), (None, "d", 10), *inserted_rows],
    )


def test_merge_can_update_without_inserting(prices):
    source_df = prices((1, "x", 2), (2, "y", 2))
    merged_df = merge(
        prices((1, "a", 1)),
        source_df,
        ["id"],
        update={"label": "source.label"},
        insert={},
    )
    assert_same_rows(merged_df, [(1, "x", 1)])


@pytest.mark.parametrize("operator", [scd.type2, scd.new_versions])
def test_type2_rejects_backdated_load(dimension, people, operator):
    with pytest.raises(SparkRuntimeException, match="Back-dated"):
        operator(dimension, people(SOURCE_ROWS), ["id"], night(-1)).collect()


def test_type0_only_inserts(dimension, people):
    merged_df = SCD_STRATEGIES["type 0"](dimension, people(SOURCE_ROWS), ["id"])
    assert_same_rows(
        merged_df.select("id", *ATTRIBUTE_COLUMNS), [*TARGET_ROWS, SOURCE_ROWS[2]]
    )
    assert_same_rows(merged_df.filter("row_hash IS NULL").select("id"), [(4,)])


def test_type1_overwrites_changed_rows(dimension, people):
    merged_df = SCD_STRATEGIES["type 1"](dimension, people(SOURCE_ROWS), ["id"])
    assert_same_rows(
        merged_df.select("id", *ATTRIBUTE_COLUMNS, "row_hash"),
        people([SOURCE_ROWS[0], *TARGET_ROWS[1:], SOURCE_ROWS[2]]),
    )


def test_type1_updates_row_with_null_hash(dimension, people):
    target_df = SCD_STRATEGIES["type 0"](dimension, people(SOURCE_ROWS), ["id"])
    merged_df = SCD_STRATEGIES["type 1"](
        target_df, people([(4, "Di", "Elmby")]), ["id"]
    )
    assert_same_rows(merged_df.filter("id = 4").select("city"), [("Elmby",)])


def test_type2_adds_version_when_value_reverts(dimension, people):
    changed_df = scd.type2(dimension, people(SOURCE_ROWS), ["id"], night(1))
    reverted_df = scd.type2(changed_df, people(TARGET_ROWS[:1]), ["id"], night(2))
    assert_same_rows(
        reverted_df.filter("id = 1").select(
            "city", "is_current", "start_date", "end_date"
        ),
        [
            ("Elmby", False, night(0), night(1)),
            ("Oakport", False, night(1), night(2)),
            ("Elmby", True, night(2), None),
        ],
    )


@pytest.mark.parametrize(("overwrite", "name"), [([], "Ada"), (["name"], "Ada Lund")])
def test_type3_keeps_previous_city(dimension, people, overwrite, name):
    merged_df = SCD_STRATEGIES["type 3"](
        dimension, people(SOURCE_ROWS), ["id"], overwrite=overwrite
    )
    expected = [
        (1, name, "Oakport", "Elmby"),
        *((*row, None) for row in [*TARGET_ROWS[1:], SOURCE_ROWS[2]]),
    ]
    assert_same_rows(
        merged_df.select("id", *ATTRIBUTE_COLUMNS, "previous_city"), expected
    )


@pytest.mark.parametrize("policy", SCD_STRATEGIES)
def test_scd_merge_is_idempotent(warehouse, dimension, people, policy):
    merged_df = warehouse.store(
        "merged", SCD_STRATEGIES[policy](dimension, people(SOURCE_ROWS), ["id"])
    )
    assert_same_rows(
        SCD_STRATEGIES[policy](merged_df, people(SOURCE_ROWS), ["id"]), merged_df
    )
