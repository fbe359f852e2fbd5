"""Tests for warehouse tables: schema evolution, recovery from interrupted writes, upserts and reset."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import upper

from tests.stops import stopping_before
from tests.support import assert_same_rows
from tierhouse import Table, Warehouse
from tierhouse.operators.keys import unpack_keys
from tierhouse.plans.reset import reset_warehouse
from tierhouse.session import materialize
from tierhouse.sources import upserts
from tierhouse.sources.upserts import UpsertTable
from tierhouse.tables import SALES_VIEW

TABLE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, TABLE_SCHEMA)


@pytest.fixture
def table(warehouse):
    return UpsertTable(
        warehouse, "things", TABLE_SCHEMA, ["key"], shown="value IS NOT NULL"
    )


def test_materialize_writes_to_checkpoint_dir(spark, pairs):
    files = materialize(pairs((1, "a")), "example").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_create_is_noop_for_existing_table(warehouse, pairs):
    warehouse.create("things", TABLE_SCHEMA)
    assert warehouse.exists("things") and not warehouse.has_rows("things")
    warehouse.append("things", pairs((1, "a")))
    warehouse.create("things", "other int")
    assert_same_rows(warehouse.read("things"), [(1, "a")])


def test_writes_add_new_columns_and_keep_existing_columns(spark, warehouse, pairs):
    warehouse.overwrite("things", pairs((1, "a")))
    warehouse.overwrite(
        "things", spark.createDataFrame([(True, 2)], "flag boolean, key int")
    )
    warehouse.append(
        "things", spark.createDataFrame([(3, 0.5)], "key int, share double")
    )
    assert warehouse.read("things").columns == ["key", "value", "flag", "share"]
    assert_same_rows(
        warehouse.read("things"), [(2, None, True, None), (3, None, None, 0.5)]
    )


def test_source_update_affects_view_but_not_copy(warehouse, pairs):
    warehouse.overwrite("things", pairs((1, "a")))
    warehouse.copy("things", "things_copy")
    warehouse.create_view(
        "things_view", f"SELECT * FROM {warehouse.qualified('things')}"
    )
    warehouse.update("things", {"value": upper("value")})
    assert_same_rows(warehouse.read("things_copy"), [(1, "a")])
    assert_same_rows(warehouse.read("things_view"), [(1, "A")])
    assert warehouse.tables("things_*") == ["things_copy", "things_view"]


def test_use_allows_unqualified_table_names_in_sql(spark, warehouse, pairs):
    warehouse.overwrite("things", pairs((1, "a")))
    new_session = spark.newSession()
    Warehouse(new_session, warehouse.schema).use()
    assert new_session.sql("SELECT * FROM things").count() == 1


def test_failed_write_preserves_existing_rows(warehouse, pairs):
    failing_df = pairs((2, "b"), (3, "c")).filter("assert_true(key < 3) IS NULL")
    warehouse.overwrite("things", pairs((1, "a")))
    warehouse.append_once("landed", pairs((1, "a")), "first")
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite("things", failing_df)
    with pytest.raises(SparkRuntimeException):
        warehouse.append_once("landed", failing_df, "second")
    assert_same_rows(warehouse.read("things"), [(1, "a")])
    assert_same_rows(warehouse.read("landed"), [(1, "a", "first")])


@pytest.mark.parametrize(
    ("step", "call", "shown"),
    [("_rename", 1, "old"), ("_rename", 2, "new"), ("_drop_if_listed", 2, "new")],
)
def test_overwrite_is_atomic_when_table_swap_is_interrupted(
    warehouse, pairs, step, call, shown
):
    warehouse.overwrite("things", pairs((1, "old")), properties={"note": "kept"})
    with stopping_before(step, call):
        warehouse.overwrite("things", pairs((1, "new")))
    assert_same_rows(warehouse.read("things"), [(1, shown)])
    assert_same_rows(warehouse.store("things", pairs((1, "next"))), [(1, "next")])
    assert (
        warehouse.tables() == ["things"]
        and warehouse.properties("things")["note"] == "kept"
    )


def test_read_during_table_swap_sees_new_rows_without_disrupting_write(
    warehouse, pairs, monkeypatch
):
    warehouse.overwrite("things", pairs((1, "old")))
    original_rename = Warehouse._rename
    observed_states = []

    def rename_and_read(self, *names):
        original_rename(self, *names)
        observed_states.append(
            (warehouse.exists("things"), warehouse.read("things").first().value)
        )

    monkeypatch.setattr(Warehouse, "_rename", rename_and_read)
    warehouse.overwrite("things", pairs((1, "new")))
    assert observed_states == [(True, "new")] * 2 and warehouse.tables() == ["things"]


def test_append_once_is_idempotent_per_load_id(warehouse, pairs):
    for load_id, value in [("02:00", "a"), ("03:00", "b"), ("02:00", "again")]:
        warehouse.append_once("things", pairs((1, value)), load_id)
    assert_same_rows(warehouse.read("things"), [(1, "a", "02:00"), (1, "b", "03:00")])


def test_upsert_replaces_all_rows_for_matching_keys_without_rewriting_files(
    warehouse, table, pairs
):
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    files = set(warehouse.read(table.storage).inputFiles())
    table.upsert(pairs((1, "f"), (2, None), (4, "g")))
    table.upsert(pairs((1, "h"), (1, "h"), (None, "i")))
    assert_same_rows(
        table.read(), [(1, "h"), (1, "h"), (3, "d"), (4, "g"), (None, "i")]
    )
    assert files < set(warehouse.read(table.storage).inputFiles())
    assert warehouse.read(table.storage).count() == 11


def test_compaction_removes_only_superseded_rows(warehouse, table, pairs, monkeypatch):
    monkeypatch.setattr(upserts, "LOADS_BETWEEN_COMPACTIONS", 2)
    for batch_df in [
        pairs((1, "a"), (2, "b")),
        pairs((2, None)),
        pairs((1, "c"), (3, "d")),
    ]:
        table.upsert(batch_df)
    assert_same_rows(
        unpack_keys(warehouse.read(table.storage)).select("key", "value"),
        [(1, "c"), (2, None), (3, "d")],
    )
    table.upsert(pairs((3, "e")))
    assert_same_rows(table.read(), [(1, "c"), (3, "e")])


def test_compacting_small_loads_does_not_rewrite_large_load(
    warehouse, table, pairs, monkeypatch
):
    monkeypatch.setattr(upserts, "LOADS_BETWEEN_COMPACTIONS", 2)
    table.upsert(pairs(*((key, "old") for key in [None, *range(9)])))
    files = set(warehouse.read(table.storage).inputFiles())
    table.upsert(pairs((None, "a"), (0, "b")))
    table.upsert(pairs((0, "c"), (1, None)))
    assert len(warehouse.partitions(table.storage)) == 2 and files < set(
        warehouse.read(table.storage).inputFiles()
    )
    assert_same_rows(
        table.read(), [(None, "a"), (0, "c"), *((key, "old") for key in range(2, 9))]
    )


@pytest.mark.parametrize("step", ["append_once", "drop_loads", "create_view"])
def test_interrupted_compaction_loses_no_data(warehouse, table, pairs, step):
    table.upsert(pairs((1, "a"), (2, "b")))
    table.upsert(pairs((1, "c")))
    with stopping_before(step):
        table.compact()
    assert_same_rows(
        UpsertTable(warehouse, "things", TABLE_SCHEMA, ["key"]).read(),
        [(1, "c"), (2, "b")],
    )
    table.upsert(pairs((2, "d")))
    assert_same_rows(table.read(), [(1, "c"), (2, "d")])


def test_reset_drops_only_job_owned_objects_and_their_data(spark, warehouse, pairs):
    other_warehouse = Warehouse.scratch(spark)
    other_warehouse.create(Table.BRONZE_ORDERS, TABLE_SCHEMA)
    warehouse.create("bronze_partner_feed", TABLE_SCHEMA)
    files = warehouse.store(Table.BRONZE_ORDERS, pairs((1, "a"))).inputFiles()
    warehouse.create_view(SALES_VIEW, "SELECT 1 AS one")
    UpsertTable(warehouse, Table.SILVER_FACT_SALES_LIVE, TABLE_SCHEMA, ["key"]).upsert(
        pairs((1, "a"))
    )
    with stopping_before("_rename"):
        warehouse.overwrite(Table.HUB_CUSTOMER, pairs((1, "a")))
    for _ in range(2):
        reset_warehouse(warehouse)
        assert warehouse.tables() == ["bronze_partner_feed"]
    assert other_warehouse.tables() == [Table.BRONZE_ORDERS]
    assert not any(Path(urlparse(file).path).exists() for file in files)
