"""Tests that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tierhouse.definitions import load_sql_definition, has_sql_definition
from tierhouse.queries import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(spark, awkward_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), awkward_folder, load_sql_definition(name)
    )
