"""Tests that every query with a reference SQL implementation matches the DuckDB result."""

import pytest

from meterhouse.cli import QUERIES
from meterhouse.queries.sql import duckdb_sql, list_sql_queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name](spark, data_dir), duckdb_sql(name), data_dir)
