"""Check that every query with reference SQL matches DuckDB on column names, types and rows."""

import pytest

from tests.comparing import assert_matches_sql
from tillroll.plans.catalog import QUERIES
from tillroll.plans.statements import has_statement, load_statement

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), load_statement(name), awkward_data
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), load_statement(name), small_data
    )
