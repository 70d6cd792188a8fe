"""Tests that each query with a reference SQL statement matches its results exactly."""

import pytest

from tallyhouse.queries.registry import all_queries
from tallyhouse.queries.statements import statement, statement_names
from tests.comparing import assert_same_rows, run_duckdb


@pytest.mark.parametrize("name", statement_names())
@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(outcome, name, kind):
    columns, rows = run_duckdb(outcome.data_dir, statement(name))
    assert outcome.columns == columns
    assert rows or kind == "empty"
    assert_same_rows(outcome.rows, rows)


@pytest.mark.parametrize("name", sorted(set(all_queries()) - set(statement_names())))
@pytest.mark.parametrize("kind", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(outcome):
    assert outcome.rows == []
