"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from collections import Counter
from pathlib import Path

import duckdb

from tallyhouse.queries.statements import with_views


def run_duckdb(data_dir, sql):
    """Run `sql` in DuckDB against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def duckdb_rows(data_dir, sql):
    """Run `sql` in DuckDB with the shared views available and return the rows."""
    return run_duckdb(data_dir, with_views(sql))[1]


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def executed_plan(df):
    """Execute `df` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
