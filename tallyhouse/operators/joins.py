"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `key`.

    Also use this when `left` may have a skewed key and `right` was just aggregated by that key.
    A plain join would reuse the aggregate's partitioning, which prevents adaptive query
    execution from splitting the skewed partition; a null-safe join reshuffles both sides.
    """
    key_aliases = {name: f"_matched_{name}" for name in key}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
