"""Joins between fact tables and the item catalog.

A fact counts once per catalog row with its item id: unmatched items are dropped and duplicates
fan out. To avoid materialising the fan-out, the catalog is pre-aggregated and each match carries
a `copies` count. The catalog grows with the business, so there is no broadcast hint; Spark
broadcasts it automatically while its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import exact_multiply
from tallyhouse.model import account_key
from tallyhouse.operators.sizing import select_distinct_keys


def count_catalog_copies(items: DataFrame, *columns: str) -> DataFrame:
    """Count catalog rows as `copies`, grouped by item id and `columns`."""
    return items.groupBy(*account_key(items), "id", *columns).agg(
        F.count("*").alias("copies")
    )


def in_categories(categories: Sequence[str]) -> Column:
    """Check whether the category is in `categories`. Matching is case- and whitespace-sensitive."""
    return F.col("category").isin(list(categories))


def filter_categories(items: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return the items in the given categories."""
    return items.filter(in_categories(categories))


def join_category(facts: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join each fact to every category of its item, adding `category` and `copies`."""
    return facts.join(
        count_catalog_copies(items, "category"), [*account_key(facts), "id"], how
    )


def join_listed_items(
    facts: DataFrame, items: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Keep the facts for items in the given categories and add their `copies`."""
    item_counts = count_catalog_copies(filter_categories(items, categories))
    return facts.join(item_counts, [*account_key(facts), "id"])


def semi_join_listed_items(
    facts: DataFrame, items: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Keep facts for items in `categories`, broadcasting small key sets to avoid a shuffle."""
    join_key = [*account_key(facts), "id"]
    return facts.join(
        select_distinct_keys(filter_categories(items, categories), *join_key),
        join_key,
        "semi",
    )


def weight_by_copies(measure: str) -> Column:
    """Multiply a joined fact's measure by the number of catalog rows it matched."""
    return exact_multiply(F.col(measure), F.col("copies"))
