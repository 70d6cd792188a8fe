"""Deduplication and upserts for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.model import UPDATE_ORDER
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.sizing import select_distinct_keys


def get_latest_records(
    df: DataFrame, key: Sequence[str] = ("id",), version: Sequence[str] = UPDATE_ORDER
) -> DataFrame:
    """Return the single row with the highest `version` for each key.

    Spark also applies the top-1 filter before the shuffle, so a key with many versions
    shuffles only one row per input partition.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def upsert_records(
    df: DataFrame,
    updates: DataFrame,
    key: Sequence[str] = ("id",),
    version: Sequence[str] = UPDATE_ORDER,
) -> DataFrame:
    """Upsert each key's latest update, including tombstones, and keep all rows of other keys."""
    unchanged = match(df, select_distinct_keys(updates, *key), key, "anti")
    return union_by_name([unchanged, get_latest_records(updates, key, version)])


def get_current_versions(
    df: DataFrame, key: Sequence[str] = ("id",), version: Sequence[str] = UPDATE_ORDER
) -> DataFrame:
    """Apply `upsert_records` within one table, treating null-version rows as the base records."""
    is_update = F.col(version[0]).isNotNull()
    return upsert_records(df.filter(~is_update), df.filter(is_update), key, version)


def apply_updates(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert, replace or delete documents according to each id's latest update."""
    return drop_tombstones(upsert_records(documents, updates)).select(
        *documents.columns
    )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop tombstone rows and the `deleted` column."""
    return df.filter(~F.col("deleted").eqNullSafe(True)).drop("deleted")


def as_initial_versions(documents: DataFrame) -> DataFrame:
    """Convert a full snapshot to the update schema, with a null version that precedes any other."""
    return documents.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
        }
    )
