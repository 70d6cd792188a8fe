"""Materialized summaries that are updated incrementally as documents change."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.objects import category_name
from tallyhouse.model import ACCOUNT, PAGINATION_KEY, FETCH_ORDER, REQUEST_KEY
from tallyhouse.operators.ordering import with_lag_and_lead
from tallyhouse.operators.sizing import select_distinct_keys
from tallyhouse.operators.versions import as_initial_versions, get_latest_records
from tallyhouse.sources.chains import chain_progress
from tallyhouse.sources.pages import HEADER, parse_pages
from tallyhouse.storage.buckets import IdBuckets
from tallyhouse.storage.tables import KeyedTable, VersionedTable


@dataclass(frozen=True)
class Rollup:
    """A summary table and the narrow fact table needed to recompute it incrementally.

    `digest` transforms input into the rows stored in `facts`. `summarise` aggregates current facts
    into summary rows; its output for one `scope` key must not depend on rows with other keys.
    The scope columns are part of both tables' keys, and both tables share the same `layout`.
    """

    facts: VersionedTable
    summary: KeyedTable
    layout: IdBuckets
    scope: Sequence[str]
    digest: Callable[[DataFrame], DataFrame]
    summarise: Callable[[DataFrame], DataFrame]

    def load(self, documents: DataFrame) -> None:
        """Rebuild both tables from a full extract."""
        facts = self.facts.load(self.digest(as_initial_versions(documents)))
        self.summary.replace(self.summarise(facts))

    def apply(self, updates: DataFrame) -> None:
        """Merge updates and recompute affected keys, reading only their buckets. Safe to retry."""
        merged = self.facts.merge(self.digest(updates))
        keys = select_distinct_keys(merged, *self.scope)
        buckets = self.layout.touched_by(merged)
        affected_facts = self.facts.read_within(keys, buckets)
        self.summary.restate(keys, self.summarise(affected_facts), buckets)
        self.facts.compact()


def pull_progress(spark: SparkSession, folder: str) -> Rollup:
    """Build a `chain_progress` rollup over raw pages. It starts empty and needs no `load`."""
    layout = IdBuckets(ACCOUNT, width=1024)
    return Rollup(
        VersionedTable(spark, f"{folder}/headers", REQUEST_KEY, FETCH_ORDER, layout),
        KeyedTable(spark, f"{folder}/progress", PAGINATION_KEY, layout),
        layout,
        PAGINATION_KEY,
        lambda pages: parse_pages(pages).select(*HEADER),
        chain_progress,
    )


def item_history(spark: SparkSession, folder: str) -> Rollup:
    """Build a rollup that maintains an SCD Type 2 history of item names and categories.

    Every version is retained, so late-arriving updates are placed in the correct time order.
    """
    key = ["id", "valid_from"]
    layout = IdBuckets("id")
    return Rollup(
        VersionedTable(spark, f"{folder}/versions", key, ["update_id"], layout),
        KeyedTable(spark, f"{folder}/history", key, layout),
        layout,
        ["id"],
        _item_versions,
        _validity_periods,
    )


def _item_versions(items: DataFrame) -> DataFrame:
    """Deduplicate by item and fetch time. In the full extract, archived rows take precedence."""
    df = items.withColumn("category", category_name("category"))
    latest = get_latest_records(
        df, ["id", "fetched_at"], ["update_id", "archived", "name", "category"]
    )
    is_deleted = F.col("deleted")
    attributes = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in ("name", "category")
    ]
    state = F.struct(is_deleted.alias("gone"), *attributes).alias("state")
    return latest.select(
        "id", F.col("fetched_at").alias("valid_from"), "update_id", state
    )


def _validity_periods(versions: DataFrame) -> DataFrame:
    minute = F.substring_index(F.col("valid_from").cast("string"), ":", 2)
    with_previous = with_lag_and_lead(
        versions, ["id"], "valid_from", minute, F.col("state")
    )
    changes = with_previous.filter(~F.col("state").eqNullSafe(F.col("previous")))
    periods = with_lag_and_lead(
        changes, ["id"], "valid_from", minute, F.struct("valid_from")
    )
    return periods.filter(~F.col("state.gone")).select(
        "id",
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
        "state.name",
        "state.category",
    )
