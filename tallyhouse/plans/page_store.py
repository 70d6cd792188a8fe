"""Incremental page ingestion into flat tables, for resumable loads and streaming.

A batch's rows for all five tables and its ledger entries share one commit, so loading a page is
atomic and idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import METRIC_VALUE, sum_or_zero
from tallyhouse.model import (
    ACCOUNT,
    ENTITIES,
    FETCH_ORDER,
    LINE_ENTITIES,
    REQUEST_KEY,
    Entity,
)
from tallyhouse.operators.aggregate import round_sums
from tallyhouse.operators.flatten import FlatTables, flatten_for_storage
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import build_range_filters
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.plans.feed import UNITS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pages import (
    HEADER,
    is_valid_page,
    find_out_of_range_numbers,
    page_documents,
    parse_selected_pages,
    get_invalid_pages,
)
from tallyhouse.storage.files import write_parquet
from tallyhouse.storage.tables import CommitLog
from tallyhouse.storage.workspace import staged

_UNIT_KEY = (ACCOUNT, "metric", "date")
_UNIT_SUMS = ("quantity", "n_lines", "n_quantities")


class PageStore:
    """Store for the five flat tables, daily unit totals, quarantine and ledger of loaded pages."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)
        self._spark = spark
        self._schemas: dict[str, StructType] = {}

    def load(self, pages: DataFrame) -> int:
        """Commit pages newer than the one already loaded for their request, and return the count.

        A newer fetch retracts the previous fetch's rows, even if the newer page is invalid.
        """
        with staged(self._unloaded(pages)) as pending, staged(
            parse_selected_pages(pages, pending)
        ) as parsed:
            batch_stats = parsed.agg(F.count("*"), F.min("replaces"), F.max("replaces"))
            n_pages, *superseded_id_range = batch_stats.first()
            if n_pages or not self.log.live():
                self._commit(self._additions(parsed, *superseded_id_range))
        self._compact()
        return n_pages

    def load_in_slices(
        self, pages: DataFrame, slices: int, stop_after: int | None = None
    ) -> int:
        """Load pending pages in up to `slices` commits, so an interruption loses at most one slice.

        Slices are page id ranges, which lets each scan skip the files of other slices.
        """
        range_filters = build_range_filters(self._unloaded(pages), "page_id", slices)
        return sum(
            self.load(pages.filter(range_filter))
            for range_filter in range_filters[:stop_after]
        )

    def tables(self) -> FlatTables:
        """Return the current flat tables."""
        return FlatTables(
            lambda entity: self._current(entity.table), many_accounts=True
        )

    def ledger(self) -> DataFrame:
        """Return the header of the currently loaded page for each request."""
        return self._current("ledger")

    def quarantine(self) -> DataFrame:
        """Return invalid pages that have not been superseded by a later fetch."""
        return self._current("quarantine")

    def large_numbers(self) -> DataFrame:
        """Return the numbers that overflowed their column type and were loaded as null."""
        return self._current("large_numbers")

    def daily_units(self) -> DataFrame:
        """Return units built, shipped and sold per account and day."""
        totals = _sum_deltas(self._stored("unit_changes")).filter(F.col("n_lines") > 0)
        value = F.when(F.col("n_quantities") > 0, F.col("quantity"))
        return round_sums(totals.select(*_UNIT_KEY, value.alias("value")))

    def contents(self) -> DataFrame:
        """Return the valid page count, flat row count and total units per account and entity."""
        valid_pages = (
            self.ledger()
            .filter(is_valid_page())
            .select(ACCOUNT, "entity", F.lit(1).alias("n_pages"))
        )
        entity_dfs = [
            self._current(entity.table).withColumn("entity", F.lit(entity.name))
            for entity in ENTITIES
        ]
        return (
            union_by_name([valid_pages, *entity_dfs])
            .groupBy(ACCOUNT, "entity")
            .agg(
                sum_or_zero("n_pages").alias("n_pages"),
                F.count_if(F.col("n_pages").isNull()).alias("n_rows"),
                F.sum("quantity").alias("quantity"),
            )
        )

    def _compact(self) -> None:
        """Compact commits if needed, keeping all ledger entries to mask rows in older commits."""
        if commits := self.log.to_compact():
            table_names = [
                "quarantine",
                "large_numbers",
                *(entity.table for entity in ENTITIES),
            ]
            outputs = {name: self._current(name, commits) for name in table_names}
            outputs["ledger"] = self._stored("ledger", commits)
            outputs["unit_changes"] = _sum_deltas(self._stored("unit_changes", commits))
            self._commit(outputs, commits)

    def _unloaded(self, pages: DataFrame) -> DataFrame:
        """Return each pending fetch's `page_id` and the id of the loaded page it `replaces`."""
        incoming = get_latest_records(
            pages.select(*REQUEST_KEY, *FETCH_ORDER), REQUEST_KEY, FETCH_ORDER
        )
        if not self.log.live():
            return incoming.select(
                "page_id", F.lit(None).cast("long").alias("replaces")
            )
        existing = self._stored("ledger").join(incoming, list(REQUEST_KEY), "semi")
        latest_loaded = existing.groupBy(*REQUEST_KEY).agg(
            F.max(F.struct(*FETCH_ORDER)).alias("loaded")
        )
        is_newer = F.col("loaded").isNull() | (F.struct(*FETCH_ORDER) > F.col("loaded"))
        return (
            incoming.join(latest_loaded, list(REQUEST_KEY), "left")
            .filter(is_newer)
            .select("page_id", F.col("loaded.page_id").alias("replaces"))
        )

    def _additions(
        self,
        parsed: DataFrame,
        min_superseded_id: int | None,
        max_superseded_id: int | None,
    ) -> dict[str, DataFrame]:
        outputs = {
            e.table: flatten_for_storage(page_documents(parsed, e), e, "page_id")
            for e in ENTITIES
        }
        deltas = [
            _unit_deltas(outputs[entity.table], entity, 1) for entity in LINE_ENTITIES
        ]
        if min_superseded_id is not None:
            superseded_ids = parsed.select(F.col("replaces").alias("page_id")).dropna()
            # The range filter is pushed down to Parquet so the scan can skip older files.
            range_filter = F.col("page_id").between(
                min_superseded_id, max_superseded_id
            )
            for entity in LINE_ENTITIES:
                candidates = self._stored(entity.table).filter(range_filter)
                retracted_lines = candidates.join(superseded_ids, "page_id", "semi")
                deltas.append(_unit_deltas(retracted_lines, entity, -1))
        outputs["unit_changes"] = _sum_deltas(union_by_name(deltas))
        outputs["quarantine"] = get_invalid_pages(parsed)
        outputs["large_numbers"] = find_out_of_range_numbers(parsed)
        outputs["ledger"] = parsed.select(*HEADER, "replaces")
        return outputs

    def _current(self, table_name: str, commits: Sequence[str] = ()) -> DataFrame:
        superseded_ids = (
            self._stored("ledger").select(F.col("replaces").alias("page_id")).dropna()
        )
        return self._stored(table_name, commits).join(superseded_ids, "page_id", "anti")

    def _stored(self, table_name: str, commits: Sequence[str] = ()) -> DataFrame:
        schema = self._schemas.get(table_name)
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(
            *[f"{commit}/{table_name}" for commit in commits or self.log.live()]
        )

    def _commit(
        self, outputs: Mapping[str, DataFrame], superseded_commits: Sequence[str] = ()
    ) -> None:
        with self.log.commit(superseded_commits) as commit:
            writes = [
                partial(write_parquet, outputs[name], f"{commit}/{name}")
                for name in outputs
            ]
            run_concurrently(self._spark, writes)
        self._schemas = {name: df.schema for name, df in outputs.items()}


def _unit_deltas(lines: DataFrame, entity: Entity, sign: int) -> DataFrame:
    """Convert lines to daily deltas: additions for `sign` 1, retractions for -1.

    The counts track whether a day still has any lines or non-null quantities after retractions.
    """
    quantity = F.col("quantity")
    return lines.filter(F.col("date").isNotNull()).select(
        ACCOUNT,
        F.lit(UNITS[entity]).alias("metric"),
        "date",
        (quantity if sign > 0 else -quantity).alias("quantity"),
        F.lit(sign).alias("n_lines"),
        F.when(quantity.isNotNull(), sign).alias("n_quantities"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*_UNIT_KEY).agg(
        *[sum_or_zero(name).alias(name) for name in _UNIT_SUMS]
    )
    return totals.withColumn("quantity", F.col("quantity").cast(METRIC_VALUE))
