"""Streaming jobs that process raw API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.plans import rollup
from tallyhouse.plans.page_store import PageStore
from tallyhouse.streaming.job import StreamJob


def ingest_pages(pages: DataFrame, folder: str) -> StreamJob:
    """Build a job that loads a `PageStore` at `<folder>/store`. Its result is daily unit totals."""
    store = PageStore(pages.sparkSession, f"{folder}/store")
    return StreamJob(pages, folder, lambda df, _: store.load(df), store.daily_units)


def track_pull(pages: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks which pagination chains are complete and where to resume the rest."""
    progress = rollup.pull_progress(pages.sparkSession, folder)
    return StreamJob(
        pages, folder, lambda df, _: progress.apply(df), progress.summary.read
    )
