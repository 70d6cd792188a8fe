"""End-to-end pipeline for all accounts: raw pages to flat tables, metrics and the dashboard."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import ACCOUNT, ENTITIES, REQUEST_KEY, Entity
from tallyhouse.operators.flatten import FlatTables, flatten_for_storage
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.sizing import select_distinct_keys
from tallyhouse.plans.extract import report_large_numbers
from tallyhouse.plans.feed import write_feed
from tallyhouse.plans.metrics import LISTED_CATEGORIES
from tallyhouse.publish.delivery import DEFAULT_LANES, publish
from tallyhouse.publish.records import MAX_BODY_BYTES
from tallyhouse.publish.senders import Sender
from tallyhouse.session import run_concurrently
from tallyhouse.sources.chains import check_page_chain
from tallyhouse.sources.pages import (
    page_documents,
    parse_latest_fetches,
    get_invalid_pages,
)
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncedTables:
    """The flat tables for accepted accounts, with the page validation results."""

    tables: FlatTables
    rejected: DataFrame
    warnings: DataFrame
    large_numbers: DataFrame


@dataclass(frozen=True)
class SyncReport(SyncedTables):
    """The tables and feed written by a sync run, and the number of requests sent."""

    feed: DataFrame
    n_pushes: int


def sync_flat_tables(pages: DataFrame, folder: str) -> SyncedTables:
    """Overwrite the five flat tables in `folder` using the latest fetch of each request.

    A partial extract would produce plausible but wrong metrics, so accounts with an invalid latest
    fetch are excluded and the invalid pages are written to `<folder>/rejected`. Empty pages and
    broken pagination chains are only reported in `<folder>/warnings`. Numbers that overflow their
    column are treated as null and reported in `<folder>/large_numbers/all`.
    """
    with staged(parse_latest_fetches(pages)) as parsed:
        writes = [
            partial(write, parsed, folder)
            for write in (_write_flat_tables, _write_rejected_accounts, _write_warnings)
        ]
        writes.append(
            partial(report_large_numbers, parsed, f"{folder}/large_numbers/all")
        )
        return SyncedTables(*run_concurrently(pages.sparkSession, writes))


def sync_dashboard(
    pages: DataFrame,
    folder: str,
    sender: Sender,
    categories: Sequence[str] = LISTED_CATEGORIES,
    max_bytes: int = MAX_BODY_BYTES,
    max_concurrency: int = DEFAULT_LANES,
) -> SyncReport:
    """Publish the metrics for every account that `sync_flat_tables` accepts.

    A failed send fails the run. Resume it with `Outbox(spark, "<folder>/outbox").push(sender)`.
    """
    synced = sync_flat_tables(pages, folder)
    feed = write_feed(synced.tables, f"{folder}/feed", categories)
    n_pushes = publish(feed, f"{folder}/outbox", sender, max_bytes, max_concurrency)
    return SyncReport(**vars(synced), feed=feed, n_pushes=n_pushes)


def _write_flat_tables(parsed: DataFrame, folder: str) -> FlatTables:
    spark = parsed.sparkSession
    accepted = match(
        parsed,
        select_distinct_keys(get_invalid_pages(parsed), ACCOUNT),
        [ACCOUNT],
        "anti",
    )

    def write_table(entity: Entity) -> DataFrame:
        flattened = flatten_for_storage(page_documents(accepted, entity), entity)
        return Table(spark, f"{folder}/{entity.table}").replace(flattened)

    tables = run_concurrently(
        spark, [partial(write_table, entity) for entity in ENTITIES]
    )
    return FlatTables(dict(zip(ENTITIES, tables)).__getitem__, many_accounts=True)


def _write_rejected_accounts(parsed: DataFrame, folder: str) -> DataFrame:
    table = Table(parsed.sparkSession, f"{folder}/rejected")
    rejected = table.replace(get_invalid_pages(parsed))
    if n_accounts := rejected.select(ACCOUNT).distinct().count():
        log.warning(
            "%d account(s) rejected for unsound pages; see %s", n_accounts, table.path
        )
    return rejected


def _write_warnings(parsed: DataFrame, folder: str) -> DataFrame:
    empty_pages = parsed.filter(F.col("label") == "empty")
    empty_pages = empty_pages.select(*REQUEST_KEY, F.col("label").alias("problem"))
    table = Table(parsed.sparkSession, f"{folder}/warnings")
    warnings = table.replace(union_by_name([empty_pages, check_page_chain(parsed)]))
    if counts := dict(sorted(warnings.groupBy("problem").count().collect())):
        log.warning("Empty pages and broken chains: %s; see %s", counts, table.path)
    return warnings
