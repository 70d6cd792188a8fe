"""Queries that pull, land and validate raw API pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import ARCHIVE_STATES, ENTITIES, REQUEST_KEY, Entity
from tallyhouse.plans import page_audit
from tallyhouse.sources import chains, pull
from tallyhouse.sources.landing import land_pages, scan_pages
from tallyhouse.sources.pages import get_latest_fetches, page_headers
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import checkpoint, new_folder


def pull_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: pull.PageSource | None = None,
) -> DataFrame:
    """Pull every known account, from recorded pages by default, and return the request log."""
    pages = DataFolder(spark, data_dir).pages()
    folder = output_dir or new_folder(spark, "pull")
    result = pull.pull_pages(
        pages.select("account_id"), source or pull.RecordedSource(pages), folder
    )
    return result.responses.select(
        "account_id", "step", "entity", "archived", "start", "page_id", "outcome"
    )


def scan_page_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entities: Sequence[Entity] = ENTITIES,
    states: Sequence[str] = ARCHIVE_STATES,
) -> DataFrame:
    """Write each request's latest fetch to a landing file, then scan and summarize each file."""
    landing_dir = output_dir or new_folder(spark, "landing")
    land_pages(get_latest_fetches(DataFolder(spark, data_dir).pages()), landing_dir)
    return scan_pages(spark, landing_dir, entities, states).select(
        *REQUEST_KEY,
        "n_bytes",
        (F.col("label") != "corrupt").alias("readable"),
        "status",
        F.col("count").alias("stated_count"),
        "n_documents",
    )


def page_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document in the valid pages, with its source location."""
    return page_audit.document_index(DataFolder(spark, data_dir).pages())


def page_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Label each fetch as ok, empty, error or corrupt, and quarantine error and corrupt pages."""
    folder = output_dir or new_folder(spark, "page-check")
    return page_audit.label_pages(DataFolder(spark, data_dir).pages(), folder, strict)


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pagination chain for missing first, middle or last pages and pages past its end."""
    return chains.check_page_chain(_load_page_headers(spark, data_dir))


def account_pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account's pull is complete, broken or would be rejected by a sync."""
    return page_audit.account_status(_load_page_headers(spark, data_dir))


def carried_cursor_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived documents missed when a client does not reset its cursor between passes."""
    return chains.carried_cursor_loss(_load_page_headers(spark, data_dir))


def page_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in API responses."""
    return page_audit.field_profile(DataFolder(spark, data_dir).pages())


def _load_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(page_headers(DataFolder(spark, data_dir).pages()))
