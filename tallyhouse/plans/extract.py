"""Extract an entity's flat table from raw pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import Entity
from tallyhouse.operators.flatten import FlatTables, flatten_for_storage
from tallyhouse.plans.page_store import PageStore
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pages import (
    check_pages,
    find_out_of_range_numbers,
    page_documents,
    parse_latest_fetches,
    get_invalid_pages,
)
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import staged

log = logging.getLogger(__name__)


def extract(
    pages: DataFrame, entity: Entity, folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite and return the entity's flat table in `folder`, using each request's latest fetch.

    Invalid pages produce no rows and are written to `<folder>/quarantine/<entity>`. If `strict`,
    they also raise `InvalidPageError`, leaving the flat table unchanged. Numbers that overflow
    their column type become null and are listed in `<folder>/large_numbers/<entity>`.
    """
    spark = pages.sparkSession
    quarantine_table = Table(spark, f"{folder}/quarantine/{entity.name}")
    flat_table = Table(spark, f"{folder}/{entity.table}")

    with staged(parse_latest_fetches(pages, [entity])) as parsed:
        checks = [
            lambda: quarantine_table.replace(get_invalid_pages(parsed)),
            lambda: report_large_numbers(
                parsed, f"{folder}/large_numbers/{entity.name}"
            ),
            lambda: check_pages(parsed, strict),
        ]
        writes = [
            lambda: flat_table.replace(
                flatten_for_storage(page_documents(parsed, entity), entity)
            )
        ]
        for actions in [checks, writes] if strict else [checks + writes]:
            run_concurrently(spark, actions)
    return flat_table.read().drop(*entity.details)


def report_large_numbers(parsed: DataFrame, path: str) -> DataFrame:
    """Write the pages' out-of-range numbers to `path` and log a warning if there are any."""
    out_of_range = Table(parsed.sparkSession, path).replace(
        find_out_of_range_numbers(parsed)
    )
    if example := out_of_range.first():
        log.warning(
            "Numbers too large, such as %.40s, count as null; see %s",
            example.number,
            path,
        )
    return out_of_range


def read_flat_tables(spark: SparkSession, folder: str) -> FlatTables:
    """Read the flat tables written to `folder` by the extract, sync or load jobs."""
    store = PageStore(spark, folder)
    if store.log.live():
        return store.tables()

    def read_table(entity: Entity) -> DataFrame:
        return Table(spark, f"{folder}/{entity.table}").read()

    return FlatTables(read_table, many_accounts=True)
