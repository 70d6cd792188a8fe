"""Pagination completeness checks for a pull.

A chain is the sequence of pages for one account, entity and archive state. It begins at
`FIRST_PAGE_START`; a full page implies a next page, and any other count ends the chain. Chain
sizes can be heavily skewed, so chains are always processed in blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import clamp, coalesce_zero, sum_or_zero
from tallyhouse.model import (
    ACCOUNT,
    ARCHIVE_STATES,
    PAGINATION_KEY,
    ENTITIES,
    FIRST_PAGE_START,
    PAGE_SIZE,
    REQUEST_KEY,
)
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.ordering import with_lag_and_lead
from tallyhouse.sources.pages import is_valid_page

PAGES_PER_BLOCK = 1000
PULL_ORDER = tuple(
    (entity.name, state) for entity in ENTITIES for state in ARCHIVE_STATES
)


def expected_chains(accounts: DataFrame) -> DataFrame:
    """Return the ten expected chains per account, numbered by `turn` in pull order."""
    chains = [
        F.struct(
            F.lit(index).alias("turn"),
            F.lit(name).alias("entity"),
            F.lit(state).alias("archived"),
        )
        for index, (name, state) in enumerate(PULL_ORDER)
    ]
    return (
        accounts.select(ACCOUNT).distinct().select(ACCOUNT, F.inline(F.array(*chains)))
    )


def check_page_chain(
    headers: DataFrame, block_pages: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return one row per `problem`: missing_head, gap, missing_tail, or overrun past a short page.

    `headers` must hold the latest fetch of each request and is read more than once. Invalid pages
    are treated as missing. `start` identifies the missing or unexpected page.
    """
    valid_pages = headers.filter(is_valid_page()).select(
        *REQUEST_KEY, _is_full_page().alias("full")
    )
    block = F.expr(f"start div {PAGE_SIZE * block_pages}")
    pages = with_lag_and_lead(
        valid_pages, PAGINATION_KEY, "start", block, F.col("full")
    )

    def select_problems(df: DataFrame, start: Column, problem: Column) -> DataFrame:
        return df.select(
            *PAGINATION_KEY, start.cast("long").alias("start"), problem.alias("problem")
        )

    first_pages = select_problems(
        expected_chains(headers), F.lit(FIRST_PAGE_START), F.lit("missing_head")
    )
    next_pages = select_problems(
        pages.filter("full"),
        F.col("start") + PAGE_SIZE,
        F.when(F.col("following").isNull(), "missing_tail").otherwise("gap"),
    )
    overruns = select_problems(
        pages.filter(~F.col("previous")), F.col("start"), F.lit("overrun")
    )
    return union_by_name(
        [
            union_by_name([first_pages, next_pages]).join(
                valid_pages, list(REQUEST_KEY), "anti"
            ),
            overruns,
        ]
    )


def chain_progress(headers: DataFrame, block_pages: int = PAGES_PER_BLOCK) -> DataFrame:
    """Return each chain's contiguous progress from its first page and the offset to resume from.

    No iteration is needed: a page is reachable if and only if all preceding slots hold full pages,
    i.e. the number of preceding full pages equals its slot index. The same rule applies to blocks.
    """
    offset = F.col("start") - FIRST_PAGE_START
    is_usable = is_valid_page() & (offset >= 0) & (offset % PAGE_SIZE == 0)
    page_index_sql = f"(start - {FIRST_PAGE_START}) div {PAGE_SIZE}"
    pages = headers.select(
        *PAGINATION_KEY,
        F.expr(f"{page_index_sql} div {block_pages}").alias("block"),
        F.expr(f"{page_index_sql} % {block_pages}").alias("slot"),
        (is_usable & _is_full_page()).cast("long").alias("n_full"),
        is_usable.cast("long").alias("n_pages"),
        F.when(is_usable, F.col("n_documents")).alias("n_documents"),
    )
    blocks = _sum_reachable_parts(pages, [*PAGINATION_KEY, "block"])
    chains = _sum_reachable_parts(
        blocks.withColumn("slot", F.col("block") * block_pages), list(PAGINATION_KEY)
    )
    is_complete = F.col("n_pages") > F.col("n_full")
    return chains.select(
        *PAGINATION_KEY,
        is_complete.alias("complete"),
        F.when(~is_complete, FIRST_PAGE_START + PAGE_SIZE * F.col("n_full")).alias(
            "next_start"
        ),
        "n_pages",
        "n_documents",
    )


def carried_cursor_loss(headers: DataFrame) -> DataFrame:
    """Count the archived documents skipped if the cursor is not reset after the active pass.

    `headers` must hold the latest fetch of each request and is read twice.
    """
    key_cols = [ACCOUNT, "entity"]
    valid_pages = headers.filter(is_valid_page())
    is_archived = F.col("archived") == "yes"
    counts = valid_pages.groupBy(*key_cols).agg(
        sum_or_zero(F.when(~is_archived, F.col("n_documents"))).alias("n_active"),
        sum_or_zero(F.when(is_archived, F.col("n_documents"))).alias("n_archived"),
    )
    cursors = counts.withColumn(
        "carried_start",
        FIRST_PAGE_START + F.col("n_active") - F.col("n_active") % PAGE_SIZE,
    )
    n_skipped = clamp(F.col("carried_start") - F.col("start"), F.col("n_documents"))
    return (
        match(valid_pages, cursors, key_cols)
        .groupBy(*cursors.columns)
        .agg(sum_or_zero(F.when(is_archived, n_skipped)).alias("n_skipped"))
    )


def _is_full_page() -> Column:
    return F.col("count").eqNullSafe(PAGE_SIZE)


def _sum_reachable_parts(df: DataFrame, group_cols: list[str]) -> DataFrame:
    preceding_rows = (
        Window.partitionBy(*group_cols)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = df.withColumn(
        "reached", coalesce_zero(F.sum("n_full").over(preceding_rows)) == F.col("slot")
    )
    return flagged.groupBy(*group_cols).agg(
        *[
            sum_or_zero(F.when(F.col("reached"), F.col(name))).alias(name)
            for name in ("n_full", "n_pages", "n_documents")
        ]
    )
