"""Deduplicate, parse and validate raw API responses, and extract their documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.functions.binding import bind_once
from tallyhouse.functions.strict_json import parse_json_strict
from tallyhouse.model import (
    ARCHIVE_STATES,
    ENTITIES,
    FETCH_ORDER,
    INTEGER,
    REQUEST_KEY,
    TEXT,
    Entity,
    nullable_struct,
)
from tallyhouse.operators.sizing import is_broadcastable, broadcast_if_small
from tallyhouse.operators.versions import get_latest_records

log = logging.getLogger(__name__)

HEADER = (*REQUEST_KEY, *FETCH_ORDER, "label", "count", "n_documents")
CORRUPT_REASON = "the body is not one JSON object that fits the page schema"


class InvalidPageError(RuntimeError):
    """Raised in strict mode when a page is corrupt or reports an error."""


def page_schema(entity: Entity) -> StructType:
    """Return the API response schema for an entity."""
    return nullable_struct(
        status=TEXT, count=INTEGER, message=TEXT, data=ArrayType(entity.document)
    )


def union_archived(
    pages: DataFrame, states: Sequence[str] = ARCHIVE_STATES
) -> DataFrame:
    """Filter to the given archive states, without deduplicating documents present in both."""
    return pages.filter(F.col("archived").isin(list(states)))


def get_latest_page_ids(pages: DataFrame) -> DataFrame:
    """Return the `page_id` of each request's latest fetch without reading any bodies."""
    return get_latest_records(pages, REQUEST_KEY, FETCH_ORDER).select("page_id")


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each request."""
    return pages.join(broadcast_if_small(_superseded_ids(pages)), "page_id", "anti")


def parse_pages(pages: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse each page of the given entities with its declared schema, in a single pass.

    Adds `label`: the first match among corrupt, error, empty and ok. The last two are valid.
    Pages that are not corrupt also get `status`, `count`, `message` and `n_documents`.
    For valid pages, the column named after the entity holds the documents, and `too_large` lists
    the numbers that were set to null because they overflow their type.
    """
    entity_pages = pages.filter(F.col("entity").isin([e.name for e in entities]))
    parse_exprs = [
        F.when(F.col("entity") == e.name, _parsed_page_struct(e, entities))
        for e in entities
    ]
    # Wrap in a generator so downstream filters reuse the parsed value instead of parsing again.
    return entity_pages.select("*", F.inline(F.array(F.coalesce(*parse_exprs))))


def parse_latest_fetches(
    pages: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse each request's latest fetch, dropping valid bodies so they are never shuffled."""
    entity_pages = pages.filter(
        F.col("entity").isin([entity.name for entity in entities])
    )
    superseded = _superseded_ids(entity_pages)
    if not is_broadcastable(superseded):
        return parse_selected_pages(
            entity_pages, get_latest_page_ids(entity_pages), entities
        )
    latest_pages = entity_pages.join(F.broadcast(superseded), "page_id", "anti")
    return drop_valid_bodies(parse_pages(latest_pages, entities))


def parse_selected_pages(
    pages: DataFrame, selected_ids: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Parse pages, drop valid bodies, and inner join to `selected_ids`, keeping its columns.

    The join key is `page_id`. A small `selected_ids` is broadcast. Otherwise all pages are parsed
    before the join, so valid bodies are never shuffled.
    """
    if is_broadcastable(selected_ids):
        selected_pages = pages.join(F.broadcast(selected_ids), "page_id")
        return drop_valid_bodies(parse_pages(selected_pages, entities))
    parsed = drop_valid_bodies(parse_pages(pages, entities))
    return parsed.join(selected_ids.hint("shuffle_hash"), "page_id")


def is_valid_page() -> Column:
    """Return a predicate matching parsed pages labeled ok or empty."""
    return F.col("label").isin("ok", "empty")


def page_headers(pages: DataFrame) -> DataFrame:
    """Return the `HEADER` columns of each request's latest fetch without shuffling bodies."""
    return get_latest_records(
        parse_pages(pages).select(*HEADER), REQUEST_KEY, FETCH_ORDER
    )


def drop_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Null out `body` on valid pages to save storage. Invalid pages keep it for quarantine."""
    return parsed.withColumn("body", F.when(~is_valid_page(), F.col("body")))


def page_documents(parsed: DataFrame, entity: Entity) -> DataFrame:
    """Explode the entity's valid pages into documents, with account, archive state and page ID."""
    entity_pages = parsed.filter(F.col("entity") == entity.name)
    return entity_pages.select(
        "account_id", "archived", "page_id", F.inline(entity.name)
    )


def get_invalid_pages(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the pages to quarantine, with their request key, `reason`, body and `extra_cols`."""
    reason = F.when(F.col("label") == "corrupt", CORRUPT_REASON).otherwise(
        F.coalesce("message", F.lit("the status is not ok"))
    )
    return parsed.filter(~is_valid_page()).select(
        *REQUEST_KEY, *FETCH_ORDER, "label", reason.alias("reason"), "body", *extra_cols
    )


def find_out_of_range_numbers(parsed: DataFrame) -> DataFrame:
    """Return each overflowed `number` on a valid page, with its request and JSON path `field`."""
    return parsed.select(*REQUEST_KEY, "page_id", F.inline("too_large"))


def check_pages(parsed: DataFrame, strict: bool = True) -> None:
    """Warn about empty and invalid pages. If `strict`, invalid pages raise `InvalidPageError`."""
    example = F.min(F.struct(*REQUEST_KEY, "message")).alias("example")
    issues_by_label = parsed.filter(F.col("label") != "ok").groupBy("label")
    failures = []
    for label, n_pages, page in sorted(
        issues_by_label.agg(F.count("*"), example).collect()
    ):
        message = f"{n_pages} {label} page(s), such as {_describe_request(page)}"
        if label != "empty":
            message += f": {CORRUPT_REASON if label == 'corrupt' else page.message}"
            failures.append(message)
        log.warning(message)
    if strict and failures:
        raise InvalidPageError("; ".join(failures))


def _superseded_ids(pages: DataFrame) -> DataFrame:
    return pages.select("page_id").join(get_latest_page_ids(pages), "page_id", "anti")


def _describe_request(page: Row) -> str:
    return f"account {page.account_id}, {page.entity}, archived={page.archived}, start={page.start}"


def _parsed_page_struct(entity: Entity, entities: Sequence[Entity]) -> Column:
    """Build a struct of the columns that `parse_pages` adds to this entity's pages."""

    def build_struct(parsed: Column) -> Column:
        page = parsed["value"]
        metadata = {name: page[name] for name in ("status", "count", "message")}
        is_status_ok = metadata["status"].eqNullSafe("ok")
        label = (
            F.when(page.isNull(), "corrupt")
            .when(~is_status_ok, "error")
            .when(metadata["count"] != 0, "ok")
            .otherwise("empty")
        )
        n_documents = F.when(
            page.isNotNull(), coalesce_zero(F.array_size(page["data"])).cast("long")
        )
        documents = dict.fromkeys((e.name for e in entities), F.lit(None))
        documents[entity.name] = F.when(is_status_ok, page["data"])
        columns = {"label": label, **metadata, "n_documents": n_documents, **documents}
        columns["too_large"] = F.when(is_status_ok, parsed["too_large"])
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    return bind_once(parse_json_strict("body", page_schema(entity)), build_struct)
