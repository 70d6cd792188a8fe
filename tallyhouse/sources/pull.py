"""Paginate through each account's chains in order, stopping at the account's first failure."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import count
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampNTZType

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.model import (
    ACCOUNT,
    ANY_JSON,
    PAGINATION_KEY,
    ENTITIES,
    FETCH_ORDER,
    FIRST_PAGE_START,
    FLAG,
    INTEGER,
    NUMBER,
    PAGE_SIZE,
    REQUEST_KEY,
    TEXT,
    nullable_struct,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources.chains import (
    PAGES_PER_BLOCK,
    PULL_ORDER,
    chain_progress,
    expected_chains,
)
from tallyhouse.sources.pages import (
    page_headers,
    page_schema,
    parse_pages,
    get_invalid_pages,
)
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import checkpoint

log = logging.getLogger(__name__)

RESPONSE_COLUMNS = (*REQUEST_KEY, "step", "outcome", *FETCH_ORDER, "body", "error")


class Request(NamedTuple):
    """Parameters of a single page request."""

    account_id: int
    entity: str
    archived: str
    start: int


Fetch = Callable[[Request], str | None]


class PageSource(Protocol):
    """Interface for a source of paginated API responses."""

    def responses(self, accounts: DataFrame) -> DataFrame:
        """Return `RESPONSE_COLUMNS` for each request; `page_id` is null if there was no response.

        `outcome` is "more" for a full page, "end" for any other valid page, and otherwise "failed".
        `error` holds the reason a request could not be made.
        """


@dataclass(frozen=True)
class Pull:
    """The tables written by a pull."""

    responses: DataFrame
    failures: DataFrame


def pull_pages(accounts: DataFrame, source: PageSource, folder: str) -> Pull:
    """Pull every account and write the responses, keyed by request, to `<folder>/responses`.

    The request that stopped an account is written to `<folder>/failures` with the reason. Use
    `read_pages` to load the responses as input for the extract and sync jobs.
    """
    spark = accounts.sparkSession
    fetched = source.responses(accounts).select(*RESPONSE_COLUMNS)
    responses = Table(spark, f"{folder}/responses").replace(fetched)

    failed = get_invalid_pages(
        parse_pages(responses.where(F.col("outcome") == "failed")), "error"
    )
    reason = F.coalesce(
        "error", F.when(F.col("page_id").isNull(), "no response"), "reason"
    )
    failures = Table(spark, f"{folder}/failures").replace(
        failed.select(*REQUEST_KEY, "page_id", reason.alias("reason"))
    )
    if n_failed := failures.count():
        log.warning(
            "%d account(s) stopped at a failed request; see %s/failures",
            n_failed,
            folder,
        )
    return Pull(responses, failures)


@dataclass(frozen=True)
class RecordedSource:
    """Page source that replays each request's latest fetch from a table of pages.

    All responses are known up front, so the requests a client would make are computed for all
    accounts at once, in a fixed number of stages regardless of chain length.
    """

    pages: DataFrame
    block_pages: int = PAGES_PER_BLOCK

    def responses(self, accounts: DataFrame) -> DataFrame:
        latest_fetches = get_latest_records(
            self.pages, REQUEST_KEY, FETCH_ORDER
        ).select(*REQUEST_KEY, *FETCH_ORDER)
        requests = self._requests(self._chains_walked(accounts))
        request_log = checkpoint(
            requests.join(latest_fetches, list(REQUEST_KEY), "left")
        )
        # Broadcast the requests if small enough; otherwise hash join to avoid sorting the bodies.
        build_side = (
            F.broadcast(request_log)
            if is_broadcastable(request_log)
            else request_log.hint("shuffle_hash")
        )
        matched = self.pages.select("page_id", "body").join(build_side, "page_id")
        responses = union_by_name(
            [matched, request_log.where(F.col("page_id").isNull())]
        )
        return responses.withColumn("error", F.lit(None).cast(TEXT))

    def _chains_walked(self, accounts: DataFrame) -> DataFrame:
        progress = chain_progress(page_headers(self.pages), self.block_pages)
        is_failed = ~F.col("complete").eqNullSafe(True)
        chains = (
            expected_chains(accounts)
            .join(progress, list(PAGINATION_KEY), "left")
            .withColumns(
                {
                    "failed": is_failed,
                    "n_requests": coalesce_zero("n_pages") + is_failed.cast("long"),
                }
            )
        )
        preceding_rows = (
            Window.partitionBy(ACCOUNT)
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return chains.withColumns(
            {
                "failures_before": F.count_if("failed").over(preceding_rows),
                "steps_before": coalesce_zero(F.sum("n_requests").over(preceding_rows)),
            }
        ).where(F.col("failures_before") == 0)

    def _requests(self, chains: DataFrame) -> DataFrame:
        last_slot = F.col("n_requests") - 1
        blocks = chains.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_slot, F.lit(self.block_pages)))
        )
        block_end = F.least(F.col("first") + self.block_pages - 1, last_slot)
        n_partitions = chains.sparkSession.sparkContext.defaultParallelism
        slots = blocks.repartition(n_partitions, *PAGINATION_KEY, "first").withColumn(
            "slot", F.explode(F.sequence("first", block_end))
        )
        outcome = (
            F.when(F.col("slot") < last_slot, "more")
            .when(F.col("failed"), "failed")
            .otherwise("end")
        )
        return slots.select(
            *PAGINATION_KEY,
            (FIRST_PAGE_START + PAGE_SIZE * F.col("slot")).alias("start"),
            (F.col("steps_before") + F.col("slot") + 1).alias("step"),
            outcome.alias("outcome"),
        )


_LIVE_RESPONSE = nullable_struct(
    account_id=INTEGER,
    entity=TEXT,
    archived=TEXT,
    start=INTEGER,
    step=INTEGER,
    outcome=TEXT,
    fetched_at=TimestampNTZType(),
    body=TEXT,
    error=TEXT,
)
_PAGE_SCHEMAS = {entity.name: page_schema(entity) for entity in ENTITIES}
_PYTHON_TYPES = {INTEGER: (int,), NUMBER: (int, float), TEXT: (str,), FLAG: (bool,)}


@dataclass(frozen=True)
class LiveSource:
    """Page source that calls `fetch` from up to `lanes` parallel tasks.

    Each response determines the next request, so a single task paginates each account and streams
    pages as they arrive. `fetch` returns the body, or None if there is no response, and handles
    credentials, retries and rate limiting. If it raises, that request fails with the exception
    message and the other accounts continue.
    """

    fetch: Fetch
    lanes: int = 8

    def responses(self, accounts: DataFrame) -> DataFrame:
        register_pickle_by_value()
        partitioned_accounts = (
            accounts.select(ACCOUNT).distinct().repartition(self.lanes, ACCOUNT)
        )
        page_id = F.when(
            F.col("body").isNotNull(), F.xxhash64(*REQUEST_KEY, "fetched_at")
        )
        fetched = partitioned_accounts.mapInArrow(
            partial(_fetch_accounts, self.fetch), _LIVE_RESPONSE
        )
        return fetched.withColumn("page_id", page_id)


def _fetch_accounts(
    fetch: Fetch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_LIVE_RESPONSE)
    for batch in batches:
        for account_id in batch[ACCOUNT].to_pylist():
            for step, response in enumerate(_fetch_account_pages(fetch, account_id), 1):
                yield pa.RecordBatch.from_pylist([{**response, "step": step}], schema)


def _fetch_account_pages(fetch: Fetch, account_id: int) -> Iterator[dict[str, Any]]:
    for entity, state in PULL_ORDER:
        for start in count(FIRST_PAGE_START, PAGE_SIZE):
            request = Request(account_id, entity, state, start)
            response = _try_fetch(fetch, request)
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            outcome = _classify_response(response.get("body"), _PAGE_SCHEMAS[entity])
            yield {
                **request._asdict(),
                **response,
                "outcome": outcome,
                "fetched_at": now,
            }
            if outcome == "failed":
                return
            if outcome == "end":
                break


def _try_fetch(fetch: Fetch, request: Request) -> dict[str, str | None]:
    try:
        return {"body": fetch(request)}
    except Exception as exc:
        return {"error": f"{type(exc).__name__}: {exc}"}


def _classify_response(body: str | None, schema: StructType) -> str:
    """Classify a body by the same rules as `parse_pages`, so a task can pick its next request."""
    try:
        # Parse objects as tuples of pairs to keep duplicate keys. `int` rejects NaN and Infinity.
        pairs = json.loads(body or "", object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return "failed"
    page = dict(pairs) if pairs and _matches_type(pairs, schema) else {}
    if page.get("status") != "ok":
        return "failed"
    return "more" if page.get("count") == PAGE_SIZE else "end"


def _matches_type(value: Any, data_type: DataType, overridden: bool = False) -> bool:
    """Check a value's type. Text and numeric fields overridden by a duplicate key are exempt."""
    is_exempt = overridden and data_type in (TEXT, INTEGER, NUMBER)
    if value is None or data_type == ANY_JSON or is_exempt:
        return True
    if isinstance(data_type, StructType):
        return type(value) is tuple and all(
            _matches_type(
                item,
                data_type[key].dataType,
                overridden or item is not dict(value)[key],
            )
            for key, item in value
            if key in data_type.names
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return type(value) is list and all(
            _matches_type(item, element_type, overridden) for item in value
        )
    return type(value) in _PYTHON_TYPES[data_type]
