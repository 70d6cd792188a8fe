"""Batch encoded records into request bodies.

Delivery uses `chunk_by_size`, which enforces the size limit. `chunk_by_count` and
`chunk_length_search` are for receivers that need an ordered feed with equal records per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.model import account_key
from tallyhouse.operators.joins import match
from tallyhouse.operators.ordering import with_row_index, with_running_totals
from tallyhouse.publish.records import BODY_END, BODY_START, MAX_BODY_BYTES

FEED_ORDER = ("metric", "dimension", "date", "member")
# Decrease in target size between attempts of the chunk length search.
SEARCH_STEP_BYTES = 10_000
SHARD_BYTES = 8_000_000

# Fixed overhead per body. Each record adds its own size plus one byte for a comma.
_ENVELOPE_BYTES = len(BODY_START) + len(BODY_END) - 1
# A record counts as small if a body can hold this many records of its size.
_MANY_RECORDS_PER_BODY = 8


def body_fits(body: Column | str, max_bytes: int = MAX_BODY_BYTES) -> Column:
    """Check whether the body is at most `max_bytes` long in UTF-8."""
    return F.octet_length(body) <= max_bytes


def is_oversized(max_bytes: int) -> Column:
    """Check whether a record would exceed the size limit even in a single-record body."""
    return F.col("n_bytes") + 1 + _ENVELOPE_BYTES > max_bytes


def build_batch_bodies(
    records: DataFrame, keys: Sequence[str], order: str | None = None
) -> DataFrame:
    """Build one `body` per group, sorting records by the `order` column or, by default, by text."""
    if order is None:
        sorted_records = F.sort_array(F.collect_list("record"))
    else:
        sorted_records = F.sort_array(F.collect_list(F.struct(order, "record")))[
            "record"
        ]
    body = F.concat(
        F.lit(BODY_START), F.array_join(sorted_records, ","), F.lit(BODY_END)
    )
    bodies = records.groupBy(*keys).agg(
        F.count("*").alias("n_records"), body.alias("body")
    )
    return bodies.withColumn("body_bytes", F.octet_length("body").cast("long"))


def chunk_by_size(
    records: DataFrame,
    max_bytes: int = MAX_BODY_BYTES,
    shard_bytes: int = SHARD_BYTES,
    total_bytes: int | None = None,
) -> DataFrame:
    """Add `shard` and `batch_id` so each body fits `max_bytes`. Oversized records get a null id.

    Records are hashed into shards of about `shard_bytes` to avoid skew by account, day or metric.
    Each shard is split by cumulative byte offset, with a stride that leaves room for its largest
    record to cross a boundary. Large records, of which only a few fit in a body, are sharded
    separately and batched by count so they do not reduce the stride. Batching is deterministic.

    Sizing `records` takes an extra scan, unless `total_bytes` is given for a single-company feed.
    """
    capacity = max_bytes - _ENVELOPE_BYTES
    size = F.col("n_bytes") + 1
    n_per_body = F.least(
        F.floor(max(capacity, 0) / size), F.lit(_MANY_RECORDS_PER_BODY)
    )
    with_shard_count = _with_shard_count(
        records, max(shard_bytes, 16 * max_bytes), total_bytes
    )
    shard = (
        F.pmod(F.xxhash64("record"), "_shards") * (_MANY_RECORDS_PER_BODY + 1)
        + n_per_body
    )

    shard_key = [*account_key(records), "shard"]
    shard_window = Window.partitionBy(*shard_key).orderBy("record")
    full_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_small = n_per_body == _MANY_RECORDS_PER_BODY
    step = F.when(is_small, size).otherwise(1)
    with_offsets = with_shard_count.withColumn("shard", shard).withColumns(
        {
            "_offset": F.sum(step).over(running_window) - step,
            "_stride": F.when(
                is_small, capacity - F.max(size).over(full_window) + 1
            ).otherwise(n_per_body),
        }
    )
    batch_id = F.concat_ws("_", *shard_key, F.expr("_offset div _stride"))
    return with_offsets.select(
        *records.columns,
        "shard",
        F.when(~is_oversized(max_bytes), batch_id).alias("batch_id"),
    )


def with_body_bytes(chunked: DataFrame) -> DataFrame:
    """Add each batch's body size to the output of `chunk_by_size`, or null for unbatched rows."""
    batch_window = Window.partitionBy(*account_key(chunked), "shard", "batch_id")
    size = F.sum(F.col("n_bytes") + 1).over(batch_window) + _ENVELOPE_BYTES
    return chunked.withColumn("body_bytes", F.when(F.col("batch_id").isNotNull(), size))


def chunk_by_count(
    records: DataFrame, length: int | None = None, max_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Add `position` in `FEED_ORDER` and a `batch_id` that increments every `length` records.

    The default length splits the feed evenly across the fewest requests that could hold it.
    """
    if length is not None and length < 1:
        raise ValueError("A chunk must hold at least one record")
    indexed = with_row_index(records, FEED_ORDER)
    length = length or _even_chunk_length(*_get_count_and_size(indexed), max_bytes)
    return indexed.withColumn("batch_id", F.expr(f"position div {length}"))


def chunk_length_search(
    records: DataFrame,
    max_bytes: int = MAX_BODY_BYTES,
    step_bytes: int = SEARCH_STEP_BYTES,
) -> DataFrame:
    """Try decreasing target sizes until all equal-length chunks fit, and return the attempts.

    A chunk's size is the difference between the running byte totals at its boundaries, so all
    candidate lengths are evaluated from boundary records without building any bodies.
    """
    return _search_chunk_lengths(
        _with_running_totals(records.select(*FEED_ORDER, "n_bytes")),
        max_bytes,
        step_bytes,
    )


def chunk_to_fit(
    records: DataFrame,
    max_bytes: int = MAX_BODY_BYTES,
    step_bytes: int = SEARCH_STEP_BYTES,
) -> DataFrame:
    """Batch like `chunk_by_count`, using the last length tried by `chunk_length_search`."""
    cumulative = _with_running_totals(records)
    last_attempt = _search_chunk_lengths(cumulative, max_bytes, step_bytes).agg(
        F.max_by("chunk_length", "attempt")
    )
    indexed = cumulative.select(
        *records.columns, (F.col("n_so_far") - 1).alias("position")
    )
    return indexed.withColumn(
        "batch_id", F.expr(f"position div {last_attempt.first()[0] or 1}")
    )


def _with_running_totals(records: DataFrame) -> DataFrame:
    measures = {"n_so_far": F.lit(1), "bytes_so_far": F.col("n_bytes") + 1}
    return with_running_totals(records, FEED_ORDER, measures)


def _search_chunk_lengths(
    cumulative: DataFrame, max_bytes: int, step_bytes: int
) -> DataFrame:
    n_records, total_bytes = _get_count_and_size(cumulative)
    targets = range(max_bytes, 0, -step_bytes)
    lengths = [_even_chunk_length(n_records, total_bytes, target) for target in targets]

    row_number = F.col("n_so_far")
    running_bytes = F.col("bytes_so_far")
    is_last = row_number == n_records
    boundary_lengths = F.filter(
        _long_array_literal(sorted(set(lengths))),
        lambda n: is_last | (row_number % n == 0),
    )
    # Add each boundary's running total to the chunk it ends and subtract it from the next chunk.
    chunk_offsets = F.when(is_last, F.lit([0])).otherwise(F.lit([0, 1]))
    signed_bytes = F.when(F.col("is_next") == 1, -running_bytes).otherwise(
        running_bytes
    )
    chunks = (
        cumulative.withColumn("chunk_length", F.explode(boundary_lengths))
        .withColumn("is_next", F.explode(chunk_offsets))
        .groupBy("chunk_length", F.expr("(n_so_far - 1) div chunk_length + is_next"))
        .agg((F.sum(signed_bytes) + _ENVELOPE_BYTES).alias("body_bytes"))
    )
    candidates = chunks.groupBy("chunk_length").agg(
        F.count("*").alias("n_chunks"), F.max("body_bytes").alias("max_body_bytes")
    )
    attempts = (
        candidates.select(
            "*", F.posexplode(_long_array_literal(lengths)).alias("index", "tried")
        )
        .filter(F.col("tried") == F.col("chunk_length"))
        .select(
            (F.col("index") + 1).alias("attempt"),
            (max_bytes - step_bytes * F.col("index").cast("long")).alias(
                "target_bytes"
            ),
            *candidates.columns,
            (F.col("max_body_bytes") <= max_bytes).alias("fits"),
        )
    )
    # An unpartitioned window is safe: there is one row per target size, regardless of feed size.
    preceding_window = Window.orderBy("attempt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_prior_fits = attempts.withColumn(
        "_fitted", F.count_if("fits").over(preceding_window)
    )
    return with_prior_fits.filter(F.col("_fitted") == 0).drop("_fitted")


def _with_shard_count(
    records: DataFrame, shard_bytes: int, total_bytes: int | None
) -> DataFrame:
    if key := account_key(records):
        counts = records.groupBy(*key).agg(
            F.ceil(F.sum("n_bytes") / shard_bytes).alias("_shards")
        )
        large_accounts = counts.filter(F.col("_shards") > 1)
        return match(records, large_accounts, key, "left").fillna({"_shards": 1})
    if total_bytes is None:
        _, total_bytes = _get_count_and_size(records)
    return records.withColumn(
        "_shards", F.lit(max(1, _ceil_div(total_bytes, shard_bytes)))
    )


def _get_count_and_size(records: DataFrame) -> tuple[int, int]:
    """Return the number of records and their size in bytes as a single JSON array."""
    n_records, n_bytes = records.agg(F.count("*"), sum_or_zero("n_bytes")).first()
    return n_records, n_bytes + n_records + 1


def _even_chunk_length(n_records: int, total_bytes: int, target_bytes: int) -> int:
    return max(1, _ceil_div(n_records, _ceil_div(total_bytes, target_bytes)))


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<long>")
