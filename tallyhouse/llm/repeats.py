"""Exact substring deduplication using a depth-limited suffix sort.

Only the first `window` bytes of a suffix determine whether it starts a duplicate, so suffixes are
sorted to that depth, and the remaining ties are exactly the duplicate windows. The leading sort key
is the window's anchor (see `excerpts`), handled by Spark's shuffle; the byte-level passes run
within tasks (see `suffix_sort`). Hashes are only used for partitioning, never to test equality.

Even a passage that occurs in a third of all documents does not skew a partition. Identical excerpts
are deduplicated before the shuffle, and the windows of any anchor that is still skewed are
partitioned individually.

Excerpts overlap and total about three times the input size. Anchors are therefore split into waves
that are sorted sequentially, so only one wave's shuffle data is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once
from tallyhouse.llm.arrays import (
    SLICE_BYTES,
    slice_by_weight,
    concat_ranges,
    release_memory,
    run_start_mask,
    get_text_buffers,
    slice_texts,
)
from tallyhouse.llm.corpus import (
    coalesce_empty,
    row_key,
    get_shuffle_partitions,
    unique_column_name,
)
from tallyhouse.llm.excerpts import Excerpts, TextBuffer, merge_adjacent_runs
from tallyhouse.llm.spans import span_gaps, merge_spans, span
from tallyhouse.llm.suffix_sort import find_tied_suffixes
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import checkpoint_and_free_shuffle

WINDOW_BYTES = 200
TASK_BYTES = 16 * 2**20

# An anchor is skewed if its window count exceeds this fraction of `task_bytes`.
_SKEW_FRACTION = 1 / 16
# Chosen so that one wave's excerpts are about the size of the input text.
_TASK_WAVES = 3
_SUFFIX_BATCH_SIZE = 2**16
_RUNS_SCHEMA = "key struct<id:long,checksum:long>, start long, n_windows long"
_EXCERPTS_SCHEMA = f"task int, bucket int, {_RUNS_SCHEMA}, content binary"


def find_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    task_bytes: int = TASK_BYTES,
    output_col: str = "spans",
) -> DataFrame:
    """Add or replace `output_col` with the maximal spans of `text` covered by duplicate windows.

    A duplicate window is a sequence of `window` UTF-8 bytes that also occurs at another position,
    in the same or another row. All occurrences are included, and spans are byte offsets. Null and
    short texts have no spans, and duplicate rows count like any other duplicate. Ids may be null.
    `task_bytes` is the amount of text a task processes at once; a task needs about ten times that
    much memory, and the value does not affect the result. Empty input returns an empty DataFrame.
    """
    if window < 2:
        raise ValueError("A window has at least two bytes")
    join_key = unique_column_name(docs, f"{output_col}_key")
    runs = _find_duplicate_runs(
        docs.select(row_key().alias("key"), "text"), window, task_bytes
    )
    run_span = span(F.col("start"), F.col("start") + F.col("n_windows") + (window - 1))
    spans = (
        runs.groupBy("key")
        .agg(merge_spans(F.collect_set(run_span)))
        .toDF(join_key, output_col)
    )
    # Use a shuffle hash join to avoid sorting the texts.
    keyed_df = docs.drop(output_col).withColumn(join_key, row_key())
    joined_df = match(keyed_df, spans.hint("shuffle_hash"), [join_key], "left").drop(
        join_key
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`, which may be invalid UTF-8 if a span splits a character."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start = gap["start"] + 1
            length = gap["end"] - gap["start"]
            return F.substring(data, start.cast("int"), length.cast("int")).cast(
                "string"
            )

        return F.array_join(
            F.transform(span_gaps(spans, F.length(data)), extract_gap), ""
        ).cast("binary")

    return bind_once(coalesce_empty(text).cast("binary"), concat_gaps)


def remove_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`.

    Spans are expanded to character boundaries, and rows whose entire text is removed are dropped.
    Rows without duplicate spans, including null texts, and all other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    text, spans = F.col("text"), F.col(spans_col)
    aligned_spans = merge_spans(
        bind_once(
            text.cast("binary"), lambda data: _expand_to_char_boundaries(data, spans)
        )
    )
    spans_df = find_duplicate_spans(docs, window, task_bytes, spans_col).withColumn(
        spans_col, aligned_spans
    )
    is_fully_removed = F.get(spans, 0).eqNullSafe(span(F.lit(0), F.octet_length(text)))
    cleaned_text = F.when(
        F.size(spans) > 0, bytes_outside_spans(text, spans).cast("string")
    ).otherwise(text)
    return (
        spans_df.filter(~is_fully_removed)
        .withColumn("text", cleaned_text)
        .drop(spans_col)
    )


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(position: Column, direction: int) -> Column:
        offsets = [position + direction * step for step in range(4)]
        byte_values = [
            F.substring(data, (offset + 1).cast("int"), 1) for offset in offsets
        ]
        continuation_flags = [
            byte.between(F.lit(b"\x80"), F.lit(b"\xbf")) for byte in byte_values
        ]
        return F.coalesce(
            *[
                F.when(~flag, offset)
                for flag, offset in zip(continuation_flags, offsets)
            ]
        )

    return F.transform(
        spans, lambda s: span(find_boundary(s["start"], -1), find_boundary(s["end"], 1))
    )


def _find_duplicate_runs(texts: DataFrame, window: int, task_bytes: int) -> DataFrame:
    """Return runs of consecutive duplicate windows as (`key`, `start` byte, `n_windows`) rows."""
    register_pickle_by_value()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = max(
        get_shuffle_partitions(texts), math.ceil(n_bytes / _TASK_WAVES / task_bytes)
    )
    sorter = _DistributedSuffixSort(window, task_bytes, n_tasks)

    # A text has no more windows than bytes, so at most 16 anchors per task and wave are skewed.
    skew_threshold = min(n_bytes / _TASK_WAVES / n_tasks, task_bytes * _SKEW_FRACTION)
    window_counts = _map_partitions(
        texts.select("text"), sorter.weigh, "anchor long, n_windows long"
    )
    skewed_df = (
        window_counts.groupBy("anchor")
        .agg(F.sum("n_windows").alias("n"))
        .filter(F.col("n") > skew_threshold)
    )
    skewed_anchors = (
        checkpoint_and_free_shuffle(skewed_df).toArrow()["anchor"].to_numpy()
    )

    # Sort the input so that a retried task produces exactly the same shuffle output.
    sorted_df = texts.sortWithinPartitions("key.id", "key.checksum")

    def process_wave(wave: int) -> DataFrame:
        excerpts_df = _map_partitions(
            sorted_df, partial(sorter.deal, skewed_anchors, wave), _EXCERPTS_SCHEMA
        )
        partitioned_df = excerpts_df.repartitionById(n_tasks, "task").drop("task")
        return _map_partitions(
            partitioned_df.sortWithinPartitions("bucket"), sorter.finish, _RUNS_SCHEMA
        )

    *earlier_waves, last_wave = range(_TASK_WAVES)
    return union_by_name(
        [
            *[
                checkpoint_and_free_shuffle(process_wave(wave))
                for wave in earlier_waves
            ],
            process_wave(last_wave),
        ]
    )


def _map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, then release the worker's memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """Executor-side sort phases: count windows per anchor, partition excerpts, sort each bucket."""

    window: int
    task_bytes: int
    n_tasks: int

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in self._slices(batches):
            distinct, _ = texts.split_copies(texts.excerpts())
            yield pa.record_batch(
                {"anchor": distinct.anchor, "n_windows": distinct.n_windows}
            )

    def deal(
        self, skewed_anchors: np.ndarray, wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition one wave's excerpts. Identical windows share an anchor and therefore a wave."""
        for batch, texts in self._slices(batches):
            excerpts = texts.excerpts()
            in_wave = excerpts.anchor // self.n_tasks % _TASK_WAVES == wave
            distinct, duplicates = texts.split_copies(excerpts.take(in_wave))
            is_skewed = np.isin(distinct.anchor, skewed_anchors)
            yield from self._batches(
                batch["key"], texts, distinct.take(~is_skewed), duplicates
            )
            skewed = distinct.take(is_skewed)
            for chunk in slice_by_weight(
                skewed.n_windows * self.window, 2 * self.task_bytes
            ):
                windows = texts.single_windows(skewed.take(chunk))
                yield from self._batches(
                    batch["key"], texts, *texts.split_copies(windows)
                )

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicate runs in bucket-ordered excerpts, buffering only the trailing bucket."""
        pending = []
        for batch in batches:
            is_duplicate = np.array(batch["content"].is_null())
            yield batch.select(["key", "start", "n_windows"]).filter(is_duplicate)
            excerpts = batch.filter(~is_duplicate)
            if not len(excerpts):
                continue
            bucket_ids = excerpts["bucket"].to_numpy()
            n_complete = int(np.searchsorted(bucket_ids, bucket_ids[-1]))
            if n_complete or (
                pending and pending[0]["bucket"][0].as_py() != bucket_ids[-1]
            ):
                yield from self._sort(
                    pa.concat_batches([*pending, excerpts[:n_complete]])
                )
                pending = []
            pending.append(excerpts[n_complete:])
        if pending:
            yield from self._sort(pa.concat_batches(pending))

    def _slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], self.task_bytes):
                yield batch[chunk], TextBuffer(batch["text"][chunk], self.window)

    def _batches(
        self,
        keys: pa.Array,
        texts: TextBuffer,
        distinct: Excerpts,
        duplicates: Excerpts,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the excerpts in small batches. Known duplicates need no content, so it is null."""
        for chunk in slice_by_weight(distinct.n_windows + self.window, SLICE_BYTES):
            excerpts = distinct.take(chunk)
            contents = pa.array(texts.contents(excerpts), pa.large_binary())
            yield self._address(keys, texts, excerpts, contents)
        start, n_windows = merge_adjacent_runs(duplicates.start, duplicates.n_windows)
        synthetic_anchors = (
            keys.field("checksum").to_numpy()[texts.owners(start)] + start
        )
        runs = Excerpts(start, n_windows, synthetic_anchors)
        yield self._address(keys, texts, runs, pa.nulls(len(start), pa.large_binary()))

    def _address(
        self, keys: pa.Array, texts: TextBuffer, excerpts: Excerpts, contents: pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch that assigns each excerpt a task and bucket based on its anchor."""
        text_idx = texts.owners(excerpts.start)
        bucket_ids, task_ids = np.divmod(excerpts.anchor, self.n_tasks)
        return pa.record_batch(
            {
                "task": task_ids.astype(np.int32),
                "bucket": bucket_ids.astype(np.int32),
                "key": keys.take(text_idx),
                "start": excerpts.start - texts.offsets[text_idx],
                "n_windows": excerpts.n_windows,
                "content": contents,
            }
        )

    def _sort(self, excerpts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Sort a few complete buckets at a time to keep the working arrays in the CPU cache."""
        bucket_ids = excerpts["bucket"].to_numpy()
        n_windows = excerpts["n_windows"].to_numpy()
        bucket_offsets = np.append(
            np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)
        )
        for buckets in slice_by_weight(
            np.add.reduceat(n_windows, bucket_offsets[:-1]), _SUFFIX_BATCH_SIZE
        ):
            chunk = slice(bucket_offsets[buckets.start], bucket_offsets[buckets.stop])
            batch = excerpts[chunk]
            data, offsets = get_text_buffers(batch["content"])
            is_bucket_start = run_start_mask(
                np.repeat(bucket_ids[chunk], n_windows[chunk])
            )
            tied = find_tied_suffixes(
                data,
                concat_ranges(offsets[:-1], n_windows[chunk]),
                is_bucket_start,
                self.window,
            )
            start, n_tied = merge_adjacent_runs(np.sort(tied), np.ones_like(tied))
            excerpt_idx = np.searchsorted(offsets, start, "right") - 1
            start += batch["start"].to_numpy()[excerpt_idx] - offsets[excerpt_idx]
            keys = batch["key"].take(excerpt_idx)
            yield pa.record_batch({"key": keys, "start": start, "n_windows": n_tied})
