"""Benchmark decontamination using Wu-Manber search for word windows (n-grams).

Tasks build the search indexes and write them to the shared folder. The tasks that scan the
documents load them from there, so a search reads the documents once and does not shuffle them. A
benchmark too large for one index is searched shard by shard. Only the matches are materialized
between shards, and a single join attaches them all to their documents.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once
from tallyhouse.llm.arrays import (
    group_by_parent,
    map_text_batches,
    concat_ranges,
    run_start_mask,
    split_words,
    to_struct_array,
)
from tallyhouse.llm.corpus import coalesce_empty, row_key, unique_column_name
from tallyhouse.llm.spans import SPANS_SCHEMA, total_span_length, merge_spans
from tallyhouse.llm.wu_manber import PatternSet
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.files import TaskFiles
from tallyhouse.storage.workspace import checkpoint, new_folder

WINDOW_WORDS = 13
SHARD_BYTES = 8 * 2**20

# Size partitions slightly below one shard, so few overflow into an extra shard and an extra search.
_SHARD_FILL_FACTOR = 0.9
_WORD_CHARACTERS = string.ascii_letters + string.digits
_SEPARATORS = bytes(code for code in range(128) if chr(code) not in _WORD_CHARACTERS)
_MATCHES_SCHEMA = f"struct<n_words:long,spans:{SPANS_SCHEMA},items:array<string>>"
_MATCH_ARRAY_FIELDS = ("spans", "items")


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add or replace the struct column `output` with the overlap between `text` and the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    windows are its runs of `window` consecutive words, or all its words if it has fewer. The struct
    contains `n_words`, the merged word `spans` of all matched windows, their total length `n_hit`,
    and the distinct IDs of the matched `items`, as sorted strings.

    Null texts have no words, and each row is evaluated independently. An item with a null `item_id`
    matches words but is omitted from `items`. Each shard holds at most `shard_bytes` of items plus
    one item; sharding does not affect the result. An empty benchmark matches nothing, and empty
    input returns no rows. The shards remain in the shared folder because the result reads them.
    """
    *earlier_shards, last_shard = _build_shards(benchmark, window, shard_bytes) or [
        _IndexShard([], window)
    ]
    earlier_matches = [
        _materialize_matches(docs, _matches(shard)) for shard in earlier_shards
    ]

    matches_col = unique_column_name(docs, f"{output}_matches")
    matches_df = docs.withColumn(matches_col, _matches(last_shard))
    if earlier_matches:
        matches_df = _merge_matches(
            matches_df, matches_col, union_by_name(earlier_matches)
        )
    return matches_df.withColumn(
        output, bind_once(F.col(matches_col), _summarise_matches)
    ).drop(matches_col)


def is_contaminated(overlap: Column, min_percent: int = 5) -> Column:
    """Return true if at least one word, and at least `min_percent` of all words, matched."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Filter out contaminated rows, preserving duplicates and all input columns."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = find_benchmark_overlap(docs, benchmark, window, output=overlap_col)
    return overlap_df.filter(
        ~bind_once(F.col(overlap_col), lambda x: is_contaminated(x, min_percent))
    ).drop(overlap_col)


def _build_shards(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> list[_StoredShard]:
    """Build and write the index shards on the executors, collecting only their file names."""
    register_pickle_by_value()
    items_df = benchmark.select(
        F.col("item_id").cast("string"), coalesce_empty("text").alias("text")
    )
    n_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[
            0
        ]
        or 1
    )
    partitioned_df = items_df.repartition(
        math.ceil(n_bytes / (shard_bytes * _SHARD_FILL_FACTOR))
    )
    folder = new_folder(benchmark.sparkSession, "benchmark")
    names_df = partitioned_df.mapInArrow(
        partial(_write_shards, folder, window, shard_bytes), "name string"
    )
    return [_StoredShard(folder, row.name) for row in names_df.collect()]


def _write_shards(
    folder: str, window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in _batch_items_by_size(batches, shard_bytes):
        # A retried task may batch its items differently, so it must not reuse a file name.
        name = uuid.uuid4().hex
        TaskFiles(folder).write(name, cloudpickle.dumps(_IndexShard(items, window)))
        yield pa.record_batch({"name": [name]})


def _batch_items_by_size(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield lists of `(item_id, text)` pairs, each at most `shard_bytes` plus one item."""
    shard, n_bytes = [], 0
    for batch in batches:
        for item_id, text in zip(
            batch["item_id"].to_pylist(), batch["text"].to_pylist()
        ):
            if n_bytes >= shard_bytes:
                yield shard
                shard, n_bytes = [], 0
            shard.append((item_id, text))
            n_bytes += len(f"{item_id}{text}".encode())
    if shard:
        yield shard


def _matches(shard: _IndexShard | _StoredShard) -> Column:
    return map_text_batches(F.col("text"), shard.search, _MATCHES_SCHEMA)


def _materialize_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Checkpoint the `key`, `spans` and `items` of rows with a match, omitting the text."""
    # Wrapping the search in a generator makes the filter reuse its result instead of re-running it.
    matches_df = docs.select(row_key().alias("key"), F.inline(F.array(matches)))
    spans = merge_spans(F.col("spans")).alias("spans")
    return checkpoint(
        matches_df.filter(F.size("spans") > 0).select("key", spans, "items")
    )


def _merge_matches(docs: DataFrame, name: str, stored_df: DataFrame) -> DataFrame:
    """Append the materialized matches to column `name`, at most one array per shard."""
    key_col = unique_column_name(docs, "key")
    stored_col = unique_column_name(docs, "stored")
    merged_arrays = [
        F.flatten(F.collect_set(field)).alias(field) for field in _MATCH_ARRAY_FIELDS
    ]
    by_key_df = (
        stored_df.groupBy("key").agg(F.struct(*merged_arrays)).toDF(key_col, stored_col)
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined_df = match(
        docs.withColumn(key_col, row_key()),
        by_key_df.hint("shuffle_hash"),
        [key_col],
        "left",
    )

    matches = F.col(name)
    for field in _MATCH_ARRAY_FIELDS:
        stored_values = F.coalesce(F.col(stored_col)[field], F.array())
        matches = matches.withField(field, F.concat(F.col(name)[field], stored_values))
    return joined_df.withColumn(name, matches).drop(key_col, stored_col)


def _summarise_matches(matches: Column) -> Column:
    def build_summary(spans: Column) -> Column:
        return F.struct(
            matches["n_words"].alias("n_words"),
            spans.alias("spans"),
            total_span_length(spans).alias("n_hit"),
            F.sort_array(F.array_distinct(F.array_compact(matches["items"]))).alias(
                "items"
            ),
        )

    return bind_once(merge_spans(matches["spans"]), build_summary)


class _WindowIndex:
    """Inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        window_bytes = sliding_window_view(words, length)[starts].view(
            f"V{words.itemsize * length}"
        )
        _, first_indices, window_ids = np.unique(
            window_bytes.ravel(), return_index=True, return_inverse=True
        )
        self.patterns = PatternSet(words, starts[first_indices], length)
        window_ids, self._items = _distinct_pairs(window_ids, items)
        self._n_items = np.bincount(window_ids)
        self._first_item = self._n_items.cumsum() - self._n_items

    def items_of(
        self, doc_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (document, window) pairs to distinct (document, item) pairs."""
        doc_indices, window_ids = _distinct_pairs(doc_indices, window_ids)
        n_items = self._n_items[window_ids]
        item_indices = self._items[concat_ranges(self._first_item[window_ids], n_items)]
        return _distinct_pairs(np.repeat(doc_indices, n_items), item_indices)


class _IndexShard:
    """Search index for a subset of the benchmark items.

    Each window length is indexed separately, so short items do not reduce the Wu-Manber shifts.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = split_words(
            pa.array([text for _, text in items], pa.string()), _SEPARATORS
        )
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()

        n_words = np.bincount(words.owners, minlength=len(items))
        item_offsets = n_words.cumsum() - n_words
        lengths = np.minimum(n_words, window)
        self._windows = []
        for length in sorted(set(lengths.tolist()) - {0}):
            starts = concat_ranges(
                item_offsets[lengths == length], n_words[lengths == length] - length + 1
            )
            self._windows.append(
                _WindowIndex(word_ids, starts, words.owners[starts], length)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words, doc_indices = split_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        n_words = np.bincount(doc_indices, minlength=len(texts))

        # Length of the longest matched window starting at each word.
        match_lengths = np.zeros(len(words), np.int64)
        doc_item_pairs = [(doc_indices[:0], doc_indices[:0])]
        for window_index in self._windows:
            for starts, window_ids in window_index.patterns.search(word_ids):
                within_doc = (
                    doc_indices[starts]
                    == doc_indices[starts + window_index.patterns.length - 1]
                )
                match_lengths[starts[within_doc]] = window_index.patterns.length
                doc_item_pairs.append(
                    window_index.items_of(
                        doc_indices[starts[within_doc]], window_ids[within_doc]
                    )
                )

        match_positions = np.flatnonzero(match_lengths)
        span_starts = (
            match_positions - (n_words.cumsum() - n_words)[doc_indices[match_positions]]
        )
        spans = to_struct_array(
            start=span_starts, end=span_starts + match_lengths[match_positions]
        )
        matched_docs, matched_items = map(np.concatenate, zip(*doc_item_pairs))
        return to_struct_array(
            n_words=n_words,
            spans=group_by_parent(spans, doc_indices[match_positions], len(texts)),
            items=group_by_parent(
                self._item_ids.take(matched_items), matched_docs, len(texts)
            ),
        )


@dataclass
class _StoredShard:
    """Reference to an index shard in the shared folder, loaded lazily once per task."""

    folder: str
    name: str

    @cached_property
    def _tables(self) -> _IndexShard:
        if (content := TaskFiles(self.folder).read(self.name)) is None:
            raise FileNotFoundError(f"{self.folder}/{self.name}")
        return cloudpickle.loads(content)

    def search(self, texts: pa.Array) -> pa.Array:
        return self._tables.search(texts)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the pairs formed by two parallel index arrays."""
    packed = np.sort(left << 32 | right)
    return np.divmod(packed[run_start_mask(packed)], 2**32)
