"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

Hamming distances are computed from each distinct fingerprint to a fixed set of pivots. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their own distance. This prunes nearly all pairs; the rest are verified exactly.

The distance table of a whole corpus does not fit in one task, so fingerprints are sharded first.
If the bits are split into d + 1 blocks, fingerprints that differ in at most d bits match on at
least one block and therefore share a shard. Oversized shards are recursively split on their
remaining bits until every table is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    map_text_batches,
    slice_by_weight,
    concat_ranges,
    split_words,
    get_text_buffers,
)
from tallyhouse.llm.corpus import row_key, unique_column_name
from tallyhouse.operators.components import (
    connected_components,
    local_connected_components,
)
from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import checkpoint, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 512

_HASH_SEED = 42
_PIVOTS = np.random.default_rng(0).integers(2**64, size=32, dtype=np.uint64)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_ROW_BATCH_SIZE = 2**18
_PAIR_BATCH_SIZE = 2**20


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's word shingles.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words`
    words forms a single shingle, and a null text or one without words has the fingerprint 0.
    """
    return map_text_batches(text, partial(_compute_fingerprints, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row, ignoring other columns.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the smallest id in the connected component. All texts without words therefore share a group.
    Rows with a null id are grouped normally; a group with only null ids has a null `component_id`.
    Duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    doc_fingerprints, representatives = _cluster_documents(
        docs, shingle_words, max_distance
    )
    component_ids = representatives.select(
        "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )
    return match(
        doc_fingerprints.select("doc_id", "fingerprint"), component_ids, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last and ties broken arbitrarily.
    """
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    join_key = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    retained_keys = representatives.select(
        F.col("keeper.key").alias(join_key)
    ).distinct()
    retained_df = docs.withColumn(join_key, row_key()).join(
        retained_keys.hint("shuffle_hash"), join_key, "semi"
    )
    ranked_df = retained_df.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(join_key).orderBy("doc_id"))
    )
    return ranked_df.filter(F.col(row_num_col) == 1).drop(join_key, row_num_col)


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the `component` of each distinct `fingerprint` within `max_distance` of another.

    `shard_size` limits the rows in each pivot distance table. It does not affect the result.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    register_pickle_by_value()
    # A shard with only max_distance unmasked bits cannot be split any further.
    with _build_shards(
        fingerprints, max_distance + 1, max(shard_size, 2**max_distance)
    ) as shards:
        edges = shards.mapInArrow(
            partial(_find_shard_edges, max_distance), "a long, b long"
        )
        # Running the edge search and connected components in one task would need two Python
        # workers per core, and an executor keeps its workers and their memory for all later jobs.
        with staged(edges) as staged_edges:
            return connected_components(staged_edges).withColumnRenamed(
                "id", "fingerprint"
            )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each fingerprint's group representative (`keeper`)."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = checkpoint(
        docs.select("doc_id", row_key().alias("key"), fingerprint)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct_df = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )

    components = find_fingerprint_components(distinct_df, max_distance)
    members = distinct_df.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("keeper").alias("keeper"))
    return doc_fingerprints, match(
        members.drop("keeper"), representatives, ["component"]
    )


@contextmanager
def _build_shards(
    fingerprints: DataFrame, n_parts: int, shard_size: int
) -> Iterator[DataFrame]:
    """Yield a DataFrame of shards, each with 2 to `shard_size` `members` equal under a bit mask."""
    shard_keys = ["mask", "bits"]
    pending_df, masks = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ), [0]
    completed_dfs = []
    with ExitStack() as stack:
        while masks:
            entries = [
                (F.lit(mask), F.lit(_extend_mask(mask, n_parts))) for mask in masks
            ]
            extended_masks = F.create_map(*[col for entry in entries for col in entry])
            extended_masks = extended_masks.cast("map<long,array<long>>")[F.col("mask")]
            members = pending_df.select(
                "fingerprint", F.explode(extended_masks).alias("mask")
            )
            members = members.withColumn(
                "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
            )
            shard_counts = (
                members.groupBy(*shard_keys).count().filter(F.col("count") > 1)
            )
            counted_df = stack.enter_context(
                staged(match(members, shard_counts, shard_keys))
            )
            completed_dfs.append(counted_df.filter(F.col("count") <= shard_size))
            pending_df = counted_df.filter(F.col("count") > shard_size).distinct()
            # There are at most n_parts ** depth masks, regardless of the number of fingerprints.
            masks = [row.mask for row in pending_df.select("mask").distinct().collect()]
        shards = (
            union_by_name(completed_dfs)
            .groupBy(*shard_keys)
            .agg(F.collect_set("fingerprint").alias("members"))
        )
        yield shards.select("members")


def _extend_mask(mask: int, n_parts: int) -> list[int]:
    """Extend `mask` with each of `n_parts` blocks of its unset bits, as signed 64-bit integers."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    extended_masks = [
        mask % 2**64 + sum(unset_bits[part::n_parts]) for part in range(n_parts)
    ]
    return np.array(extended_masks, np.uint64).view(np.int64).tolist()


def _find_shard_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each shard's near-duplicate fingerprints, at most one per member."""
    for batch in batches:
        for chunk in slice_by_weight(
            batch["members"].value_lengths().to_numpy(), _ROW_BATCH_SIZE
        ):
            shards = batch["members"][chunk]
            members = shards.flatten().to_numpy()
            shard_ids = np.repeat(np.arange(len(shards)), shards.value_lengths())
            roots = np.arange(len(members))
            for left, right in _find_close_pairs(
                members.view(np.uint64), shard_ids, max_distance
            ):
                roots = local_connected_components(
                    len(members), roots[left], roots[right]
                )[roots]
            is_non_root = members != members[roots]
            yield pa.record_batch(
                {"a": members[is_non_root], "b": members[roots][is_non_root]}
            )


def _find_close_pairs(
    fingerprints: np.ndarray, shard_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pivot_distances = [
        np.bitwise_count(fingerprints ^ pivot).astype(np.int8) for pivot in _PIVOTS
    ]
    # Sort by shard and first pivot distance, so each row's candidates directly follow it.
    sort_keys = shard_ids * 128 + pivot_distances[0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    row_idx = np.arange(len(order))
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - row_idx - 1
    )
    for chunk in slice_by_weight(n_candidates, _PAIR_BATCH_SIZE):
        left = np.repeat(order[chunk], n_candidates[chunk])
        right = order[concat_ranges(row_idx[chunk] + 1, n_candidates[chunk])]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_words = np.bincount(words.owners, minlength=len(texts))
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    first_word_idx = concat_ranges(n_words.cumsum() - n_words, n_shingles)

    # Append a space to every word so that each shingle is a slice of one contiguous buffer.
    data, offsets = get_text_buffers(pc.binary_join_element_wise(words.values, "", " "))
    starts = offsets[first_word_idx]
    ends = offsets[first_word_idx + np.repeat(shingle_sizes, n_shingles)] - 1
    buffer = data.tobytes()
    bounds = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in bounds],
        np.uint64,
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )
