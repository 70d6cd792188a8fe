"""Pack tokenized documents into training sequences with little padding.

Each document is chunked into full windows and one remainder, so it is split no more than necessary.
Only the histogram of chunk lengths is collected to the driver. The plan built from it (see
`packing_plan`) has a slot for the n-th chunk of each length, so a chunk's rank determines its
sequence. Full windows are ranked in place, and only the remainders are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    strings_from_offsets,
    concat_ranges,
    release_memory,
    slice_texts,
)
from tallyhouse.llm.packing_plan import Pack, plan_packs
from tallyhouse.llm.tokenizing import DocumentEncoder
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import checkpoint, new_folder

SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, block int, rank long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per document chunk, positioned in a sequence of at most `window` tokens.

    The columns are `doc_id`, `doc_tokens`, the chunk's `start` in its document, `length`, `ids` as
    little-endian unsigned 32-bit integers, a zero-based `sequence_id`, and the `offset` within it.
    A null or empty text encodes to just the end token. Every row is packed, even if its ID is null
    or duplicated. Other columns are ignored, and equal-length chunks fill slots in input order.
    A long text spans as many sequences as it needs, and empty input produces no chunks.

    The chunks are written to a new folder under `spark.checkpoint.dir`, which the result reads.
    """
    register_pickle_by_value()
    spark = docs.sparkSession
    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    folder = new_folder(spark, "pieces")
    tokenized_df = texts_df.mapInArrow(
        partial(_chunk_partition, encoder, window), _PIECES_SCHEMA
    )
    tokenized_df.write.option("parquet.block.size", 2**24).parquet(
        folder, compression="zstd"
    )
    chunks_df = spark.read.schema(_PIECES_SCHEMA).parquet(folder)

    counts_df = checkpoint(chunks_df.groupBy("length", "block").count())
    histogram = np.zeros(window + 1, np.int64)
    for length, count in counts_df.groupBy("length").sum("count").collect():
        histogram[length] = count

    slots_df = F.broadcast(_slots(spark, plan_packs(histogram)))
    global_rank = F.col("rank") + F.zeroifnull("shift")
    in_slot = (global_rank >= F.col("first_rank")) & (global_rank < F.col("end_rank"))
    assigned_df = (
        _with_rank_offsets(chunks_df, counts_df, window)
        .join(slots_df, "length")
        .filter(in_slot)
    )
    return assigned_df.withColumn("nth", global_rank - F.col("first_rank")).select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        F.expr("first_sequence + nth div copies").alias("sequence_id"),
        F.expr("first_offset + nth % copies * length").alias("offset"),
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `window` and chunk `lengths` in order.

    The lengths tell a trainer where to reset positions and attention.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_ids = F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.withColumns(
        {"ids": padded_ids, "lengths": F.col("pieces.length")}
    ).drop("pieces")


def _chunk_partition(
    encoder: DocumentEncoder, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chunk one partition, then free executor memory for the downstream slot assignment."""
    yield from _chunk_documents(encoder, window, batches)
    encoder.unload()
    release_memory()


def _chunk_documents(
    encoder: DocumentEncoder, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of one partition (`block`), with a local `rank` per chunk length."""
    length_counts: Counter[int] = Counter()

    def next_rank(length: int) -> int:
        length_counts[length] += 1
        return length_counts[length] - 1

    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        token_ids, offsets = encoder.encode(rows["text"])
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(rows)), n_chunks)
        start = window * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        length = np.minimum(doc_tokens[doc_indices] - start, window)
        chunk_bytes = strings_from_offsets(
            token_ids.astype("<u4").view(np.uint8), 4 * (offsets[doc_indices] + start)
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "doc_tokens": doc_tokens[doc_indices],
                "start": start,
                "length": length,
                "ids": chunk_bytes.cast(pa.binary()),
                "block": np.full(
                    len(doc_indices), TaskContext.get().partitionId(), np.int32
                ),
                "rank": list(map(next_rank, length.tolist())),
            }
        )


def _with_rank_offsets(
    chunks_df: DataFrame, counts_df: DataFrame, window: int
) -> DataFrame:
    """Add `shift`: the number of same-length chunks in earlier partitions, or null if none."""
    join_keys = ["length", "block"]
    is_full = F.col("length") == window
    # Ranks were computed within input partitions, so the most common length causes no skew.
    length_window = Window.partitionBy("length").orderBy("block")
    preceding_frame = length_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = counts_df.select(
        *join_keys, F.sum("count").over(preceding_frame).alias("shift")
    )

    # Full windows need one offset per partition; remainders need one per partition and length.
    full_df = chunks_df.filter(is_full).join(
        broadcast_if_small(offsets_df.filter(is_full)), join_keys
    )
    remainders_df = chunks_df.filter(~is_full).join(
        offsets_df.hint("shuffle_hash"), join_keys
    )
    return full_df.unionByName(remainders_df)


def _slots(spark: SparkSession, packs: Sequence[Pack]) -> DataFrame:
    """Return the rank range for each length in each pack, only a few rows per possible length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in packs:
        offset = 0
        for length, copies in Counter(lengths).items():
            end_rank = assigned_counts[length] + copies * repeats
            rows.append(
                (length, assigned_counts[length], end_rank, copies, sequence_id, offset)
            )
            assigned_counts[length] = end_rank
            offset += copies * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
