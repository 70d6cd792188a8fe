"""Per-document token counts for flat, unindexed token files.

A file is a sequence of fixed-width token ids in which a separator id ends each document. Tasks scan
file blocks for the separator. A prefix scan over one summary row per block then gives each block
the number of preceding documents and the start offset of its first one. Tokens are never shuffled.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import get_shuffle_partitions
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.files import TaskFiles
from tallyhouse.storage.workspace import checkpoint


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 2**23,
) -> DataFrame:
    """Count the tokens of each document at `path`, which may be a file, directory or glob.

    Returns one row per document with `file`, `ordinal` (index within the file), `start` (token
    offset), `n_tokens` (excluding the separator) and `terminated` (false for tokens after a file's
    last separator). Consecutive separators produce an empty document. A document may span blocks
    but not files. Empty files and directories produce no rows. A file that is truncated partway
    through a token id raises an error.
    """
    register_pickle_by_value()
    files = spark.read.format("binaryFile").load(path)
    width = np.dtype(dtype).itemsize
    truncation_error = F.raise_error(
        F.concat("path", F.lit(f" ends within a {width}-byte id"))
    )
    size = F.when(
        F.col("length") % width == 0, F.expr(f"length div {width}")
    ).otherwise(truncation_error)
    file_sizes = files.select(
        F.col("_metadata.file_path").alias("file"), size.alias("size")
    )
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens)
    )
    blocks = file_sizes.filter(F.col("size") > 0).withColumn(
        "first", F.explode(block_starts)
    )

    find_ends = partial(_find_document_ends, separator, dtype, block_tokens)
    schema = "file string, size long, first long, ends array<long>"
    doc_ends = checkpoint(
        blocks.repartition(get_shuffle_partitions(blocks)).mapInArrow(find_ends, schema)
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = doc_ends.select(
        "file",
        "first",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    bounds = F.transform(
        "ends",
        lambda end, i: F.struct(
            (F.col("n_before") + i).alias("ordinal"),
            (F.coalesce(F.get("ends", i - 1), "end_before") + 1).alias("start"),
            end.alias("end"),
        ),
    )
    documents = doc_ends.join(block_offsets, ["file", "first"]).select(
        "file", "size", F.inline(bounds)
    )
    return documents.select(
        "file",
        "ordinal",
        "start",
        (F.col("end") - F.col("start")).alias("n_tokens"),
        (F.col("end") < F.col("size")).alias("terminated"),
    )


def _find_document_ends(
    separator: int, dtype: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each block's document end offsets: separators, plus EOF for an unterminated file."""
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            directory, filename = posixpath.split(unquote(block["file"]))
            start = block["first"] * width
            length = block_tokens * width
            ids = np.frombuffer(
                TaskFiles(directory).read_range(filename, start, length), dtype
            )
            ends = block["first"] + np.flatnonzero(ids == separator)
            if block["first"] + len(ids) == block["size"] and ids[-1] != separator:
                ends = np.append(ends, block["size"])
            yield batch.slice(index, 1).append_column("ends", pa.array([ends]))
