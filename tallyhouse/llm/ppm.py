"""A pretrained byte-level PPM (prediction by partial matching) model (Cleary and Witten, 1984).

A symbol is encoded in the longest context that has seen it, after an escape from each longer one.
A context's escape count is its number of distinct symbols (Moffat's method C), and symbols that a
longer context has ruled out are excluded from the shorter ones.

The context trie is stored as two DataFrames, so it scales with the corpus. Each trie path is packed
into one integer: a leading 1 bit, then nine bits per symbol from oldest to newest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyhouse.llm.arrays import TextUnits, concat_ranges, get_text_buffers
from tallyhouse.llm.counting import count_units
from tallyhouse.llm.scoring import CountModel
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint

MAX_ORDER = 5

# The alphabet is the 256 byte values plus a symbol that pads the initial context and ends a text.
_BOUNDARY_SYMBOL = 256
_N_SYMBOLS = 257
_SYMBOL_BITS = 9


def fit_ppm(docs: DataFrame, order: int = 4) -> CountModel:
    """Fit a PPM model on `text` with contexts of up to `order` bytes, treating null as empty.

    The model's units are a text's UTF-8 bytes plus an end-of-text symbol, so a score is the log10
    probability of the whole text. Divide it by -log10(2) to get the code length in bits. With no
    training rows, all 257 symbols are equally likely.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    splitter = partial(_extract_context_paths, order)
    unit_counts = count_units(docs, splitter, LongType())
    edges = _explode_depths(unit_counts, order).groupBy("depth", "context", "path")
    edges = checkpoint(edges.agg(F.sum("count").alias("count")))
    nodes = checkpoint(_aggregate_contexts(edges))

    prob = F.col("count") / (F.col("total") + F.col("n_symbols"))
    seen = edges.filter(F.col("depth") == order).join(nodes, "context")
    seen = seen.select(
        F.col("path").alias("unit"), "count", F.log10(prob).alias("log_prob")
    )
    return CountModel(
        splitter, checkpoint(seen), partial(_score_with_escapes, edges, nodes, order)
    )


def _extract_context_paths(order: int, texts: pa.Array) -> TextUnits:
    """Return the packed trie path (context plus symbol) for each symbol in the texts."""
    data, offsets = get_text_buffers(texts)
    # The boundary symbols after one text also serve as the initial context of the next.
    padding = max(order, 1)
    symbols = np.insert(
        data.astype(np.uint16), np.repeat(offsets, padding), _BOUNDARY_SYMBOL
    )
    paths = np.ones(len(symbols) - order, np.int64)
    for i in range(order + 1):
        paths <<= _SYMBOL_BITS
        paths |= symbols[i : i + len(paths)]
    text_idx = np.arange(len(texts))
    n_symbols = np.diff(offsets) + 1
    starts = offsets[:-1] + padding * (text_idx + 1) - order
    return TextUnits(
        pa.array(paths[concat_ranges(starts, n_symbols)]),
        np.repeat(text_idx, n_symbols),
    )


def _truncate_context(path: Column, depth: Column) -> Column:
    """Truncate a path to its last symbol and the preceding `depth` context symbols."""
    leading_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), _SYMBOL_BITS * (depth + 1)
    )
    return path.bitwiseAND(leading_bit - 1) + leading_bit


def _explode_depths(units: DataFrame, order: int) -> DataFrame:
    return (
        units.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("path", _truncate_context(F.col("unit"), F.col("depth")))
        .withColumn("context", F.shiftright("path", _SYMBOL_BITS))
    )


def _aggregate_contexts(edges: DataFrame) -> DataFrame:
    """Compute the `total`, `n_symbols` and `excluded` counts for each context.

    `excluded` is the total count of the context's symbols in the next shorter context, which is
    subtracted after an escape. Every symbol of a context also occurs in all shorter ones, so
    earlier escapes exclude nothing further.
    """
    depth = F.col("depth")
    backoff_counts = edges.select(
        F.col("path").alias("shorter"), F.col("count").alias("excluded")
    )
    keyed_edges = edges.withColumn(
        "shorter", _truncate_context(F.col("path"), depth - 1)
    )
    return (
        keyed_edges.join(backoff_counts, "shorter", "left")
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            F.count("*").alias("n_symbols"),
            F.sum("excluded").alias("excluded"),
        )
    )


def _score_with_escapes(
    edges: DataFrame, nodes: DataFrame, order: int, units: DataFrame
) -> DataFrame:
    steps = match(_explode_depths(units, order), nodes, ["context"], "left")
    steps = match(steps, edges.select("path", "count"), ["path"], "left")

    def get_higher_order(column: str) -> Column:
        return F.zeroifnull(
            F.lead(column).over(Window.partitionBy("unit").orderBy("depth"))
        )

    n_symbols = F.zeroifnull("n_symbols")
    count = F.col("count")
    escape_count = n_symbols - get_higher_order("n_symbols")
    total = F.col("total") - get_higher_order("excluded") + escape_count
    # Skip a context if a longer one already encoded the symbol, or if all its symbols are excluded.
    prob = F.when(
        (get_higher_order("count") == 0) & (escape_count > 0),
        F.coalesce(count, escape_count) / total,
    )
    is_unseen = (F.col("depth") == 0) & count.isNull()
    n_candidates = F.when(is_unseen, _N_SYMBOLS - n_symbols).otherwise(1)
    log_probs = steps.select(
        "unit", F.log10(F.coalesce(prob, F.lit(1.0)) / n_candidates).alias("log_prob")
    )
    return log_probs.groupBy("unit").agg(F.sum("log_prob").alias("log_prob"))
