"""Frequency counts of words or other text units in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from tallyhouse.llm.arrays import TextUnits, slice_texts
from tallyhouse.session import register_pickle_by_value

Splitter = Callable[[pa.Array], TextUnits]

# A task merges and flushes its partial counts once it has buffered this many rows.
_MERGE_ROWS = 2**20


def count_units(
    docs: DataFrame, split: Splitter, unit_type: DataType, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` of each `unit` produced by `split`, grouped by the `by` columns.

    Counts are pre-aggregated before the shuffle, so frequent units do not cause partition skew.
    """
    register_pickle_by_value()
    texts = docs.select("text", *by)
    schema = (
        StructType(texts.schema.fields[1:])
        .add("unit", unit_type)
        .add("count", LongType())
    )
    partial_counts = texts.mapInArrow(partial(_count_partition, split, by), schema)
    return partial_counts.groupBy(*by, "unit").agg(F.sum("count").alias("count"))


def _count_partition(
    split: Splitter, by: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = [*by, "unit"]
    buffer = []
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            units = split(batch["text"][row_slice])
            columns = [batch[name][row_slice].take(units.owners) for name in by]
            buffer.append(
                _aggregate_counts(
                    pa.table([*columns, units.values], keys), keys, ([], "count_all")
                )
            )
            if sum(map(len, buffer)) >= _MERGE_ROWS:
                yield from _merge_counts(buffer, keys)
                buffer = []
    if buffer:
        yield from _merge_counts(buffer, keys)
    # The worker is reused, and Arrow would otherwise retain memory that later tasks need.
    pa.default_memory_pool().release_unused()


def _merge_counts(
    counts: Sequence[pa.Table], keys: Sequence[str]
) -> list[pa.RecordBatch]:
    return _aggregate_counts(
        pa.concat_tables(counts), keys, ("count", "sum")
    ).to_batches()


def _aggregate_counts(
    table: pa.Table, keys: Sequence[str], aggregation: tuple
) -> pa.Table:
    totals = table.group_by(keys, use_threads=False).aggregate([aggregation])
    return totals.rename_columns([*keys, "count"])
