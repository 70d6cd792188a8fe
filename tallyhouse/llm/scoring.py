"""Document scoring with count-based language models of any size.

A model splits a text into units and assigns each a log probability. The most frequent units are
resolved map-side from a bounded lookup table broadcast with the UDF. The remaining units are joined
against the full model, so nothing is pruned and frequent units cannot skew a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import group_by_parent, map_text_batches, to_struct_array
from tallyhouse.llm.counting import Splitter
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint

# Longer units go through the join, so the lookup table's row limit also bounds its size in bytes.
_MAX_BROADCAST_UNIT_BYTES = 64
# A model may emit one unit per byte, and each unit uses about 50 bytes of memory during lookup.
_SLICE_BYTES = 2**19
_SCORE_FIELDS = "n_units:long,n_seen:long,log_prob:double"


@dataclass(frozen=True)
class CountModel:
    """A language model in which a text's log10 probability is the sum over its units.

    `seen` holds the `count` and `log_prob` of each `unit` in the training data. `price_unseen` adds
    `log_prob` to a DataFrame of distinct unseen units.
    """

    split: Splitter
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]


def score_documents(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    max_broadcast_units: int = 500_000,
) -> DataFrame:
    """Return one row per input row, with `doc_id` and a struct column named after each model.

    The struct has `n_units`, `n_seen` (units seen in training) and `log_prob` for the whole text,
    treating null as empty. Ids may be null or duplicated, and other columns are ignored.
    At most `max_broadcast_units` units per model are broadcast; this does not affect the result.
    Empty input returns an empty DataFrame.
    """
    lookup_scores = docs.select(
        "doc_id", _score_frequent_units(models, max_broadcast_units).alias("models")
    )
    row_id = F.monotonically_increasing_id().alias("_row")
    partial_scores = checkpoint(lookup_scores.select("doc_id", "models.*", row_id))

    scores = partial_scores.withColumns(
        {name: F.col(name).dropFields("rest") for name in models}
    )
    for name, model in models.items():
        remaining_units = partial_scores.select(
            "_row", F.explode(F.col(name)["rest"]).alias("unit")
        )
        sums = F.struct(
            F.sum("n_seen").alias("n_seen"), F.sum("log_prob").alias("log_prob")
        )
        remaining_scores = (
            _join_log_probs(model, remaining_units)
            .groupBy("_row")
            .agg(sums.alias("_rest"))
        )
        total = F.col(name)
        for field in ("n_seen", "log_prob"):
            total = total.withField(
                field, F.col(name)[field] + F.zeroifnull(F.col("_rest")[field])
            )
        scores = (
            scores.join(remaining_scores, "_row", "left")
            .withColumn(name, total)
            .drop("_rest")
        )
    return scores.drop("_row")


def _join_log_probs(model: CountModel, units: DataFrame) -> DataFrame:
    unseen = units.select("unit").distinct().join(model.seen, "unit", "anti")
    log_probs = model.seen.select(
        "unit", "log_prob", F.lit(1).alias("n_seen")
    ).unionByName(
        model.price_unseen(unseen).select("unit", "log_prob", F.lit(0).alias("n_seen"))
    )
    return match(units, log_probs, ["unit"])


def _score_frequent_units(
    models: Mapping[str, CountModel], max_broadcast_units: int
) -> Column:
    """Score all models' frequent units in one UDF, as each extra UDF needs a Python worker."""
    lookups, fields = {}, []
    for name, model in models.items():
        lookups[name] = _FrequentUnitLookup(
            model.split, _collect_frequent_units(model.seen, max_broadcast_units)
        )
        unit_type = model.seen.schema["unit"].dataType.simpleString()
        fields.append(f"`{name}`:struct<{_SCORE_FIELDS},rest:array<{unit_type}>>")

    def score_batch(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            **{name: lookup.look_up(texts) for name, lookup in lookups.items()}
        )

    return map_text_batches(
        F.col("text"), score_batch, f"struct<{','.join(fields)}>", _SLICE_BYTES
    )


def _collect_frequent_units(seen: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` most frequent units, using a count histogram to avoid a sort."""
    short_units = seen.where(
        F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_BYTES
    )
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(short_units.groupBy(count_bin).count().collect(), reverse=True)
    n_bins = int((np.cumsum([size for _, size in histogram]) <= max_rows).sum())
    is_frequent = count_bin >= histogram[n_bins - 1][0] if n_bins else F.lit(False)
    return short_units.where(is_frequent).select("unit", "log_prob").toArrow()


@dataclass
class _FrequentUnitLookup:
    split: Splitter
    table: pa.Table

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table["unit"].to_numpy())

    @cached_property
    def _log_probs(self) -> np.ndarray:
        """Log probabilities with a trailing 0 sentinel for missing units, whose index is -1."""
        return np.append(self.table["log_prob"].to_numpy(), 0.0)

    def look_up(self, texts: pa.Array) -> pa.Array:
        units, text_idx = self.split(texts)
        encoded = units.dictionary_encode()
        lookup_idx = self._index.get_indexer(np.asarray(encoded.dictionary))
        codes = encoded.indices.to_numpy()
        missing_idx = np.flatnonzero((lookup_idx < 0)[codes])
        n_units = np.bincount(text_idx, minlength=len(texts))
        return to_struct_array(
            n_units=n_units,
            n_seen=n_units - np.bincount(text_idx[missing_idx], minlength=len(texts)),
            log_prob=np.bincount(
                text_idx, self._log_probs[lookup_idx][codes], len(texts)
            ),
            rest=group_by_parent(
                units.take(missing_idx), text_idx[missing_idx], len(texts)
            ),
        )
