"""Exactly-once streaming aggregation that tolerates duplicate rows and replayed batches."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.functions.amounts import exact_sum
from tallyhouse.operators.joins import match
from tallyhouse.storage.tables import KeyedTable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first arrives.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a row that
    is redelivered millions of times does not cause task skew. Batches are identified by their
    timestamp, which stays the same when Spark replays them.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
    return flagged_df.filter("_new").drop("_new")


class StoredTotals:
    """A table of running totals that applies each batch's subtotals exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        maxima: Collection[str] = (),
    ):
        """Columns in `maxima` are aggregated with max; all other non-key columns are summed."""
        self._table = KeyedTable(spark, path, key)
        self._maxima = maxima

    def add(self, subtotals_df: DataFrame, batch_id: int) -> None:
        """Upsert the affected keys' totals, recording `batch_id` to make retries idempotent."""
        key = self._table.key
        if self._table.exists():
            measures = [field for field in subtotals_df.schema if field.name not in key]
            stored_df = self._table.read().select(*key, F.struct("*").alias("stored"))
            subtotals_df = (
                match(subtotals_df, stored_df, key, "left")
                .filter(~F.col("stored.batch_id").eqNullSafe(batch_id))
                .select(*key, *map(self._combined, measures))
            )
        self._table.upsert(
            subtotals_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_id")

    def _combined(self, measure: StructField) -> Column:
        old = F.col("stored")[measure.name]
        new = F.col(measure.name)
        if measure.name in self._maxima:
            return F.greatest(old, new).alias(measure.name)
        total = F.coalesce(exact_sum(old, new, measure.dataType), old, new)
        return total.cast(measure.dataType).alias(measure.name)
