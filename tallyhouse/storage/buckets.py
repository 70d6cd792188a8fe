"""Partition stored rows by ID range, so a batch reads only the partitions containing its IDs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.storage.files import SessionFiles, write_parquet

MAX_BUCKETS = 4096
_BUCKET_COLUMN = "id_bucket"


@dataclass(frozen=True)
class IdBuckets:
    """Maps each range of `width` consecutive `column` values to one of `MAX_BUCKETS` partitions.

    Changes cluster on recent IDs, so a batch touches only a few range buckets, whereas it would
    touch every hash bucket. Range bucketing also keeps the file count low for small tables.
    """

    column: str
    width: int = 2**16

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the rows of `df` map to."""
        return [row[0] for row in df.select(self._bucket()).distinct().collect()]

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to a new folder. Spark splits skewed buckets across multiple tasks."""
        bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket())
        write_parquet(
            bucketed.hint("rebalance", _BUCKET_COLUMN), folder, [_BUCKET_COLUMN]
        )
        names = SessionFiles(df.sparkSession, folder).names(folder)
        if not any(name.startswith(_BUCKET_COLUMN) for name in names):
            # An empty partitioned write produces no data files, leaving readers without a schema.
            write_parquet(df.limit(0), f"{folder}/{_BUCKET_COLUMN}=0")

    def read(
        self,
        reader: DataFrameReader,
        folders: Sequence[str],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read and union `folders`, pruning to `buckets` if given."""
        df = union_by_name(reader.parquet(folder) for folder in folders)
        return (
            df if buckets is None else df.filter(F.col(_BUCKET_COLUMN).isin(buckets))
        ).drop(_BUCKET_COLUMN)

    def _bucket(self) -> Column:
        return F.expr(f"int(pmod({self.column} div {self.width}, {MAX_BUCKETS}))")
