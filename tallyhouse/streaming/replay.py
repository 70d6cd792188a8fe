"""Replay stored tables through a streaming job for backfills and recovery testing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage.files import SessionFiles, write_parquet
from tallyhouse.streaming.job import StreamJob

_BYTES_PER_PARTITION = 256 * 2**20


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files arriving in `folder` or its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


class Replay:
    """Replays all rows of the registered tables in batches, in no particular order."""

    def __init__(self, spark: SparkSession, folder: str, n_batches: int = 3):
        self._spark = spark
        self._folder = folder
        self._instalments = n_batches
        self._files = SessionFiles(spark, folder)
        self._tables: dict[str, DataFrame] = {}

    def stream(self, name: str, df: DataFrame, split_by: Sequence[str]) -> DataFrame:
        """Hash-partition `df` into batches on `split_by` and return the stream that `run` feeds."""
        batch_index = F.pmod(F.xxhash64(*split_by), F.lit(self._instalments))
        batched_df = df.withColumn("instalment", batch_index)
        write_parquet(batched_df, f"{self._folder}/waiting/{name}", ["instalment"])
        self._tables[name] = df
        self._files.make_folder(f"{self._folder}/inbox/{name}")
        return read_inbox(self._spark, f"{self._folder}/inbox/{name}", df.schema)

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job on all batches, restarting it before the last, and return its result."""
        *initial_indices, last_index = range(self._instalments)
        size = self._files.size(f"{self._folder}/waiting")
        partitions = max(
            self._spark.sparkContext.defaultParallelism, size // _BYTES_PER_PARTITION
        )
        for batch_indices in (initial_indices, [last_index]):
            query = job.start(partitions)
            try:
                for batch_index in batch_indices:
                    self._deliver(f"instalment={batch_index}")
                    query.processAllAvailable()
            finally:
                query.stop()
        return job.result()

    def _deliver(self, partition_dir: str) -> None:
        for name, df in self._tables.items():
            staging_path = f"{self._folder}/waiting/{name}"
            inbox_path = f"{self._folder}/inbox/{name}/{partition_dir}"
            if partition_dir in self._files.names(staging_path):
                self._files.move(f"{staging_path}/{partition_dir}", inbox_path)
            else:
                write_parquet(df.limit(0), inbox_path)
