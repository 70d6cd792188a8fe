"""Shared definition and startup logic for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Some jobs keep state for every document, so use a disk-backed state store and checkpoint only
# each batch's changes. Values set explicitly on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for the stored result.

    Spark replays the last batch after a failure, so `on_batch` must be idempotent.
    No job sets a watermark: backdated and late-arriving documents must always be counted.
    """

    rows: DataFrame
    folder: str
    on_batch: Callable[[DataFrame, int], Any]
    result: Callable[[], DataFrame]

    def start(self, partitions: int | None = None, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing any `trigger` options to `DataStreamWriter.trigger`.

        The number of shuffle `partitions` defaults to the session's and is fixed at first start.
        Every batch commits one state file per partition.
        """
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.on_batch)
        )
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        with _override_settings(
            spark,
            settings
            | ({_SHUFFLE_PARTITIONS_KEY: str(partitions)} if partitions else {}),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings while a streaming query starts and clones the session."""
    with _START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
