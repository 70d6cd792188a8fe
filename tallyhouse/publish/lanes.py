"""Send request bodies with bounded concurrency, stopping all tasks on the first failure."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tallyhouse.model import INTEGER, TEXT, nullable_struct
from tallyhouse.publish.senders import Push, Sender
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.files import SessionFiles, TaskFiles
from tallyhouse.storage.tables import Table

RECEIPTS_SCHEMA = nullable_struct(
    batch_id=TEXT, lane=IntegerType(), offered_ms=INTEGER, error=TEXT
)

_STOP_FILE = "stop"


class DeliveryError(RuntimeError):
    """Raised when a batch cannot be delivered. Previously accepted batches are not rolled back."""


def deliver_batches(
    bodies: DataFrame, sender: Sender, receipts: Table, pause_ms: int = 0
) -> int:
    """Send the request bodies and return the number sent, or raise `DeliveryError`.

    Each partition sends its bodies sequentially, waiting `pause_ms` after each. Every attempt
    appends a row to `receipts`, with `error` set on failure. A failed send is not retried. It
    writes a stop file that all tasks check before each send, so other tasks complete at most
    their in-flight request.
    """
    register_pickle_by_value()
    files = SessionFiles(bodies.sparkSession, receipts.path)
    with files.temporary_folder(files.qualified(receipts.path)) as signal_dir:
        worker = _Lane(sender, pause_ms, signal_dir)
        attempts = receipts.append(
            bodies.select(*Push._fields).mapInArrow(worker.run, RECEIPTS_SCHEMA)
        )
        if error := TaskFiles(signal_dir).read(_STOP_FILE):
            raise DeliveryError(f"Push aborted; body {error.decode()}")
    return attempts.count()


@dataclass(frozen=True)
class _Lane:
    send: Sender
    pause_ms: int
    signals: str

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send bodies and yield receipts. Send errors never raise: a failed task loses receipts."""
        signal_files = TaskFiles(self.signals)
        schema = to_arrow_schema(RECEIPTS_SCHEMA)
        partition_id = TaskContext.get().partitionId()
        stopped = False
        for batch in batches:
            for row_index in range(batch.num_rows):
                if stopped := stopped or signal_files.modified(_STOP_FILE):
                    break
                push = Push(*(column[row_index].as_py() for column in batch.columns))
                sent_at_ms = time.time_ns() // 1_000_000
                error = self._offer(push)
                if error:
                    signal_files.write(
                        _STOP_FILE,
                        f"{push.batch_id} was not accepted: {error}".encode(),
                    )
                yield pa.record_batch(
                    [[push.batch_id], [partition_id], [sent_at_ms], [error]], schema
                )
                time.sleep(self.pause_ms / 1000)

    def _offer(self, push: Push) -> str | None:
        try:
            return "the sender returned False" if self.send(push) is False else None
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"
