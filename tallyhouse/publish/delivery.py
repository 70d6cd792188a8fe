"""Resumable feed delivery using the outbox pattern.

All batches are persisted before sending, and each accepted batch gets a receipt. A failed send
aborts delivery immediately. Receipts are committed after each group of batches (a `wave`), which
limits how much is resent if the job is killed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero
from tallyhouse.model import ACCOUNT, account_key
from tallyhouse.publish.batches import chunk_by_size, is_oversized, build_batch_bodies
from tallyhouse.publish.lanes import RECEIPTS_SCHEMA, DeliveryError, deliver_batches
from tallyhouse.publish.records import MAX_BODY_BYTES, encode_records
from tallyhouse.publish.senders import Sender
from tallyhouse.storage.tables import Table

# Default number of concurrent requests. Override it to match the receiver's capacity.
DEFAULT_LANES = 8
WAVE_BYTES = 16_000_000_000

_BODIES_SCHEMA = (
    "batch_id string, account_id long, body string, body_bytes long, wave int"
)


class RecordTooLargeError(ValueError):
    """Raised when a single record exceeds the request body size limit."""


def publish(
    feed: DataFrame,
    folder: str,
    sender: Sender,
    max_bytes: int = MAX_BODY_BYTES,
    max_concurrency: int = DEFAULT_LANES,
) -> int:
    """Deliver a materialized feed via an outbox in `folder`; return the number of batches sent."""
    outbox = Outbox(feed.sparkSession, folder, max_bytes)
    outbox.fill(feed)
    return outbox.push(sender, max_concurrency)


class Outbox:
    """Persistent store for the latest feed's request bodies and their delivery receipts."""

    def __init__(
        self, spark: SparkSession, folder: str, max_bytes: int = MAX_BODY_BYTES
    ):
        self._spark = spark
        self._folder = folder
        self._max_bytes = max_bytes
        self._bodies = Table(spark, f"{folder}/bodies", _BODIES_SCHEMA)

    def fill(
        self, feed: DataFrame, edition: int | None = None, wave_bytes: int = WAVE_BYTES
    ) -> None:
        """Overwrite the outbox from `feed`, which is read twice and so should be materialized.

        Batch ids are prefixed with `edition` and sort by it. It defaults to the prior fill count.
        """
        records = encode_records(feed)
        total_bytes = self._checked_size(records)
        chunked = chunk_by_size(records, self._max_bytes, total_bytes=total_bytes)
        shard_key = [*account_key(feed), "shard"]
        edition = self._bodies.log.next_number() if edition is None else edition
        n_waves = total_bytes // wave_bytes + 1
        bodies = build_batch_bodies(chunked, [*shard_key, "batch_id"]).select(
            F.concat(F.lit(f"{edition:010d}_"), "batch_id").alias("batch_id"),
            (F.col(ACCOUNT) if account_key(feed) else F.lit(None).cast("long")).alias(
                ACCOUNT
            ),
            "body",
            "body_bytes",
            # Assign one wave per task so each task writes a single file instead of one per wave.
            (F.spark_partition_id() % n_waves).alias("wave"),
        )
        self._bodies.replace(bodies, partition_by=["wave"])

    def pending(self) -> DataFrame:
        """Return the batches without a successful delivery receipt."""
        bodies = self._bodies.read()
        receipts = self._receipts()
        if not receipts.exists():
            return bodies
        return bodies.join(
            receipts.read().filter(F.col("error").isNull()), "batch_id", "anti"
        )

    def push(
        self, sender: Sender, max_concurrency: int = DEFAULT_LANES, pause_ms: int = 0
    ) -> int:
        """Send pending batches from at most `max_concurrency` tasks; see `deliver_batches`."""
        pending = self.pending()
        receipts = self._receipts()
        max_bytes_by_wave = dict(
            pending.groupBy("wave").agg(F.max("body_bytes")).collect()
        )
        if max(max_bytes_by_wave.values(), default=0) > self._max_bytes:
            raise DeliveryError(
                f"A stored body exceeds {self._max_bytes} bytes; nothing was sent"
            )

        waves = (
            pending.filter(F.col("wave") == wave) for wave in sorted(max_bytes_by_wave)
        )
        return sum(
            deliver_batches(df.coalesce(max_concurrency), sender, receipts, pause_ms)
            for df in waves
        )

    def _receipts(self) -> Table:
        commit_id = posixpath.basename(self._bodies.log.live()[-1])
        return Table(
            self._spark, f"{self._folder}/receipts/{commit_id}", RECEIPTS_SCHEMA
        )

    def _checked_size(self, records: DataFrame) -> int:
        any_oversized = F.bool_or(is_oversized(self._max_bytes))
        total_bytes, has_oversized = records.agg(
            sum_or_zero("n_bytes"), any_oversized
        ).first()
        if has_oversized:
            example = (
                records.filter(is_oversized(self._max_bytes))
                .drop("member", "record")
                .first()
            )
            details = ", ".join(
                f"{name}={value}" for name, value in example.asDict().items()
            )
            raise RecordTooLargeError(
                f"No body of {self._max_bytes} bytes can hold: {details}"
            )
        return total_bytes
