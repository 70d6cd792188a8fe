"""Ordered, rate-limited feed delivery for receivers with limited throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import ACCOUNT, account_key
from tallyhouse.publish.batches import (
    SEARCH_STEP_BYTES,
    chunk_to_fit,
    build_batch_bodies,
)
from tallyhouse.publish.delivery import RecordTooLargeError
from tallyhouse.publish.lanes import RECEIPTS_SCHEMA, deliver_batches
from tallyhouse.publish.records import MAX_BODY_BYTES, encode_records
from tallyhouse.publish.senders import Sender
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import new_folder


class PacedPush:
    """A single company's feed, persisted as fixed-count batches numbered in feed order."""

    def __init__(
        self,
        feed: DataFrame,
        folder: str,
        max_bytes: int = MAX_BODY_BYTES,
        step_bytes: int = SEARCH_STEP_BYTES,
    ):
        if account_key(feed):
            raise ValueError(
                "PacedPush covers one company; pass a feed without account_id"
            )
        spark = feed.sparkSession
        chunked = chunk_to_fit(encode_records(feed), max_bytes, step_bytes)
        bodies = build_batch_bodies(chunked, ["batch_id"], order="position")
        self._bodies = Table(spark, f"{folder}/bodies").replace(bodies)
        self._offers = Table(
            spark, new_folder(spark, "offers", parent=folder), RECEIPTS_SCHEMA
        )
        self._max_bytes = max_bytes

    def send(self, sender: Sender, lanes: int = 1, pause_ms: int = 500) -> int:
        """Distribute batches round-robin across `lanes` partitions and send via `deliver_batches`.

        Raises `RecordTooLargeError` before sending anything if any body exceeds the size limit.
        """
        oversized_bodies = self._bodies.filter(F.col("body_bytes") > self._max_bytes)
        if example := oversized_bodies.select("batch_id", "body_bytes").first():
            raise RecordTooLargeError(
                f"Body {example.batch_id} has {example.body_bytes} bytes, over the cap of "
                f"{self._max_bytes}; nothing was sent"
            )
        partitioned = self._bodies.repartitionById(
            lanes, (F.col("batch_id") % lanes).cast("int")
        )
        pushes = partitioned.sortWithinPartitions("batch_id").withColumns(
            {
                "batch_id": F.col("batch_id").cast("string"),
                ACCOUNT: F.lit(None).cast("long"),
            }
        )
        return deliver_batches(pushes, sender, self._offers, pause_ms)

    def log(self) -> DataFrame:
        """Return each batch's delivery `state`: unsent, accepted or refused.

        `lane` and `offered_ms` are null for unsent batches.
        """
        spark = self._bodies.sparkSession
        raw_receipts = (
            self._offers.read()
            if self._offers.exists()
            else spark.createDataFrame([], RECEIPTS_SCHEMA)
        )
        receipts = raw_receipts.withColumn("batch_id", F.col("batch_id").cast("long"))
        state = (
            F.when(F.col("lane").isNull(), "unsent")
            .when(F.col("error").isNull(), "accepted")
            .otherwise("refused")
        )
        return self._bodies.join(receipts, "batch_id", "left").select(
            "batch_id",
            "n_records",
            "body_bytes",
            state.alias("state"),
            "lane",
            "offered_ms",
        )
