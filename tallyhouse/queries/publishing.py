"""Queries that encode, batch and deliver the metric feed.

Request bodies are written to a folder and read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import SALES_ORDER
from tallyhouse.operators.aggregate import METRIC_KEY
from tallyhouse.plans import sync
from tallyhouse.plans.feed import UNITS, metric_feed, write_feed
from tallyhouse.plans.metrics import LISTED_CATEGORIES
from tallyhouse.publish import batches, changes, records
from tallyhouse.publish.delivery import Outbox, RecordTooLargeError, publish
from tallyhouse.publish.lanes import DeliveryError
from tallyhouse.publish.paced import PacedPush
from tallyhouse.publish.senders import FolderSender, Push, Sender
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)


def sync_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = LISTED_CATEGORIES,
) -> DataFrame:
    """Run the end-to-end sync from raw pages and return every account's delivered records."""
    folder = output_dir or new_folder(spark, "sync")
    dashboard = _create_folder_sender(spark, folder)
    sync.sync_dashboard(
        DataFolder(spark, data_dir).pages(), folder, dashboard, categories
    )
    return cast_decimals_to_double(
        dashboard.received(spark).select("account_id", *METRIC_KEY, "value")
    )


def publish_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed and return each delivered record with its batch ID and body size."""
    folder = output_dir or new_folder(spark, "publish")
    dashboard = _create_folder_sender(spark, folder)
    feed = write_feed(DataFolder(spark, data_dir).flat(), f"{folder}/feed")
    publish(feed, f"{folder}/outbox", dashboard)
    return cast_decimals_to_double(dashboard.received(spark).drop("account_id"))


def publish_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failed push, resume it, verify idempotency and summarize the delivered records."""
    folder = output_dir or new_folder(spark, "publish")
    dashboard = _create_folder_sender(spark, folder)
    feed = write_feed(DataFolder(spark, data_dir).flat(), f"{folder}/feed")
    outbox = Outbox(spark, f"{folder}/outbox")
    outbox.fill(feed)
    record_to_reject = _latest_sales_record(feed)
    try:
        outbox.push(
            _make_rejecting_sender(
                lambda push: bool(record_to_reject) and record_to_reject in push.body,
                dashboard,
            )
        )
    except DeliveryError as exc:
        log.warning("%s. Resuming.", exc)
    else:
        if record_to_reject:
            raise RuntimeError(
                "The first push went through although a body was refused"
            )

    resumed_outbox = Outbox(spark, f"{folder}/outbox")
    resumed_outbox.push(dashboard)
    if resumed_outbox.push(dashboard):
        raise RuntimeError("A finished push found more bodies to send")
    summary = (
        dashboard.received(spark)
        .groupBy("metric", "dimension")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("value").alias("total"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return cast_decimals_to_double(summary)


def publish_abort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lanes: int = 4,
    pause_ms: int = 500,
    refused_batch: int = 5,
) -> DataFrame:
    """Simulate a rate-limited push with one rejected batch and return each batch's state."""
    folder = output_dir or new_folder(spark, "publish")
    dashboard = _create_folder_sender(spark, folder)
    sender = _make_rejecting_sender(
        lambda push: push.batch_id == str(refused_batch), dashboard
    )
    paced_push = PacedPush(metric_feed(DataFolder(spark, data_dir).flat()), folder)
    try:
        paced_push.send(sender, lanes, pause_ms)
    except (DeliveryError, RecordTooLargeError) as exc:
        log.error("%s", exc)
    return paced_push.log()


def publish_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the metric changes since the full pull and return the delivered records."""
    data = DataFolder(spark, data_dir)
    folder = output_dir or new_folder(spark, "publish")
    dashboard = _create_folder_sender(spark, folder)
    changes.mark_published(metric_feed(data.flat()), folder)
    changes.publish_changes(metric_feed(data.current_flat()), folder, dashboard)
    return cast_decimals_to_double(
        dashboard.received(spark).select(*METRIC_KEY, "value")
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each non-null metric value as a JSON record in the dashboard's format."""
    return records.encode_records(metric_feed(DataFolder(spark, data_dir).flat()))


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoded feed's size and estimated request count, per metric and overall."""
    return records.payload_size(encode_records(spark, data_dir))


def chunk_by_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int | None = None,
) -> DataFrame:
    """Write the ordered feed as fixed-count batches and check each against the size limit."""
    folder = output_dir or new_folder(spark, "chunks")
    chunked = batches.chunk_by_count(encode_records(spark, data_dir), length)
    bodies = Table(spark, f"{folder}/bodies").replace(
        batches.build_batch_bodies(chunked, ["batch_id"], order="position")
    )
    return bodies.select(
        "batch_id",
        "n_records",
        "body_bytes",
        F.sha2("body", 256).alias("body_sha256"),
        batches.body_fits("body").alias("fits"),
    )


def chunk_length_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for a batch length that keeps all bodies within the size limit; return each attempt."""
    return batches.chunk_length_search(encode_records(spark, data_dir))


def chunk_by_size(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = 4000,
) -> DataFrame:
    """Write records as batches of at most `max_bytes` and quarantine oversized records."""
    folder = output_dir or new_folder(spark, "chunks")
    chunked = batches.chunk_by_size(
        checkpoint(encode_records(spark, data_dir)), max_bytes
    )
    packed = checkpoint(batches.with_body_bytes(chunked))
    is_oversized = batches.is_oversized(max_bytes)
    bodies = batches.build_batch_bodies(
        packed.filter(~is_oversized), ["shard", "batch_id"]
    ).drop("shard")
    run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{folder}/bodies").replace(bodies),
            lambda: Table(spark, f"{folder}/quarantine").replace(
                packed.filter(is_oversized)
            ),
        ],
    )
    return packed.select(
        *METRIC_KEY,
        "n_bytes",
        is_oversized.alias("oversized"),
        "batch_id",
        "body_bytes",
    )


def _create_folder_sender(spark: SparkSession, folder: str) -> FolderSender:
    return FolderSender(new_folder(spark, "delivered", parent=folder))


def _latest_sales_record(feed: DataFrame) -> str | None:
    totals = feed.filter(
        (F.col("metric") == UNITS[SALES_ORDER]) & F.col("dimension").isNull()
    )
    return records.encode_records(totals).agg(F.max_by("record", "date")).first()[0]


def _make_rejecting_sender(
    should_reject: Callable[[Push], bool], sender: Sender
) -> Sender:
    return lambda push: False if should_reject(push) else sender(push)
