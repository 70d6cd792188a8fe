"""Incremental publishing of records that differ from the dashboard's current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.model import account_key
from tallyhouse.operators.aggregate import METRIC_KEY
from tallyhouse.publish.delivery import DEFAULT_LANES, publish
from tallyhouse.publish.records import MAX_BODY_BYTES
from tallyhouse.publish.senders import Sender
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import staged


def publish_changes(
    feed: DataFrame,
    folder: str,
    sender: Sender,
    max_bytes: int = MAX_BODY_BYTES,
    max_concurrency: int = DEFAULT_LANES,
) -> int:
    """Send records added or changed since the last call and return the number of batches sent.

    The dashboard does not support deletes, so records removed from the feed are sent as 0. After a
    failed call it may show values from either feed, so the next call compares against both.

    Only single-company feeds are supported. In a multi-account feed, an account missing only
    because its extract was rejected would have all its values set to 0.
    """
    if account_key(feed):
        raise ValueError(
            "publish_changes covers one company; pass a feed without account_id"
        )
    snapshots = Table(feed.sparkSession, f"{folder}/shown")
    if not snapshots.exists():
        mark_published(feed.limit(0), folder)
    version = snapshots.log.next_number()
    current = snapshots.append(_with_edition(feed, version))

    in_all_snapshots = F.count("*") == len(snapshots.log.live())
    compared = (
        snapshots.read()
        .groupBy(*METRIC_KEY)
        .agg(
            coalesce_zero(
                F.max(F.when(F.col("edition") == version, F.col("value")))
            ).alias("value"),
            (in_all_snapshots & (F.min("value") == F.max("value"))).alias("settled"),
        )
    )
    with staged(compared.filter(~F.col("settled"))) as changes:
        n_sent = publish(
            changes, f"{folder}/outbox", sender, max_bytes, max_concurrency
        )
    snapshots.replace(current)
    return n_sent


def mark_published(feed: DataFrame, folder: str) -> None:
    """Record `feed` as the dashboard's current state, for example after a full publish."""
    snapshots = Table(feed.sparkSession, f"{folder}/shown")
    snapshots.replace(_with_edition(feed, snapshots.log.next_number()))


def _with_edition(feed: DataFrame, version: int) -> DataFrame:
    return feed.filter(F.col("value").isNotNull()).withColumn("edition", F.lit(version))
