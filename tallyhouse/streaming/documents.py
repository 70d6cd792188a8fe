"""Streaming jobs that process new documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_or_zero, total_units
from tallyhouse.functions.dates import day_key
from tallyhouse.functions.objects import fingerprint
from tallyhouse.model import BUILD, SALES_ORDER, SHIPMENT, Entity, account_key
from tallyhouse.operators.aggregate import (
    METRIC_KEY,
    daily_sum_by,
    to_metric_rows,
    round_sums,
)
from tallyhouse.operators.flatten import flatten
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.feed import DEPARTMENT, UNITS
from tallyhouse.plans.metrics import category_units
from tallyhouse.publish.delivery import Outbox
from tallyhouse.publish.records import MAX_BODY_BYTES
from tallyhouse.publish.senders import Sender
from tallyhouse.storage.tables import KeyedTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.totals import StoredTotals, deduplicate_stream


def units_shipped_by_category(
    shipments: DataFrame, items: DataFrame, folder: str
) -> StreamJob:
    """Build a job that sums units shipped per day and category, using the flat catalog `items`.

    Each batch is pre-aggregated by item before the catalog join. A stream-static join would run
    before the aggregation and cause skew, sending all lines of the best-selling item to one task.
    """
    path = f"{folder}/units_shipped_by_category"
    totals = StoredTotals(shipments.sparkSession, path, ["date", "category"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = flatten(batch_df, SHIPMENT, "date", "id", "quantity")
        totals.add(category_units(lines_df, items), batch_id)

    return StreamJob(
        shipments, folder, process_batch, lambda: round_sums(totals.read())
    )


def daily_units(builds: DataFrame, shipments: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates builds and shipments and totals their daily counts and units.

    The state store retains a fingerprint of every document, as duplicates may arrive at any time.
    """
    totals = StoredTotals(builds.sparkSession, f"{folder}/daily_units", ["date"])
    is_build = F.col("entity") == BUILD.name

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("date").agg(
            F.count_if(is_build).alias("n_builds"),
            F.count_if(~is_build).alias("n_shipments"),
            sum_or_zero(F.when(is_build, F.col("units"))).alias("units_built"),
            sum_or_zero(F.when(~is_build, F.col("units"))).alias("units_shipped"),
        )
        totals.add(daily_df, batch_id)

    digests_df = union_by_name([_digest(builds, BUILD), _digest(shipments, SHIPMENT)])
    return StreamJob(deduplicate_stream(digests_df), folder, process_batch, totals.read)


def publish_units_sold(
    orders: DataFrame, folder: str, sender: Sender, max_bytes: int = MAX_BODY_BYTES
) -> StreamJob:
    """Build a job that publishes units sold for the days and departments each batch updates.

    A failed send stops the stream, and a restart resends that batch with the same body ids.
    The job's result is the stored copy of the metric rows.
    """
    spark = orders.sparkSession
    lines_df = flatten(orders, SALES_ORDER, "date", "department", "quantity")
    daily_df = daily_sum_by(lines_df, "quantity", "department")
    feed_df = to_metric_rows(daily_df, UNITS[SALES_ORDER], DEPARTMENT)
    table = KeyedTable(spark, f"{folder}/feed", [*account_key(feed_df), *METRIC_KEY])
    outbox = Outbox(spark, f"{folder}/outbox", max_bytes)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        outbox.fill(table.upsert(batch_df), edition=batch_id)
        outbox.push(sender)

    return StreamJob(feed_df, folder, publish_batch, table.read)


def _digest(documents: DataFrame, entity: Entity) -> DataFrame:
    return documents.select(
        F.lit(entity.name).alias("entity"),
        fingerprint(entity.document.names).alias("content"),
        day_key("date").alias("date"),
        total_units(entity.lines).alias("units"),
    ).filter(F.col("date").isNotNull())
