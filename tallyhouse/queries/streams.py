"""Queries that replay stored tables through the streaming jobs in three batches with one restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import BUILD, ITEM, SALES_ORDER, SHIPMENT, WORK_ORDER, Entity
from tallyhouse.publish.senders import FolderSender
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import new_folder
from tallyhouse.streaming import documents, pages, updates
from tallyhouse.streaming.replay import Replay


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily unit totals per account as pages arrive or are refetched."""
    replay = _FolderReplay(spark, data_dir)
    return cast_decimals_to_double(
        replay.run(pages.ingest_pages(replay.pages(), replay.output))
    )


def stream_pull_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pagination chain's completion and resume offset as pages arrive in any order."""
    replay = _FolderReplay(spark, data_dir)
    return replay.run(pages.track_pull(replay.pages(), replay.output))


def stream_units_shipped_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain units shipped per day and category as shipments arrive."""
    replay = _FolderReplay(spark, data_dir)
    items = replay.data.flat().read(ITEM)
    job = documents.units_shipped_by_category(
        replay.documents(SHIPMENT), items, replay.output
    )
    return cast_decimals_to_double(replay.run(job))


def stream_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the build and shipment streams per day, deduplicating redelivered documents."""
    replay = _FolderReplay(spark, data_dir)
    job = documents.daily_units(
        replay.documents(BUILD), replay.documents(SHIPMENT), replay.output
    )
    return cast_decimals_to_double(replay.run(job))


def stream_open_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the backlog per order date as orders are shipped, closed, redated or deleted."""
    replay = _FolderReplay(spark, data_dir)
    snapshot = replay.data.documents(SALES_ORDER)
    job = updates.open_sales_amount(
        snapshot, replay.updates(SALES_ORDER), replay.output
    )
    return cast_decimals_to_double(replay.run(job))


def stream_open_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of open work orders as they are closed, reopened or deleted."""
    replay = _FolderReplay(spark, data_dir)
    snapshot = replay.data.documents(WORK_ORDER)
    return replay.run(
        updates.open_work_orders(snapshot, replay.updates(WORK_ORDER), replay.output)
    )


def stream_restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far back incoming order updates restate history, per fetch date."""
    replay = _FolderReplay(spark, data_dir)
    return replay.run(updates.restated_days(replay.updates(SALES_ORDER), replay.output))


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changes to units sold after each micro-batch; return the latest delivered values."""
    replay = _FolderReplay(spark, data_dir)
    dashboard = FolderSender(f"{replay.output}/delivered")
    orders = replay.documents(SALES_ORDER)
    replay.run(documents.publish_units_sold(orders, replay.output, dashboard))
    grouped = dashboard.received(spark).groupBy(
        "date", F.col("member").alias("department")
    )
    return cast_decimals_to_double(
        grouped.agg(F.max_by("value", "batch_id").alias("value"))
    )


class _FolderReplay(Replay):
    """Replays a data folder's tables as streams, with a new folder for the job's output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        folder = new_folder(spark, "stream")
        super().__init__(spark, f"{folder}/replay")
        self.data = DataFolder(spark, data_dir)
        self.output = f"{folder}/output"

    def pages(self) -> DataFrame:
        return self.stream("pages", self.data.pages(), ["page_id"])

    def documents(self, entity: Entity) -> DataFrame:
        return self.stream(entity.name, self.data.documents(entity), ["id", "archived"])

    def updates(self, entity: Entity) -> DataFrame:
        return self.stream(
            f"{entity.name}_updates", self.data.updates(entity), ["update_id"]
        )
