"""Streaming jobs that process document updates.

An update can reduce a day's total or move an amount to another day, and streaming aggregations
do not support such retractions. The backlog and open work order metrics therefore restate the
affected days in a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_key
from tallyhouse.plans.daily_totals import (
    IncrementalDailyTotals,
    daily_backlog,
    daily_open_work_orders,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.totals import StoredTotals, deduplicate_stream


def open_sales_amount(orders: DataFrame, updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the backlog per order date, seeded from the `orders` snapshot."""
    return _build_update_job(
        daily_backlog(updates.sparkSession, folder), orders, updates, folder
    )


def open_work_orders(
    work_orders: DataFrame, updates: DataFrame, folder: str
) -> StreamJob:
    """Build a job that maintains daily open work orders, seeded from the `work_orders` snapshot."""
    metric = daily_open_work_orders(updates.sparkSession, folder)
    return _build_update_job(metric, work_orders, updates, folder)


def restated_days(
    updates: DataFrame, folder: str, backdated_after_days: int = 7
) -> StreamJob:
    """Build a job that tracks counts and backdating lag of deduplicated updates per fetch date."""
    path = f"{folder}/restated_days"
    totals = StoredTotals(
        updates.sparkSession, path, ["fetch_date"], maxima=["max_lag_days"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("fetch_date").agg(
            F.count("*").alias("n_updates"),
            F.count_if("deleted").alias("n_deleted"),
            F.count_if(F.col("lag") > backdated_after_days).alias("n_backdated"),
            F.max("lag").alias("max_lag_days"),
        )
        totals.add(daily_df, batch_id)

    fetch_date = F.to_date("fetched_at")
    lag = F.when(~F.col("deleted"), F.datediff(fetch_date, day_key("date")))
    lags = updates.select(
        "update_id", "deleted", fetch_date.alias("fetch_date"), lag.alias("lag")
    )
    return StreamJob(deduplicate_stream(lags), folder, process_batch, totals.read)


def _build_update_job(
    metric: IncrementalDailyTotals, snapshot: DataFrame, updates: DataFrame, folder: str
) -> StreamJob:
    if not metric.exists():
        metric.load(snapshot)
    return StreamJob(updates, folder, lambda df, _: metric.apply(df), metric.read)
