"""Queries that apply a company's document updates and report the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero, order_backlog
from tallyhouse.model import ITEM, SALES_ORDER, WORK_ORDER
from tallyhouse.plans import backlog, changes, rollup, work_orders
from tallyhouse.plans.daily_totals import daily_backlog
from tallyhouse.plans.feed import metric_feed
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import new_folder


def rerun_dashboard_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the full-pull feed, then the updated feed, and return the stored dashboard values."""
    data = DataFolder(spark, data_dir)
    table_path = f"{output_dir or new_folder(spark, 'rerun')}/dashboard"
    changes.upsert_dashboard(metric_feed(data.flat()), table_path)
    return cast_decimals_to_double(
        changes.upsert_dashboard(metric_feed(data.current_flat()), table_path)
    )


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert updates into the sales order table in batches and return the resulting orders."""
    data = DataFolder(spark, data_dir)
    table = changes.DocumentTable(
        spark, f"{output_dir or new_folder(spark, 'upsert')}/orders"
    )
    if not table.exists():
        table.load_pull(data.documents(SALES_ORDER))
    table.merge_in_batches(data.updates(SALES_ORDER), batches)
    orders = table.read().select(
        "id",
        "update_id",
        F.col("date").alias("date_text"),
        "closed",
        "archived",
        coalesce_zero(F.array_size("lines")).cast("long").alias("n_lines"),
        coalesce_zero(order_backlog("lines", "closed")).alias("open_amount"),
    )
    return cast_decimals_to_double(orders)


def incremental_backlog_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the department backlog records inserted, deleted or changed by the updates."""
    data = DataFolder(spark, data_dir)
    folder = output_dir or new_folder(spark, "refresh")
    metric = daily_backlog(spark, folder, by_department=True)
    metric.load(data.documents(SALES_ORDER))
    metric.apply(data.updates(SALES_ORDER))
    return cast_decimals_to_double(metric.last_changes())


def item_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return a table of item names and categories by validity period (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    history = rollup.item_history(
        spark, output_dir or new_folder(spark, "item-history")
    )
    if not history.summary.exists():
        history.load(data.documents(ITEM))
    history.apply(data.updates(ITEM))
    return history.summary.read()


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how catalog changes restate historical units sold by month and category."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(
        changes.category_restatement(data.flat(), data.current_flat().read(ITEM))
    )


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time backlog per department as of the end of each day."""
    data = DataFolder(spark, data_dir)
    orders = data.documents(SALES_ORDER)
    updates = data.updates(SALES_ORDER)
    return cast_decimals_to_double(backlog.backlog_history(orders, updates))


def work_order_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each open work order was first seen closed and whether it reopened."""
    data = DataFolder(spark, data_dir)
    return work_orders.close_times(data.documents(WORK_ORDER), data.updates(WORK_ORDER))
