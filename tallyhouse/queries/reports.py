"""Reports on backlog, trends and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import DATED_ENTITIES, SALES_ORDER
from tallyhouse.plans import backlog, baskets, items, trends
from tallyhouse.plans.feed import metric_feed
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open orders and their unshipped value by department and age."""
    return cast_decimals_to_double(
        backlog.backlog_aging(DataFolder(spark, data_dir).documents(SALES_ORDER))
    )


def fill_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate (shipped / ordered) per order month and department."""
    return cast_decimals_to_double(
        backlog.fill_rate_by_department(DataFolder(spark, data_dir).flat())
    )


def backlog_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each item's stock to its open orders, oldest first, and report any shortfall."""
    return cast_decimals_to_double(
        backlog.backlog_allocation(DataFolder(spark, data_dir).flat())
    )


def department_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly units ordered and backlog by department and category, with all subtotals."""
    return cast_decimals_to_double(
        backlog.department_category_totals(DataFolder(spark, data_dir).flat())
    )


def metric_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each published series by week, month, quarter and year, with prior-period values."""
    return cast_decimals_to_double(
        trends.period_rollup(metric_feed(DataFolder(spark, data_dir).flat()))
    )


def daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five daily totals as columns, with date gaps filled."""
    data = DataFolder(spark, data_dir)
    documents = {entity: data.documents(entity) for entity in DATED_ENTITIES}
    return cast_decimals_to_double(trends.daily_scorecard(documents))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a department's units sold are anomalous for that weekday."""
    return cast_decimals_to_double(
        trends.department_anomalies(DataFolder(spark, data_dir).flat())
    )


def item_rolling_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units ordered per item and day, with trailing 7-day and 28-day sums."""
    return cast_decimals_to_double(
        items.rolling_units(DataFolder(spark, data_dir).flat())
    )


def top_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per category and month, with their share of sales."""
    return cast_decimals_to_double(
        items.top_items_by_month(DataFolder(spark, data_dir).flat())
    )


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by ordered value and classify them as A, B or C by cumulative share."""
    return cast_decimals_to_double(
        items.abc_classes(DataFolder(spark, data_dir).flat())
    )


def item_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance of units built minus units shipped, per item and day."""
    return cast_decimals_to_double(
        items.stock_balance(DataFolder(spark, data_dir).flat())
    )


def build_to_ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from build to shipment per item, using FIFO matching."""
    return cast_decimals_to_double(
        items.build_to_ship_days(DataFolder(spark, data_dir).flat())
    )


def item_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item IDs that are linked by shared or reused names."""
    return items.alias_groups(DataFolder(spark, data_dir).flat())


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that are frequently ordered together, with their lift."""
    return baskets.items_ordered_together(DataFolder(spark, data_dir).flat())
