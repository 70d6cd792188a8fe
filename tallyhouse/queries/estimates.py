"""Approximate and predictive queries based on sketches and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import ITEM, SALES_ORDER
from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.closing import score_close_probability
from tallyhouse.models.forecast import backtest
from tallyhouse.models.segments import demand_segments
from tallyhouse.plans import sketches
from tallyhouse.plans.metrics import units_sold_by_category
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items sold by each department, per month and overall."""
    return sketches.distinct_items(DataFolder(spark, data_dir).flat())


def approx_backlog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the unshipped value of open orders per department."""
    return sketches.backlog_quantiles(
        DataFolder(spark, data_dir).documents(SALES_ORDER)
    )


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent items on order, shipment and build lines, with estimated counts."""
    return sketches.heavy_items(DataFolder(spark, data_dir).flat())


def units_sold_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of units sold per category on the latest four weeks."""
    return cast_decimals_to_double(
        backtest(units_sold_by_category(DataFolder(spark, data_dir).flat()))
    )


def item_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category from each item's name to help classify uncategorized items."""
    return suggest_categories(DataFolder(spark, data_dir).flat().read(ITEM))


def order_close_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open order's probability of closing soon, along with the actual outcome."""
    data = DataFolder(spark, data_dir)
    return score_close_probability(
        data.documents(SALES_ORDER), data.updates(SALES_ORDER)
    )


def item_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment items by their demand pattern over time."""
    return demand_segments(DataFolder(spark, data_dir).flat())
