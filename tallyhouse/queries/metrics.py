"""Daily metrics computed from a company's full pull."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import metrics
from tallyhouse.plans.feed import write_feed
from tallyhouse.plans.metrics import LISTED_CATEGORIES
from tallyhouse.plans.sql import TABLE_PROFILE, query_tables
from tallyhouse.queries.common import cast_decimals_to_double
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage.workspace import new_folder


def open_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unshipped value per order date."""
    return cast_decimals_to_double(
        metrics.open_sales_amount(DataFolder(spark, data_dir).flat())
    )


def open_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open work orders per work order date."""
    return cast_decimals_to_double(
        metrics.open_work_orders(DataFolder(spark, data_dir).flat())
    )


def closed_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ordered value of closed orders per day."""
    return cast_decimals_to_double(
        metrics.closed_sales_amount(DataFolder(spark, data_dir).flat())
    )


def sales_amount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unshipped value per order date and department."""
    return cast_decimals_to_double(
        metrics.sales_amount_by_department(DataFolder(spark, data_dir).flat())
    )


def sales_amount_by_item(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Sum unshipped value per order date and item name for the given categories."""
    return cast_decimals_to_double(
        metrics.sales_amount_by_item(DataFolder(spark, data_dir).flat(), categories)
    )


def units_built(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units built per day."""
    return cast_decimals_to_double(
        metrics.units_built(DataFolder(spark, data_dir).flat())
    )


def units_built_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units built per day and item category."""
    return cast_decimals_to_double(
        metrics.units_built_by_category(DataFolder(spark, data_dir).flat())
    )


def units_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units shipped per day."""
    return cast_decimals_to_double(
        metrics.units_shipped(DataFolder(spark, data_dir).flat())
    )


def units_shipped_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units shipped per day and item category."""
    return cast_decimals_to_double(
        metrics.units_shipped_by_category(DataFolder(spark, data_dir).flat())
    )


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units ordered per day across open and closed orders."""
    return cast_decimals_to_double(
        metrics.units_sold(DataFolder(spark, data_dir).flat())
    )


def units_sold_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units ordered per day and item category."""
    return cast_decimals_to_double(
        metrics.units_sold_by_category(DataFolder(spark, data_dir).flat())
    )


def units_sold_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units ordered per day and department."""
    return cast_decimals_to_double(
        metrics.units_sold_by_department(DataFolder(spark, data_dir).flat())
    )


def units_sold_by_item(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = LISTED_CATEGORIES
) -> DataFrame:
    """Sum units ordered per day and item name for the given categories."""
    return cast_decimals_to_double(
        metrics.units_sold_by_item(DataFolder(spark, data_dir).flat(), categories)
    )


def metric_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = LISTED_CATEGORIES,
) -> DataFrame:
    """Compute all twelve published series and overwrite the `<output_dir>/feed` table."""
    folder = output_dir or new_folder(spark, "feed")
    return cast_decimals_to_double(
        write_feed(DataFolder(spark, data_dir).flat(), f"{folder}/feed", categories)
    )


def sql_over_flat_tables(
    spark: SparkSession, data_dir: str, sql: str = TABLE_PROFILE
) -> DataFrame:
    """Run a Spark SQL query over the five flat tables; the default query profiles each table."""
    return cast_decimals_to_double(
        query_tables(spark, DataFolder(spark, data_dir).flat(), sql)
    )
