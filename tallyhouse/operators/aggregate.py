"""Exact daily sums and their conversion to metric rows.

Rows without a valid date are skipped, days without input have no row, and sums are per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import round_metric
from tallyhouse.model import account_key

METRIC_KEY = ("metric", "date", "dimension", "member")
# Decimal places of published values, for the two "open" metrics and all others respectively.
OPEN_SCALE = 6
USUAL_SCALE = 2


def filter_closed(sales: DataFrame) -> DataFrame:
    """Return the lines of closed orders."""
    return sales.filter(F.col("closed"))


def daily_sum_by(df: DataFrame, measure: Column | str, *group_cols: str) -> DataFrame:
    """Sum the measure as `value` per day and `group_cols`. Nulls form their own group."""
    dated = df.filter(F.col("date").isNotNull())
    return dated.groupBy(*account_key(df), "date", *group_cols).agg(
        F.sum(measure).alias("value")
    )


def daily_sum(df: DataFrame, measure: Column | str) -> DataFrame:
    """Sum the measure per day."""
    return daily_sum_by(df, measure)


def daily_sum_unless(df: DataFrame, measure: str, condition: Column) -> DataFrame:
    """Sum per day, counting rows that meet `condition` as 0 so their date stays in the output."""
    return daily_sum(df, F.when(condition, 0).otherwise(F.col(measure)))


def daily_flag_count(df: DataFrame, flag: str) -> DataFrame:
    """Count the rows per day whose 0/1 flag is set. The count may be 0."""
    return daily_sum(df, F.col(flag).cast("long"))


def round_sums(sums: DataFrame, scale: int = USUAL_SCALE) -> DataFrame:
    """Round the `value` of daily sums for publication."""
    return sums.withColumn("value", round_metric("value", scale))


def to_metric_rows(
    sums: DataFrame, metric: str, dimension: str | None = None, scale: int = USUAL_SCALE
) -> DataFrame:
    """Convert daily sums to the metric feed schema.

    A breakdown takes its members from the column named after `dimension`. Totals have a null
    dimension, which distinguishes them from breakdown rows with a null member.
    """
    member = F.col(dimension.lower()) if dimension else F.lit(None)
    return sums.select(
        *account_key(sums),
        F.lit(metric).alias("metric"),
        "date",
        F.lit(dimension).cast("string").alias("dimension"),
        member.cast("string").alias("member"),
        round_metric("value", scale).alias("value"),
    )
