"""Trend analysis over the daily time series.

Windows run over rows already aggregated by day or period, so the date range bounds their size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero, sum_or_zero
from tallyhouse.model import (
    BUILD,
    SALES_ORDER,
    SHIPMENT,
    WORK_ORDER,
    Entity,
    account_key,
)
from tallyhouse.operators.flatten import FlatTables, flatten, single_company
from tallyhouse.operators.joins import union_by_name
from tallyhouse.storage.workspace import checkpoint

GRAINS = ("week", "month", "quarter", "year")


def period_rollup(feed: DataFrame) -> DataFrame:
    """Sum each series by week, month, quarter and year, adding the preceding period's value."""
    series_key = [*account_key(feed), "metric", "dimension", "member"]
    period_start = F.expr("trunc(date, grain)").alias("period_start")
    # Repartition by series so the aggregation of all grains and the window share one shuffle.
    periods = (
        feed.filter(F.col("value").isNotNull())
        .repartition(*series_key)
        .withColumn("grain", F.explode(F.lit(list(GRAINS))))
        .groupBy(*series_key, "grain", period_start)
        .agg(F.sum("value").alias("value"), F.count("*").alias("n_days"))
    )
    window = Window.partitionBy(*series_key, "grain").orderBy("period_start")
    is_adjacent = F.lag("period_start").over(window) == F.expr(
        "trunc(period_start - 1, grain)"
    )
    return periods.withColumn(
        "previous_value", F.when(is_adjacent, F.lag("value").over(window))
    )


def daily_scorecard(documents: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the five daily totals as columns, for every day in the documents' date range."""
    measures = {
        BUILD: {"quantity": "units_built"},
        SHIPMENT: {"quantity": "units_shipped"},
        SALES_ORDER: {"quantity": "units_sold", "amount": "open_amount"},
        WORK_ORDER: {"is_open": "open_work_orders"},
    }
    facts = union_by_name(
        flatten(
            documents[entity], entity, "date", *aliases, outer=True
        ).withColumnsRenamed(aliases)
        for entity, aliases in measures.items()
    )
    measure_columns = facts.columns[1:]
    daily_totals = checkpoint(
        facts.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(*[F.sum(name).alias(name) for name in measure_columns])
    )
    date_spine = daily_totals.select(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    return date_spine.join(daily_totals, "date", "left").select(
        "date", *[coalesce_zero(name).alias(name) for name in measure_columns]
    )


@single_company
def department_anomalies(
    tables: FlatTables, threshold: int = 5, min_days: int = 8
) -> DataFrame:
    """Return the days on which a department's units are outliers for that weekday.

    An outlier is more than `threshold` median absolute deviations (MAD) from the median. MAD is
    robust to the outliers themselves. Groups with under `min_days` days or zero MAD are skipped.
    """
    daily_units = (
        tables.dated(SALES_ORDER, "department", "quantity")
        .groupBy("department", "date")
        .agg(sum_or_zero("quantity").alias("units"))
    )
    window = Window.partitionBy("department", "weekday")
    with_counts = daily_units.withColumn("weekday", F.weekday("date")).withColumn(
        "n_days", F.count("*").over(window)
    )
    medians = _with_median(
        with_counts.filter(F.col("n_days") >= min_days), window, "units", "median"
    )
    deviations = medians.withColumn("distance", F.abs(F.col("units") - F.col("median")))
    mad = F.col("mad")
    return (
        _with_median(deviations, window, "distance", "mad")
        .filter((mad > 0) & (F.col("distance") > threshold * mad))
        .select("department", "date", "units", "median", "mad")
    )


def _with_median(
    df: DataFrame, window: WindowSpec, column: str, output_column: str
) -> DataFrame:
    """Add the exact decimal median. Spark's uses doubles, so rounding could flip a comparison."""
    ranked = df.withColumn("_rank", F.row_number().over(window.orderBy(column)))
    is_middle = (2 * F.col("_rank") - F.col("n_days")).between(0, 2)
    median = F.avg(F.when(is_middle, F.col(column))).over(window).cast("decimal(31,8)")
    return ranked.withColumn(output_column, median).drop("_rank")
