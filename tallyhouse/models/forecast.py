"""Forecasting of daily units per category, with backtesting on a holdout period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.functions.dates import day_literal
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint


def backtest(
    series: DataFrame, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Forecast the last `horizon_days` of a (category, date, value) series from earlier data.

    Returns the `actual` and `forecast` values for each holdout day.
    """
    series = checkpoint(series)
    last_day = day_literal(series.agg(F.max("date")).first()[0])
    predictions = forecast(
        series, F.date_sub(last_day, horizon_days), horizon_days, history_weeks
    )
    return match(predictions, series, ["category", "date"], "left").select(
        "category", "date", coalesce_zero("value").alias("actual"), "forecast"
    )


def forecast(
    series: DataFrame,
    cutoff_date: Column,
    horizon_days: int = 28,
    history_weeks: int = 8,
) -> DataFrame:
    """Forecast the days after `cutoff_date` for each category observed by that date.

    Each forecast is the median for the same weekday over the last `history_weeks`, with missing
    days filled with 0. This captures weekly seasonality and the recent level, and is robust to
    promotions and one-off bulk orders. The median also minimises absolute error.
    """
    history = series.filter(F.col("date") <= cutoff_date)
    categories = history.groupBy("category").agg(F.min("date").alias("first_day"))

    def build_date_spine(start: Column, end: Column) -> DataFrame:
        days = categories.select(
            "category", F.explode(F.sequence(start, end)).alias("date")
        )
        return days.withColumn("weekday", F.weekday("date"))

    history_start = F.greatest(
        "first_day", F.date_sub(cutoff_date, 7 * history_weeks - 1)
    )
    weekday_medians = (
        match(
            build_date_spine(history_start, cutoff_date),
            history,
            ["category", "date"],
            "left",
        )
        .groupBy("category", "weekday")
        .agg(F.median(coalesce_zero("value")).alias("usual"))
    )
    forecast_dates = build_date_spine(
        F.date_add(cutoff_date, 1), F.date_add(cutoff_date, horizon_days)
    )
    return match(
        forecast_dates, weekday_medians, ["category", "weekday"], "left"
    ).select("category", "date", F.greatest("usual", F.lit(0.0)).alias("forecast"))
