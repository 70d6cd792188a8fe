"""Work order lifecycle metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import is_open
from tallyhouse.functions.dates import day_key
from tallyhouse.model import UPDATE_ORDER


def close_times(work_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return when each work order was first seen closed and whether it was reopened.

    Work orders already closed in the full extract are excluded. Only the first closed and last
    open versions are needed, so a single aggregation avoids sorting each work order's versions.
    """
    version = F.struct(*UPDATE_ORDER, "date")
    closures = (
        updates.filter(~F.col("deleted"))
        .groupBy("id")
        .agg(
            F.min(F.when(F.col("closed"), version)).alias("first_closed"),
            F.max(F.when(is_open("closed"), version)).alias("last_open"),
        )
        .filter(F.col("first_closed").isNotNull())
    )
    already_closed_ids = work_orders.filter("closed").select("id").distinct()
    order_date = day_key("first_closed.date")
    closed_on = F.to_date("first_closed.fetched_at")
    return closures.join(already_closed_ids, "id", "anti").select(
        "id",
        order_date.alias("date"),
        closed_on.alias("closed_on"),
        F.datediff(closed_on, order_date).alias("days_open"),
        F.coalesce(F.col("last_open") > F.col("first_closed"), F.lit(False)).alias(
            "reopened"
        ),
    )
