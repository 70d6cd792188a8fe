"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import is_open, unshipped_value
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.objects import department_name
from tallyhouse.model import LINE_ENTITIES, SALES_ORDER
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.operators.joins import union_by_name

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The count error is at most 3.5 / TRACKED_ITEMS of the total line count.
TRACKED_ITEMS = 10_000
_MERGE_FAN_IN = 512


@single_company
def distinct_items(tables: FlatTables) -> DataFrame:
    """Estimate the distinct items sold per department, by month and overall (null month)."""
    monthly = (
        tables.dated(SALES_ORDER, "department", "id")
        .filter(F.col("id").isNotNull())
        .groupBy("department", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("id", HLL_LOG_REGISTERS).alias("ids"),
        )
    )
    return (
        monthly.withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("department", "month")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_items"),
        )
    )


def backlog_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate quantiles of the unshipped value of open orders per department."""
    amounts = orders.filter(is_open("closed")).select(
        department_name("department").alias("department"),
        unshipped_value("lines").cast("double").alias("amount"),
    )
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        amounts.groupBy("department")
        .agg(
            F.count("amount").alias("n_orders"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
        .filter(F.col("n_orders") > 0)
    )


@single_company
def heavy_items(tables: FlatTables, share: float = 0.005) -> DataFrame:
    """Return all items on at least `share` of an entity's lines, and none below `0.8 * share`."""
    cutoff = 0.9 * share
    max_tracked = max(TRACKED_ITEMS, math.ceil(50 / share))
    lines = union_by_name(
        tables.read(entity, "id").withColumn("entity", F.lit(entity.name))
        for entity in LINE_ENTITIES
    ).filter(F.col("id").isNotNull())
    sketch = F.expr(f"approx_top_k_accumulate(id, {max_tracked})")
    # Merge in two stages so that no task receives a sketch from every input partition.
    partial_sketches = (
        lines.withColumn("bundle", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("entity", "bundle")
        .agg(F.count("*").alias("n"), sketch.alias("ids"))
    )
    merged = partial_sketches.groupBy("entity").agg(
        F.sum("n").alias("total_lines"),
        F.expr(f"approx_top_k_combine(ids, {max_tracked})").alias("ids"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(ids, {math.ceil(2 / share)})"))
    return merged.select(
        "entity", top_items.alias("item_id", "n_lines"), "total_lines"
    ).filter(F.col("n_lines") >= cutoff * F.col("total_lines"))
