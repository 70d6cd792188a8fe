"""Order-dependent columns for groups, or whole tables, that are too large for one task.

A window function processes each group in a single task. These operators produce the same results
by splitting rows into ranges, processing each independently, and then correcting across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import exact_sum, coalesce_zero, sum_or_zero
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint

_SLICE_COLUMN = "_slice"


def with_row_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a zero-based global row index in the given order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = _materialize_range_partitions(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )

    sizes = partitioned.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.min("position").alias("low")
    )
    preceding_window = Window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = coalesce_zero(F.sum("size").over(preceding_window)) - F.col("low")
    # Safe to broadcast: one row per partition, regardless of data size.
    offsets = F.broadcast(sizes.select(_SLICE_COLUMN, offset.alias("_shift")))
    return (
        partitioned.join(offsets, _SLICE_COLUMN)
        .withColumn("position", F.col("position") + F.col("_shift"))
        .drop(_SLICE_COLUMN, "_shift")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a running total per group for each named measure, including the current row."""
    partitioned = _materialize_range_partitions(
        df.repartitionByRange(*group, *order_by)
    )
    partition_key = [_SLICE_COLUMN, *group]

    subtotals = partitioned.groupBy(*partition_key).agg(
        *[sum_or_zero(measure).alias(name) for name, measure in measures.items()]
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_carried_{name}" for name in measures}
    offsets = subtotals.select(
        *partition_key,
        *[
            F.sum(name).over(preceding_window).alias(alias)
            for name, alias in offset_cols.items()
        ],
    )
    # At most one row per partition, since only its first group can start in an earlier partition.
    offsets = F.broadcast(offsets.dropna(subset=list(offset_cols.values())))

    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, measure in measures.items():
        local_total = coalesce_zero(F.sum(measure).over(running_window))
        totals[name] = exact_sum(
            coalesce_zero(offset_cols[name]),
            local_total,
            subtotals.schema[name].dataType,
        )
    return (
        match(partitioned, offsets, partition_key, "left")
        .withColumns(totals)
        .drop(_SLICE_COLUMN, *offset_cols.values())
    )


def with_lag_and_lead(
    df: DataFrame, group: Sequence[str], order_by: str, block: Column, value: Column
) -> DataFrame:
    """Add the lag and lead of `value` as `previous` and `following`, null at group boundaries.

    `value` must never be null, and `block` must be non-decreasing in `order_by`. Lag and lead are
    computed within each block first; only the first and last row of each block then go through a
    group-wide window.
    """
    block_window = Window.partitionBy(*group, "_block").orderBy(order_by)
    blocked = df.withColumns({"_block": block, "_value": value}).withColumns(
        {
            "previous": F.lag("_value").over(block_window),
            "following": F.lead("_value").over(block_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("following").isNotNull()
    regrouped = blocked.withColumn("_block", F.when(is_interior, F.col("_block")))
    return regrouped.withColumns(
        {
            "previous": F.coalesce("previous", F.lag("_value").over(block_window)),
            "following": F.coalesce("following", F.lead("_value").over(block_window)),
        }
    ).drop("_block", "_value")


def build_range_filters(df: DataFrame, column: str, n_ranges: int) -> list[Column]:
    """Build up to `n_ranges` ascending range filters on `column` that split rows about evenly.

    Together they cover every value, whether or not it occurs in `df`.
    """
    if n_ranges <= 1:
        return [F.lit(True)]
    fractions = [index / n_ranges for index in range(1, n_ranges)]
    bounds = sorted(
        set(df.agg(F.percentile_approx(column, fractions)).first()[0] or [])
    )
    lower_filters = [F.lit(True), *[F.col(column) > bound for bound in bounds]]
    upper_filters = [*[F.col(column) <= bound for bound in bounds], F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def _materialize_range_partitions(df: DataFrame) -> DataFrame:
    """Add partition ids and checkpoint before reuse, since every job resamples range bounds."""
    return checkpoint(df.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
