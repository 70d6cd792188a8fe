"""Cross-fitting for count-based models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 10


def assign_fold(column: str) -> Column:
    """Assign a deterministic fold by hashing the id column."""
    return F.pmod(F.xxhash64(column), F.lit(N_FOLDS)).cast("int")


def count_out_of_fold(
    examples: DataFrame, key: Sequence[str], **counts: Column
) -> DataFrame:
    """Compute the given count aggregates for each `fold` and key, using only the other folds.

    This trains every fold's model in one pass: examples are pre-aggregated, and only the counts
    are replicated to the other folds.
    """
    fold_counts = examples.groupBy(*key, "fold").agg(
        *[expr.alias(name) for name, expr in counts.items()]
    )
    other_folds = F.array_remove(F.lit(list(range(N_FOLDS))), F.col("fold"))
    return (
        fold_counts.repartition(*key)
        .withColumn("fold", F.explode(other_folds))
        .groupBy(*key, "fold")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
