"""Grouping items by the shape of their demand over time."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import coalesce_zero
from tallyhouse.model import SALES_ORDER
from tallyhouse.operators.flatten import FlatTables, single_company
from tallyhouse.session import run_concurrently
from tallyhouse.storage.workspace import checkpoint

_ITEMS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


@single_company
def demand_segments(
    tables: FlatTables, segments: int = 5, min_lines: int = 20, restarts: int = 3
) -> DataFrame:
    """Clusters the items with at least `min_lines` order lines by k-means.

    An item's profile is the share of its lines in each calendar quarter, so steady, seasonal,
    rising and fading items come apart whatever their volume.
    """
    quarter = 4 * F.year("date") + F.quarter("date")
    quarterly = (
        tables.dated(SALES_ORDER, "id")
        .filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("item_id"), quarter.alias("quarter"))
        .count()
    )
    items = checkpoint(
        quarterly.groupBy("item_id")
        .agg(
            F.sum("count").alias("n_lines"),
            F.map_from_entries(F.collect_list(F.struct("quarter", "count"))).alias(
                "lines"
            ),
        )
        .filter(F.col("n_lines") >= min_lines)
    )
    active = items.select(F.posexplode(F.map_keys("lines")).alias("index", "quarter"))
    item_count = F.count_if(F.col("index") == 0)
    n_items, quarters = active.agg(item_count, F.collect_set("quarter")).first()
    if n_items == 0:
        return items.select("item_id", "n_lines", F.lit(0).alias("segment"))

    shares = F.transform(
        F.lit(sorted(quarters)),
        lambda each: coalesce_zero(F.col("lines")[each]) / F.col("n_lines"),
    )
    profiles = items.select(
        "item_id", "n_lines", array_to_vector(shares).alias("profile")
    )
    # The first centres are drawn per partition. A layout that depends only on the items makes
    # the segments independent of the cluster's size and the order of the input.
    partitions = max(_MIN_PARTITIONS, n_items // _ITEMS_PER_PARTITION)
    fixed = checkpoint(
        profiles.repartition(partitions, "item_id").sortWithinPartitions("item_id")
    )
    return _fit_best_model(fixed, segments, restarts).transform(fixed).drop("profile")


def _fit_best_model(profiles: DataFrame, segments: int, restarts: int) -> KMeansModel:
    """The tightest of several fits, as a single one can settle on a poor local optimum."""
    starts = [
        KMeans(k=segments, seed=seed, featuresCol="profile", predictionCol="segment")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles.sparkSession, [partial(start.fit, profiles) for start in starts]
    )
    # Fits that found the same segments differ only by the order of a floating-point sum.
    good_enough = (
        min(model.summary.trainingCost for model in models) * (1 + 1e-9) + 1e-12
    )
    return next(model for model in models if model.summary.trainingCost <= good_enough)
