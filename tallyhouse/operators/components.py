"""Connected components of a graph of integer ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each pass merges every node into its neighbour of lowest random rank, which
removes a constant fraction of the nodes, so even a long chain needs only O(log n) passes.
Passes repeat until no edges remain.

As in a partial aggregation, each task first converts its local edges into star graphs. This drops
cycles and duplicate edges before the shuffle, and lets one pass merge whole paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import match
from tallyhouse.session import register_pickle_by_value
from tallyhouse.storage.workspace import checkpoint, staged

# With Spark's default Arrow batch size, a task processes one million edges at a time.
_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each node `id` in an edge list with columns `a` and `b`.

    Each component is labelled with an arbitrary member id. Self-loops and edges with a null
    endpoint are ignored.
    """
    register_pickle_by_value()
    with ExitStack() as stack:
        mappings = []
        stars = stack.enter_context(staged(_build_star_edges(edges, seed=0)))
        while not mappings or not stars.isEmpty():
            labels = stars.groupBy("id").agg(
                F.min_by("centre", "rank").alias("component")
            )
            mappings.append(stack.enter_context(staged(labels)))
            stars = stack.enter_context(
                staged(
                    _build_star_edges(
                        _contract_edges(stars, mappings[-1]), len(mappings)
                    )
                )
            )

        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "component", components)
        return checkpoint(components)


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each zero-indexed node over one task's edges."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[a] != parents[b]
        a, b = parents[a[unmerged]], parents[b[unmerged]]
    return parents


def _build_star_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Link each `id` to a star `centre`, preserving connectivity, and add the centre's `rank`."""
    valid_edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter(
        "a != b"
    )
    return valid_edges.mapInArrow(
        partial(_link_to_local_centres, seed), "id long, centre long, rank long"
    )


def _link_to_local_centres(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in buffered]
        )
        ranks, first_idx, nodes = np.unique(
            _random_rank(endpoints, seed), return_index=True, return_inverse=True
        )
        centre_idx = local_connected_components(len(ranks), *np.split(nodes, 2))
        ids = endpoints[first_idx]
        yield pa.record_batch(
            {"id": ids, "centre": ids[centre_idx], "rank": ranks[centre_idx]}
        )


def _random_rank(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids to pseudorandom ranks. Each step is a 64-bit bijection, so there are no ties."""
    hashed = ids.view(np.uint64)
    for salt in np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64):
        hashed = (hashed + salt) * (salt | np.uint64(1))
        hashed ^= hashed >> np.uint64(32)
    return hashed.view(np.int64)


def _contract_edges(stars: DataFrame, labels: DataFrame) -> DataFrame:
    edges = stars.select(F.col("id").alias("a"), F.col("centre").alias("b")).filter(
        "a != b"
    )
    return _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        F.col("id").alias(column), F.col("component").alias("_name")
    )
    joined = match(df, labels, [column], "left")
    return joined.withColumn(column, F.coalesce("_name", column)).drop("_name")
