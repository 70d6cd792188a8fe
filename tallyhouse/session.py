"""SparkSession setup and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import tallyhouse

T = TypeVar("T")

# Performance and stability settings only; none of them affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page bodies reach 200 KB and pushes 500 KB; the default of 4096 rows would need gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and multi-step jobs cycle through more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from `SETTINGS` and any overrides. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime-modifiable `SETTINGS` that the session has not already set."""
    for name, value in SETTINGS.items():
        if spark.conf.isModifiable(name) and spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tallyhouse)
