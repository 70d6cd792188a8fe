"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import SessionFiles, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder().name


def new_folder(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared folder."""
    root = parent or shared_folder(spark)
    return SessionFiles(spark, root).qualified(f"{root}/{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and immediately clean up the upstream shuffle files.

    Otherwise the files remain until garbage collection and accumulate on disk across job steps.
    """
    checkpointed_df = checkpoint(rows)
    source_rdd = rows.rdd
    # Spark only cleans dependencies it has already resolved; toDebugString resolves them all.
    source_rdd.toDebugString()
    source_rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as temporary Parquet so jobs in the block can reuse it with column pruning."""
    root = shared_folder(rows.sparkSession)
    with SessionFiles(rows.sparkSession, root).temporary_folder(root) as folder:
        write_parquet(rows, folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
