"""Read and write a landing folder with one file per request.

    <root>/<entity>/account_id=<id>/archived=<no|yes>/start=<n>/page.json

Executors list and read the folder one level at a time. Spark's built-in file sources would hold
the whole listing on the driver and silently skip empty files, which represent failed fetches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import ARCHIVE_STATES, ENTITIES, Entity
from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources.pages import parse_pages
from tallyhouse.sources.tables import with_fetch_identity
from tallyhouse.storage.files import TaskFiles, shared_path

PAGE_FILE = "page.json"
_FOLDER_FORMAT = "%s/account_id=%d/archived=%s/start=%d"
_FOLDER_PATTERN = r"^(\w+)/account_id=(-?\d+)/archived=(\w+)/start=(-?\d+)$"
_FILES_PER_BATCH = 128


def land_pages(pages: DataFrame, root: str) -> None:
    """Write each raw body to its request's folder. A null body becomes an empty file.

    `pages` must hold one row per request.
    """
    register_pickle_by_value()
    folder = F.format_string(
        _FOLDER_FORMAT, "entity", "account_id", "archived", "start"
    )
    files = pages.select(folder, F.coalesce("body", F.lit("")).cast("binary"))
    files.foreachPartition(partial(_write, shared_path(root)))


def scan_pages(
    spark: SparkSession,
    root: str,
    entities: Sequence[Entity] = ENTITIES,
    states: Sequence[str] = ARCHIVE_STATES,
) -> DataFrame:
    """Read the landed files and parse each with its entity's schema; see `parse_pages`."""
    return parse_pages(read_landed_pages(spark, root, entities, states), entities)


def read_landed_pages(
    spark: SparkSession,
    root: str,
    entities: Sequence[Entity] = ENTITIES,
    states: Sequence[str] = ARCHIVE_STATES,
) -> DataFrame:
    """Read each landed file as a raw page with its `n_bytes`, for the extract and sync jobs.

    `fetched_at` is the file's modification time, so a rewritten page counts as a later fetch.
    Folders of other entities and archive states are pruned; files are opened only to read a body.
    """
    register_pickle_by_value()
    root = shared_path(root)
    n_partitions = spark.sparkContext.defaultParallelism

    def list_children(folders: DataFrame) -> DataFrame:
        child_paths = folders.mapInArrow(
            partial(_list_child_paths, root), "folder string"
        )
        return child_paths.repartition(n_partitions, "folder")

    entity_names = F.lit([entity.name for entity in entities]).cast("array<string>")
    entity_indices = spark.range(len(entities), numPartitions=max(len(entities), 1))
    account_folders = list_children(
        entity_indices.select(entity_names[F.col("id").cast("int")].alias("folder"))
    )
    state_folders = account_folders.withColumn(
        "state", F.explode(F.lit(list(states)))
    ).select(F.concat("folder", F.lit("/archived="), "state").alias("folder"))
    request_folders = list_children(state_folders).filter(
        F.col("folder").rlike(_FOLDER_PATTERN)
    )
    files = request_folders.mapInArrow(
        partial(_add_fetched_at, root), "folder string, fetched_at timestamp_ntz"
    )

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs = TaskFiles(root)
        for folders in _chunk_folders(batches):
            yield pa.array(
                [fs.read(f"{folder}/{PAGE_FILE}") for folder in folders], pa.binary()
            )

    extract_path_part = partial(F.regexp_extract, "folder", _FOLDER_PATTERN)
    pages = (
        files.dropna()
        .withColumn("content", read("folder"))
        .select(
            extract_path_part(2).cast("long").alias("account_id"),
            extract_path_part(1).alias("entity"),
            extract_path_part(3).alias("archived"),
            extract_path_part(4).cast("long").alias("start"),
            "fetched_at",
            F.octet_length("content").cast("long").alias("n_bytes"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        )
    )
    return with_fetch_identity(pages)


def _write(root: str, rows: Iterator[Row]) -> None:
    fs = TaskFiles(root)
    for folder, content in rows:
        fs.write(f"{folder}/{PAGE_FILE}", content)


def _list_child_paths(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFiles(root)
    for folders in _chunk_folders(batch["folder"] for batch in batches):
        child_paths = [
            f"{folder}/{name}" for folder in folders for name in fs.names(folder)
        ]
        yield pa.record_batch({"folder": pa.array(child_paths, pa.string())})


def _add_fetched_at(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFiles(root)
    for batch in batches:
        mtimes = [
            fs.modified(f"{folder}/{PAGE_FILE}")
            for folder in batch["folder"].to_pylist()
        ]
        yield batch.append_column("fetched_at", pa.array(mtimes, pa.timestamp("us")))


def _chunk_folders(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    for folders in batches:
        for offset in range(0, len(folders), _FILES_PER_BATCH):
            yield folders.slice(offset, _FILES_PER_BATCH).to_pylist()
