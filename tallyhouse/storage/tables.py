"""Parquet output tables with atomic writes.

Spark's overwrite mode deletes the old data before the new data is ready. Here every write goes
to a new subfolder and becomes visible only once its commit marker exists, so an interrupted job
leaves the table unchanged and previously read DataFrames stay valid. No data is deleted;
`CommitLog.unused` lists what a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import match, union_by_name
from tallyhouse.operators.versions import (
    get_current_versions,
    get_latest_records,
    drop_tombstones,
)
from tallyhouse.storage.buckets import IdBuckets
from tallyhouse.storage.files import SessionFiles, write_parquet

MAX_LIVE_COMMITS = 24
_COMMITS_FOLDER = "_commits"


class CommitLog:
    """Tracks the committed writes to a folder.

    A commit is named `<number>-<first>-<random>` and supersedes earlier commits from `first` on.
    Each instance removes the markers it created once they are superseded, which keeps file
    listings small for long-running streams.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = SessionFiles(spark, path)

    def live(self) -> list[str]:
        """Return the commit folders in the current snapshot, oldest first."""
        folders: list[str] = []
        for name in reversed(self._files.names(f"{self._path}/{_COMMITS_FOLDER}")):
            if not folders or _commit_number(name) < _first_covered_commit(folders[0]):
                folders.insert(0, f"{self._path}/{name}")
        return folders

    def unused(self) -> list[str]:
        """Return the folders of superseded commits and uncommitted writes."""
        names = [
            name for name in self._files.names(self._path) if name != _COMMITS_FOLDER
        ]
        return sorted({f"{self._path}/{name}" for name in names} - set(self.live()))

    def to_compact(self) -> list[str]:
        """Return the latest commits to compact once the live count exceeds `MAX_LIVE_COMMITS`.

        A commit larger than all later commits combined is skipped, so small batches do not
        trigger repeated rewrites of a large table.
        """
        live = self.live()
        if len(live) <= MAX_LIVE_COMMITS:
            return []
        sizes = [self._files.size(folder) for folder in live]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        return live[next(candidates, -2) :]

    def next_number(self) -> int:
        live = self.live()
        return _commit_number(live[-1]) + 1 if live else 0

    @contextmanager
    def commit(self, superseded: Sequence[str] = ()) -> Iterator[str]:
        """Yield a new output folder and commit it if the block exits without an error.

        The commit replaces `superseded`, which must be all live folders or the most recent ones.
        """
        number = self.next_number()
        first = _first_covered_commit(superseded[0]) if superseded else number
        name = f"{number:010d}-{first:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self._path}/{name}"
        self._files.touch(self._marker(name))
        for folder in superseded:
            self._files.remove_if_touched(self._marker(folder))

    def _marker(self, commit: str) -> str:
        return f"{self._path}/{_COMMITS_FOLDER}/{posixpath.basename(commit)}"


class Table:
    """A table with atomic overwrite and append, optionally bucketed by id using `layout`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        layout: IdBuckets | None = None,
    ):
        self.path = path
        self.log = CommitLog(spark, path)
        self._spark = spark
        self._schema = schema
        self._layout = layout

    def exists(self) -> bool:
        return bool(self.log.live())

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given `buckets`, unaffected by later writes."""
        folders = self.log.live()
        if not folders:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._read(folders, buckets)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read from storage."""
        return self._write(df, self.log.live(), partition_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the written rows, read from storage."""
        return self._write(df)

    def compact(self, reduce_fn: Callable[[DataFrame], DataFrame]) -> None:
        """If there are too many commits, rewrite the latest ones as one, applying `reduce_fn`."""
        if folders := self.log.to_compact():
            self._write(reduce_fn(self._read(folders)), folders)

    def _write(
        self,
        df: DataFrame,
        superseded: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        with self.log.commit(superseded) as folder:
            if self._layout:
                self._layout.write(df, folder)
            else:
                write_parquet(df, folder, partition_by)
        self._schema = df.schema
        return self._read([folder])

    def _read(
        self, folders: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        if self._layout:
            return self._layout.read(reader, folders, buckets)
        return reader.parquet(*folders)


class VersionedTable:
    """A merge-on-read table where a key's latest version replaces or deletes its earlier rows.

    A merge only appends its batch and versions are resolved at read time, so merge cost does not
    depend on table size. Merges are idempotent and batches may arrive in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str],
        layout: IdBuckets | None = None,
    ):
        self.key = tuple(key)
        self._version = tuple(version)
        self._table = Table(spark, path, layout=layout)
        self.log = self._table.log

    def exists(self) -> bool:
        return self._table.exists()

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with a full load. Rows with a null version rank as the oldest."""
        return self._table.replace(_with_deleted(df))

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Append a batch of versions and return it as stored. `deleted` marks tombstones."""
        return self._table.append(_with_deleted(updates_df))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return drop_tombstones(self._winners(self._table.read()))

    def read_within(
        self, scope: DataFrame, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current rows for the key values in `scope`, which must fall in `buckets`."""
        stored_df = match(self._table.read(buckets), scope, scope.columns, "semi")
        return drop_tombstones(self._winners(stored_df))

    def compact(self) -> None:
        """Compact commits when needed, dropping superseded rows to keep reads fast.

        Tombstones are retained so that a late-arriving older version cannot restore a deleted key.
        """
        self._table.compact(self._winners)

    def _winners(self, stored_df: DataFrame) -> DataFrame:
        return get_current_versions(stored_df, self.key, self._version)


class KeyedTable:
    """A last-write-wins table with one row per key. Key comparison is null-safe."""

    _VERSION = ("_commit", "_present")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: IdBuckets | None = None,
    ):
        self.key = tuple(key)
        self._table = Table(spark, path, layout=layout)
        self.log = self._table.log

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._winners(self._table.read()).filter("_present").drop(*self._VERSION)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._table.replace(self._numbered(_with_present_flag(df, present=True)))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the written rows, read from storage."""
        return self._commit(_with_present_flag(df, present=True)).drop(*self._VERSION)

    def restate(
        self, scope: DataFrame, df: DataFrame, buckets: Sequence[int] | None = None
    ) -> None:
        """Replace all rows matching `scope` with `df`. The scoped keys must fall in `buckets`."""
        changes = [_with_present_flag(df, present=True)]
        if self.exists():
            stored_df = match(self._table.read(buckets), scope, scope.columns, "semi")
            existing_df = self._winners(stored_df).filter("_present")
            changes.append(
                _with_present_flag(existing_df.select(*self.key), present=False)
            )
        self._commit(union_by_name(changes))

    def last_change(self, column: str) -> DataFrame:
        """Compare each key's state before and after the last commit.

        The result shows whether the key was `written`, whether it `existed` and `exists`, and the
        `old` and `new` values of `column`. Keys absent both before and after are excluded.
        """
        is_last_commit = F.col("_commit") == self.log.next_number() - 1
        version = 2 * F.col("_commit") + F.col("_present").cast("int")
        prior_version = F.when(~is_last_commit, version)
        grouped = self._table.read().groupBy(*self.key)
        return grouped.agg(
            F.max(is_last_commit).alias("written"),
            F.max_by("_present", prior_version).eqNullSafe(True).alias("existed"),
            F.max_by("_present", version).alias("exists"),
            F.max_by(column, prior_version).alias("old"),
            F.max_by(column, version).alias("new"),
        ).filter(F.col("existed") | F.col("exists"))

    def _commit(self, changes_df: DataFrame) -> DataFrame:
        self._table.compact(self._winners)
        return self._table.append(self._numbered(changes_df))

    def _winners(self, stored_df: DataFrame) -> DataFrame:
        return get_latest_records(stored_df, self.key, self._VERSION)

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_commit", F.lit(self.log.next_number()).cast("long"))


def _commit_number(commit: str) -> int:
    return int(posixpath.basename(commit).split("-")[0])


def _first_covered_commit(commit: str) -> int:
    return int(posixpath.basename(commit).split("-")[1])


def _with_present_flag(df: DataFrame, present: bool) -> DataFrame:
    return df.withColumn("_present", F.lit(present))


def _with_deleted(df: DataFrame) -> DataFrame:
    return df if "deleted" in df.columns else df.withColumn("deleted", F.lit(False))
