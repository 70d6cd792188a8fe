"""Parquet output, plus file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_BODY_ROW_GROUP_BYTES = 8 * 2**20
_SCHEME_PATTERN = re.compile(r"[a-z][a-z0-9]*:/")


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write `rows` as Parquet to a folder that must not exist yet.

    Tables with a `body` column use small row groups: JSON compresses so well that a default-sized
    row group would decompress to gigabytes on read.
    """
    options = (
        {"parquet.block.size": _BODY_ROW_GROUP_BYTES} if "body" in rows.columns else {}
    )
    rows.write.options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )


def shared_path(path: str) -> str:
    """Return the path qualified with a URI scheme, for use on executors.

    A path without a scheme resolves against the active session's default file system. On a cluster
    that must not be local, as each executor would see its own disk. Use `file:` for a shared mount.
    """
    if _SCHEME_PATTERN.match(path):
        return path
    spark = SparkSession.active()
    qualified = SessionFiles(spark, path).qualified(path)
    if qualified.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"{path} would be on each executor's own disk; give it a scheme"
        )
    return qualified


class SessionFiles:
    """Driver-side access to any file system Spark can read, via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._touched: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()
        self._touched.add(path)

    def remove_if_touched(self, path: str) -> None:
        """Delete a file only if this instance created it with `touch`."""
        if path in self._touched:
            self._touched.remove(path)
            self._system.delete(self._path(path), False)

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging path under `parent` and delete it on exit."""
        folder = f"{parent}/staged-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)


class TaskFiles:
    """Executor-side access to a shared folder via PyArrow. Paths are relative to that folder."""

    def __init__(self, root: str):
        if not _SCHEME_PATTERN.match(root):
            raise ValueError(
                f"{root} would be on this executor's own disk; see shared_path"
            )
        uri = quote(re.sub(r"^s3[an]:", "s3:", root), safe=":/@")
        self._system, self._root = arrow_fs.FileSystem.from_uri(uri)

    def names(self, folder: str) -> list[str]:
        """Return a folder's entry names, or an empty list if it does not exist."""
        selector = arrow_fs.FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        return [entry.base_name for entry in self._system.get_file_info(selector)]

    def modified(self, path: str) -> datetime | None:
        """Return the file's modification time, or None if it does not exist."""
        return self._system.get_file_info(f"{self._root}/{path}").mtime

    def read(self, path: str) -> bytes | None:
        """Return the file's contents, or None if it does not exist."""
        try:
            with self._system.open_input_stream(f"{self._root}/{path}") as stream:
                return stream.readall()
        except FileNotFoundError:
            return None

    def read_range(self, path: str, offset: int, length: int) -> bytes:
        """Read up to `length` bytes of the file, starting at `offset`."""
        with self._system.open_input_file(f"{self._root}/{path}") as file:
            return file.read_at(length, offset)

    def write(self, path: str, content: bytes) -> None:
        """Write a file atomically, so a failed or retried task leaves no partial file at `path`."""
        target = f"{self._root}/{path}"
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        self._system.create_dir(folder)
        with self._system.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._system.move(temp_path, target)
