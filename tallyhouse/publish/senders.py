"""The sender interface and a folder-backed implementation."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.publish.records import decode_bodies
from tallyhouse.storage.files import SessionFiles, TaskFiles, shared_path


class Push(NamedTuple):
    """A single push request. `account_id` is None for a single-company feed."""

    batch_id: str
    account_id: int | None
    body: str


# A sender runs on executors and signals failure by raising or returning False. Executor loss can
# cause a push to be resent, always with the same ID and body.
Sender = Callable[[Push], bool | None]

_FILE_NAME_PATTERN = r"^(.*?)(?:\.account(-?\d+))?\.json$"


class FolderSender:
    """Writes each body to a shared folder, naming files by batch ID so retries are idempotent."""

    def __init__(self, folder: str):
        self.folder = shared_path(folder)

    def __call__(self, push: Push) -> None:
        account_suffix = "" if push.account_id is None else f".account{push.account_id}"
        TaskFiles(self.folder).write(
            f"{push.batch_id}{account_suffix}.json", push.body.encode()
        )

    def received(self, spark: SparkSession) -> DataFrame:
        """Read delivered records as metric rows with `account_id`, `batch_id` and `body_bytes`."""
        SessionFiles(spark, self.folder).make_folder(self.folder)
        file_name = F.col("_metadata.file_name")
        bodies = spark.read.text(self.folder, wholetext=True).select(
            F.col("value").alias("body"),
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
            .try_cast("long")
            .alias("account_id"),
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("batch_id"),
            F.col("_metadata.file_size").alias("body_bytes"),
        )
        return decode_bodies(bodies)
