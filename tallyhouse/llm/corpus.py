"""Helpers for reading a corpus, building row keys and sampling training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import apply_runtime_settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from a data directory.

    The caller's session is first configured to split skewed join partitions and to read long
    texts in small batches.
    """
    return apply_runtime_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def held_out(n_folds: int, fold: int) -> Column:
    """Return true if `doc_id` is null or its string form's CRC-32 modulo `n_folds` is `fold`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def row_key() -> Column:
    """Build the (`id`, `checksum`) struct used to join results back to their documents.

    The key is never null, and it distinguishes different texts with a duplicate or null `doc_id`.
    """
    text = coalesce_empty("text")
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    return F.struct(row_id.alias("id"), F.crc32(text).alias("checksum"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by ID hash, returning their `text` and binary `label`.

    Null IDs and labels other than 0 and 1 are excluded. Duplicate IDs are reduced to one row with
    the highest label and the last text in sort order.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        coalesce_empty(F.max("text")).alias("text")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
