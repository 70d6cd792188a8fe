"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves all input columns.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import held_out, read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import fit_quality, filter_by_quality
from tallyhouse.llm.queries import END_ID, TOKENIZER_FILE
from tallyhouse.llm.repeats import remove_duplicate_spans
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_path
from tallyhouse.session import build_session
from tallyhouse.storage.workspace import new_folder

# Spark splits files at row group boundaries, so small row groups keep the next stage's tasks small.
_ROW_GROUP_BYTES = 16 * 2**20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, or keep all if there are no labels.

    A score of exactly 0.5 passes, null text is scored as empty, and duplicate rows are kept or
    dropped together.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(3, 1))
    return filter_by_quality(docs, fit_quality(docs, labels))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Texts with no words, including nulls, form a single cluster. Null IDs sort last, and identical
    rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 200+ bytes, drop documents left empty, and recompute `n_chars`.

    Null and short texts are unchanged. Duplicate rows are treated like any other duplicate span.
    """
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept
    or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per segment with its checksum.

    Every row is packed, even if its ID is null or duplicated. Null or empty text encodes to just
    the end-of-document token.
    """
    segments = pack_documents(
        docs, DocumentEncoder(tokenizer_path(TOKENIZER_FILE), END_ID)
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage's output is written to a subdirectory of `output_dir` and read back by the next
    stage. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = f"{output_dir}/{name}"
        writer = stage_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(stage_dir, compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as .parquet"
    )
    parser.add_argument("output", help="new folder for the stages' results")
    options = parser.parse_args()
    print(f"Packed {run(build_session(), options.data, options.output).count()} pieces")
