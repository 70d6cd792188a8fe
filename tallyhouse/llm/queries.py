"""Predefined corpus queries: each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the `documents`, `labels` and `benchmark` tables. Trained models score every
document, and `held_out` flags those excluded from training so that accuracy can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import held_out, coalesce_empty, read_table
from tallyhouse.llm.decontamination import find_benchmark_overlap, is_contaminated
from tallyhouse.llm.language import fit_languages, identify_languages
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.ppm import fit_ppm
from tallyhouse.llm.quality import fit_quality, quality_score
from tallyhouse.llm.repeats import bytes_outside_spans, find_duplicate_spans
from tallyhouse.llm.scoring import score_documents
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.spans import total_span_length
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_path
from tallyhouse.llm.toxicity import fit_lexicon, toxicity_score
from tallyhouse.llm.unigram import fit_unigram

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a 2/3 training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(3, 1)
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predict_held_out(docs, is_held_out, quality_score(F.col("text"), model))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a 4/5 training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    predicted_lang = F.col("lang").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), predicted_lang, "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a 4/5 training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    lexicon = fit_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _predict_held_out(docs, is_held_out, toxicity_score(F.col("text"), lexicon))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's coverage by duplicate 200-byte windows and a checksum of the rest."""
    text, spans = F.col("text"), F.col("spans")
    return find_duplicate_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(coalesce_empty(text)).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(text, spans), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte model and a word unigram baseline.

    Both models use the same 9/10 training split.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(10, 0)
    train_df = docs.filter(~is_held_out)
    models = {"words": fit_unigram(train_df), "bytes": fit_ppm(train_df)}
    train_tokens = models["words"].seen.agg(F.zeroifnull(F.sum("count"))).first()[0]
    return score_documents(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("words.n_units").alias("n_tokens"),
        F.col("words.n_seen").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("words.log_prob").alias("base_score"),
        F.col("bytes.log_prob").alias("score"),
        F.expr("-bytes.log_prob / log10(2) / bytes.n_units").alias("bits_per_byte"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and checksum."""
    encoder = DocumentEncoder(tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID)
    return pack_documents(read_table(spark, data_dir, "documents"), encoder).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    return find_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def _predict_held_out(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
