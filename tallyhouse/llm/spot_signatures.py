"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Stop words are frequent in prose and rare in menus and banners, so a short chain of content words
after each stop word samples a page's main content rather than its boilerplate. This module uses
only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once
from tallyhouse.llm.corpus import coalesce_empty
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint

# Articles, forms of "to be" and the most frequent conjunctions and prepositions, per language.
_STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on that the this to was were with",
    "de": "als auf das dem den der des die ein eine für im ist mit nicht sich sind und von war zu",
    "es": "al con de del el en es la las los no para por que se son su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sont sur un une",
}
ANCHORS = tuple(
    sorted({word for words in _STOP_WORDS.values() for word in words.split()})
)

# The best threshold for near-duplicate detection reported in the paper.
SIMILARITY_THRESHOLD = 0.44
_EPSILON = 1e-9


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHORS,
    distance: int = 1,
    chain_length: int = 2,
    max_gap: int = 20,
) -> Column:
    """Fingerprint a whole text as the sorted, distinct 32-bit hashes of its spot signatures.

    A signature is an anchor plus every `distance`-th content word after it, up to `chain_length`
    words. Words are lowercased runs of letters and digits. A text that is null or has no words
    produces no signatures.

    Lists and unsupported languages lack anchors and would all get the same fingerprint. As a
    fallback, every word starts a chain in a text with no anchors, and in any gap of more than
    `max_gap` words without one.
    """

    def extract_signatures(words: Column) -> Column:
        positions = F.transform(
            words, lambda word, i: F.when(word.isin(*anchors), i).otherwise(-1)
        )
        parts = F.struct(
            F.array_remove(positions, -1).alias("places"),
            F.filter(words, lambda word: ~word.isin(*anchors)).alias("content"),
        )
        return bind_once(parts, lambda x: hash_chains(words, x["places"], x["content"]))

    def hash_chains(words: Column, positions: Column, content: Column) -> Column:
        def hash_chain(head: Column, offset: Column) -> Column:
            steps = range(distance - 1, distance * chain_length, distance)
            return F.hash(head, *[F.get(content, offset + step) for step in steps])

        # The i-th anchor is preceded by i anchors, and therefore by `pos - i` content words.
        def get_fallback_indices(pos: Column, i: Column) -> Column:
            gap = pos - F.coalesce(F.get(positions, i - 1), F.lit(-1)) - 1
            needs_fallback = (gap > max_gap) | (
                gap == F.greatest(F.size(words), F.lit(1))
            )
            return F.when(needs_fallback, F.sequence(pos - i - gap, pos - i - 1))

        anchored = F.transform(
            positions, lambda pos, i: hash_chain(F.get(words, pos), pos - i)
        )
        gap_indices = F.transform(
            F.array_append(positions, F.size(words)), get_fallback_indices
        )
        fallback_indices = F.flatten(F.array_compact(gap_indices))
        return F.concat(
            anchored,
            F.transform(
                fallback_indices, lambda i: hash_chain(F.get(content, i), i + 1)
            ),
        )

    words = F.regexp_extract_all(
        F.lower(coalesce_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.sort_array(F.array_distinct(bind_once(words, extract_signatures)))


def fingerprint_to_hex(signatures: Column) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per signature."""
    digits = F.transform(
        signatures, lambda x: F.lpad(F.hex(x.cast("long") + 2**31), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def length_partition(
    signatures: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Assign a fingerprint to a partition by its signature count, or to -2 if it is empty.

    Partition bounds grow by a factor of at least 1 / `threshold`, so any pair that meets the
    threshold falls in the same or adjacent partitions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    width = math.log(1 / threshold) + _EPSILON
    return F.coalesce(F.floor(F.log(F.size(signatures)) / width), F.lit(-2))


def pruned_jaccard_similarity(
    left: Column, right: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Compute the Jaccard similarity of two fingerprints, pruning by length partition.

    Returns 0 without comparing signatures if the partitions rule out reaching `threshold`, and the
    exact similarity otherwise. Two empty fingerprints have similarity 1.
    """

    def compare(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        is_pruned = (
            F.abs(length_partition(a, threshold) - length_partition(b, threshold)) > 1
        )
        total_size = F.size(a) + F.size(b)
        jaccard = bind_once(
            F.size(F.array_intersect(a, b)), lambda n: n / (total_size - n)
        )
        return F.when(is_pruned, 0.0).when(total_size == 0, 1.0).otherwise(jaccard)

    return bind_once(F.array(left, right), compare)


def search_fingerprints(
    queries: DataFrame, corpus: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find all query-corpus fingerprint pairs with a Jaccard similarity of at least `threshold`.

    Both inputs need `doc_id` and `signatures`. Each is deduplicated by fingerprint, keeping the
    smallest id. The output columns are `query_id`, `doc_id` and `likeness`. Null ids and empty
    fingerprints never match. Only pairs from `find_candidate_pairs` are compared, with no loss of
    recall. Duplicate rows and extra columns are ignored, and an empty input gives no pairs.
    """
    query_df = _deduplicate_fingerprints(queries)
    corpus_df = _deduplicate_fingerprints(corpus)
    pairs = find_candidate_pairs(query_df, corpus_df, threshold)
    pairs = match(
        match(pairs, query_df.toDF("asked", "query_id"), ["query_id"]),
        corpus_df,
        ["doc_id"],
    )
    score = pruned_jaccard_similarity(
        F.col("asked"), F.col("signatures"), threshold
    ).alias("likeness")
    return pairs.select("query_id", "doc_id", score).filter(
        F.col("likeness") >= threshold
    )


def find_candidate_pairs(
    queries: DataFrame, corpus: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the (`query_id`, `doc_id`) pairs that may reach `threshold`. Ids must be unique.

    Uses length and prefix filtering: a matching pair falls in the same or adjacent length
    partitions, and its prefixes share a signature under any fixed ordering. Signatures are ordered
    rarest first, so a footer on a third of all pages does not make all of those pages candidates.
    """
    counts = (
        corpus.select(F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .count()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy("count", "signature")

    def build_prefix_index(fingerprints: DataFrame) -> DataFrame:
        size = F.size("signatures")
        with_prefix_length = fingerprints.select(
            "doc_id",
            "signatures",
            length_partition(F.col("signatures"), threshold).alias("partition"),
            (size - F.ceil(size * threshold - _EPSILON) + 1).alias("n_first"),
        )
        exploded = with_prefix_length.withColumn(
            "signature", F.explode("signatures")
        ).drop("signatures")
        with_counts = match(exploded, counts, ["signature"], "left")
        ranked = with_counts.withColumn("rank", F.row_number().over(frequency_window))
        return ranked.filter("rank <= n_first").select(
            "doc_id", "partition", "signature"
        )

    adjacent = F.explode(F.sequence(F.col("partition") - 1, F.col("partition") + 1))
    probes = (
        build_prefix_index(queries)
        .withColumnRenamed("doc_id", "query_id")
        .withColumn("partition", adjacent)
    )
    candidates = match(build_prefix_index(corpus), probes, ["partition", "signature"])
    return candidates.select("query_id", "doc_id").distinct()


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    valid_df = fingerprints.filter(F.col("doc_id").isNotNull())
    return checkpoint(
        valid_df.groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
    )
