"""Language identification by word-first backoff (Jauhiainen et al., "HeLI", 2016).

A word seen in any language during training is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word backs off to the longest character n-grams for which the model has at
least one match, down to single characters.

Frequent words are looked up in a size-limited table shipped with each task. All other words, and
the n-grams of OOV words, are joined against the full model, so no feature is pruned.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.llm.arrays import (
    TextUnits,
    group_by_parent,
    map_text_batches,
    concat_ranges,
    split_words,
    to_struct_array,
)
from tallyhouse.llm.counting import count_units
from tallyhouse.operators.joins import match
from tallyhouse.storage.workspace import checkpoint, checkpoint_and_free_shuffle

UNDETERMINED = "und"

_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_OTHER_NON_LETTERS = r"[^\p{L}\p{M}\x00-\x7f]+"
# A feature's `size` is its n-gram length, or this sentinel for a whole word.
_WORD_FEATURE_SIZE = 0
# Scores are quantized to this step so that their sums are exact and independent of row order.
_SCORE_STEP = 2.0**-28
_LOOKUP_SCHEMA = (
    "struct<lettered:boolean,n_words:long,totals:array<double>,rest:array<string>>"
)


@dataclass(frozen=True)
class WordScores:
    """Sparse word-by-language score matrix. A word scores 0 in languages where it was not seen."""

    words: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    scores: np.ndarray

    def look_up(
        self, words: pa.Array, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words found and a dense score matrix with one row per language."""
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(word_ids >= 0)
        n_entries = (
            self.offsets[word_ids[matched_indices] + 1]
            - self.offsets[word_ids[matched_indices]]
        )
        entry_indices = concat_ranges(
            self.offsets[word_ids[matched_indices]], n_entries
        )
        scores = np.zeros((n_languages, len(words)))
        scores[self.languages[entry_indices], np.repeat(matched_indices, n_entries)] = (
            self.scores[entry_indices]
        )
        return word_ids >= 0, scores


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: the sorted languages, all features, and the frequent-word lookup table.

    `features` has a map of `scores` by language for each `size` and `feature` seen in training.
    """

    languages: Sequence[str]
    max_gram: int
    features: DataFrame
    frequent: WordScores


def fit_languages(
    docs: DataFrame,
    max_gram: int = 4,
    min_frequency: float = 1e-6,
    max_entries: int = 10_000_000,
) -> LanguageProfiles:
    """Fit profiles on the full `text` of every row with a non-null `lang`, including duplicates.

    All features are retained, however rare. A feature missing from a language is smoothed to one
    tenth of the lower of `min_frequency` and the frequency of the rarest feature of its size. Words
    with a relative frequency of at least `min_frequency` in any language go into the lookup table
    shipped to the tasks. Raises `ValueError` if that table has more than `max_entries` scores.
    Null texts and other columns are ignored, and empty input produces no languages.
    """
    labelled_df = docs.filter(F.col("lang").isNotNull())
    word_counts_df = count_units(
        labelled_df, _split_alphabetic_words, StringType(), ["lang"]
    )
    feature_counts_df = checkpoint_and_free_shuffle(
        _count_features(word_counts_df, max_gram)
    )
    exploded_df = feature_counts_df.select(
        "size", F.explode("counts").alias("lang", "count")
    )
    # One row per language and size.
    aggregates = F.sum("count").alias("total"), F.min("count").alias("fewest")
    totals_df = checkpoint(exploded_df.groupBy("lang", "size").agg(*aggregates))
    languages = sorted(
        row.lang for row in totals_df.select("lang").distinct().collect()
    )
    features_df = _score_features(feature_counts_df, totals_df, min_frequency)

    frequent_df = features_df.filter(
        (F.col("size") == _WORD_FEATURE_SIZE) & (F.col("top") >= min_frequency)
    )
    lookup_df = frequent_df.select(
        "feature", F.explode("scores").alias("lang", "score")
    )
    if (n_entries := lookup_df.count()) > max_entries:
        raise ValueError(
            f"The frequent words have {n_entries} entries; raise min_frequency"
        )
    word_scores = _build_word_scores(lookup_df.toArrow().sort_by("feature"), languages)
    return LanguageProfiles(languages, max_gram, features_df.drop("top"), word_scores)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, the most likely `lang` and a 0-1 confidence `score` per row, in input order.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties, such as when no feature matches, resolve to the first language in sort order.
    Identical texts get identical results, and long texts are not truncated. IDs may be null or
    duplicated, and other columns are ignored.
    """
    languages = profiles.languages
    undetermined = F.lit(UNDETERMINED)
    if not languages:
        return docs.select(
            "doc_id", undetermined.alias("lang"), F.lit(0.0).alias("score")
        )

    lookup = map_text_batches(
        F.col("text"),
        partial(_score_frequent_words, profiles.frequent, languages),
        _LOOKUP_SCHEMA,
    )
    lookup_results_df = docs.select("doc_id", lookup.alias("found"))
    row_id = F.monotonically_increasing_id().alias("row")
    partial_df = checkpoint(lookup_results_df.select("doc_id", "found.*", row_id))

    rare_words_df = partial_df.select("row", F.explode("rest").alias("unit"))
    rare_scores_df = match(
        rare_words_df,
        _score_words(rare_words_df.select("unit").distinct(), profiles),
        ["unit"],
    )
    sums = F.array(*[F.sum(F.col("scores")[index]) for index in range(len(languages))])
    joined_df = partial_df.drop("rest").join(
        rare_scores_df.groupBy("row").agg(sums.alias("more")), "row", "left"
    )

    # Words are far from independent, so evidence grows only with the square root of the word count.
    sqrt_n_words = F.sqrt(F.greatest("n_words", F.lit(1)))
    evidence = F.zip_with(
        "totals",
        F.coalesce("more", F.array()),
        lambda frequent, rare: (frequent + F.zeroifnull(rare)) / sqrt_n_words,
    )
    evidence_df = joined_df.withColumn("evidence", evidence).withColumn(
        "most", F.array_max("evidence")
    )
    max_evidence = F.col("most")
    has_letters = F.col("lettered")
    best_lang = F.element_at(
        F.lit(list(languages)), F.array_position("evidence", max_evidence).cast("int")
    )
    normalizer = F.aggregate(
        "evidence", F.lit(0.0), lambda acc, x: acc + F.pow(10.0, x - max_evidence)
    )
    return evidence_df.orderBy("row").select(
        "doc_id",
        F.when(has_letters, best_lang).otherwise(undetermined).alias("lang"),
        F.when(has_letters, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def _split_alphabetic_words(texts: pa.Array) -> TextUnits:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_NON_LETTERS, " "
    )
    return split_words(normalized, _ASCII_NON_LETTERS)


def _count_features(word_counts_df: DataFrame, max_gram: int) -> DataFrame:
    """Return one row per word or n-gram, with a map of its `counts` by language."""
    features_df = _extract_features(
        _explode_feature_sizes(word_counts_df, _WORD_FEATURE_SIZE, max_gram)
    )
    counts_df = features_df.groupBy("lang", "size", "feature").agg(
        F.sum("count").alias("count")
    )
    return counts_df.groupBy("size", "feature").agg(
        _collect_language_map("count").alias("counts")
    )


def _score_features(
    feature_counts_df: DataFrame, totals_df: DataFrame, min_frequency: float
) -> DataFrame:
    """Compute each feature's `scores` and its highest relative frequency in any language (`top`).

    Frequencies are relative to all features of the same language and size.
    """
    min_observed_freq = F.min(F.col("fewest") / F.col("total"))
    unseen_freq = (F.least(min_observed_freq, F.lit(min_frequency)) / 10).alias(
        "lacking"
    )
    size_stats_df = totals_df.groupBy("size").agg(
        _collect_language_map("total").alias("totals"), unseen_freq
    )
    frequencies = F.transform_values(
        "counts", lambda lang, n: n / F.element_at("totals", lang)
    )
    scores = F.transform_values(
        frequencies, lambda _, freq: _quantize_score(F.log10(freq / F.col("lacking")))
    )
    max_freq = F.array_max(F.map_values(frequencies)).alias("top")
    joined_df = feature_counts_df.join(F.broadcast(size_stats_df), "size")
    return joined_df.select("size", "feature", scores.alias("scores"), max_freq)


def _collect_language_map(value_col: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("lang", value_col)))


def _explode_feature_sizes(
    words_df: DataFrame, min_size: int, max_size: int
) -> DataFrame:
    """Explode each word into one row per feature `size`, keeping rows where `n_features` > 0."""
    size = F.col("size")
    exploded_df = words_df.select(
        "*",
        F.split(F.concat(F.lit(" "), "unit", F.lit(" ")), "").alias("letters"),
    ).withColumn(
        "size", F.explode(F.lit(list(range(min_size, max_size + 1))).cast("array<int>"))
    )
    n_features = F.when(size == _WORD_FEATURE_SIZE, 1).otherwise(
        F.size("letters") - size + 1
    )
    return exploded_df.withColumn("n_features", n_features).filter(
        F.col("n_features") > 0
    )


def _extract_features(word_sizes_df: DataFrame) -> DataFrame:
    """Return one row per `feature`: the word itself, or an n-gram of the space-padded word."""
    positions_df = word_sizes_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "n_features"))
    )
    ngram = F.concat_ws("", F.slice("letters", "first", "size"))
    feature = F.when(F.col("size") == _WORD_FEATURE_SIZE, F.col("unit")).otherwise(
        ngram
    )
    return positions_df.withColumn("feature", feature)


def _quantize_score(score: Column) -> Column:
    return F.rint(score / _SCORE_STEP) * _SCORE_STEP


def _build_word_scores(entries: pa.Table, languages: Sequence[str]) -> WordScores:
    words = entries["feature"].combine_chunks().dictionary_encode()
    offsets = np.append(0, np.bincount(words.indices.to_numpy()).cumsum())
    lang_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return WordScores(
        words.dictionary, offsets, lang_indices, entries["score"].to_numpy()
    )


def _score_frequent_words(
    frequent: WordScores, languages: Sequence[str], texts: pa.Array
) -> pa.Array:
    """Sum each text's frequent-word scores by language in `totals`; list other words in `rest`."""
    words, doc_indices = _split_alphabetic_words(texts)
    encoded = words.dictionary_encode()
    is_frequent, scores = frequent.look_up(encoded.dictionary, len(languages))
    word_ids = encoded.indices.to_numpy()
    totals = np.array(
        [
            np.bincount(doc_indices, lang_scores[word_ids], len(texts))
            for lang_scores in scores
        ],
        float,
    )
    rare_indices = np.flatnonzero(~is_frequent[word_ids])
    return to_struct_array(
        lettered=pc.match_substring_regex(texts, r"\p{L}").fill_null(False),
        n_words=np.bincount(doc_indices, minlength=len(texts)),
        totals=pa.array(list(totals.T), pa.list_(pa.float64())),
        rest=group_by_parent(
            words.take(rare_indices), doc_indices[rare_indices], len(texts)
        ),
    )


def _score_words(words_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return an array of `scores` for each distinct `unit`, using n-gram backoff for OOV words."""
    scores = [
        F.zeroifnull(F.try_element_at("scores", F.lit(lang)))
        for lang in profiles.languages
    ]
    is_word = F.col("size") == _WORD_FEATURE_SIZE
    is_oov = F.col("scores").isNull()
    vocabulary_df = profiles.features.filter(is_word).select(
        F.col("feature").alias("unit"), "scores"
    )
    # Key n-grams by a word ID to avoid copying a very long word once per character.
    word_id = F.when(is_oov, F.monotonically_increasing_id())
    joined_df = checkpoint_and_free_shuffle(
        words_df.join(vocabulary_df, "unit", "left").withColumn("word", word_id)
    )

    oov_df = joined_df.filter(is_oov)
    ngrams_df = _extract_features(_explode_feature_sizes(oov_df, 1, profiles.max_gram))
    join_keys = ["size", "feature"]
    matched_df = match(
        ngrams_df.select("word", *join_keys),
        profiles.features.filter(~is_word),
        join_keys,
    )
    mean_scores = F.array(*[_quantize_score(F.avg(score)) for score in scores])
    by_size_df = matched_df.groupBy("word", "size").agg(mean_scores.alias("means"))
    longest_df = by_size_df.groupBy("word").agg(
        F.max_by("means", "size").alias("means")
    )
    backoff_scores = F.coalesce("means", F.array(*scores)).alias("scores")
    backoff_df = checkpoint_and_free_shuffle(
        oov_df.join(longest_df, "word", "left").select("unit", backoff_scores)
    )
    in_vocabulary_df = joined_df.filter(~is_oov).select(
        "unit", F.array(*scores).alias("scores")
    )
    return in_vocabulary_df.unionByName(backoff_df)
