"""A quality classifier based on a sparse rule ensemble over document-level text statistics.

Only the statistics of a bounded labelled sample are collected to the driver. Scoring is a single
Spark expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once
from tallyhouse.llm.corpus import sample_labelled_documents, coalesce_empty
from tallyhouse.llm.rules import RuleEnsemble, fit_rules

_PUNCTUATION = r"[.,;:?]"
_SYMBOL = r"""[^a-z\s\p{L}\p{M}\p{N}.,;:?'"()-]"""


def text_statistics(text: Column) -> Column:
    """Return a struct of numeric text features. All are 0 for a null or empty text."""

    def compute_features(parsed: Column) -> Column:
        full_text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]
        n_chars = parsed["n_chars"]
        n_words = F.size(words)
        n_lines = F.size(lines)
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        short_words = F.filter(words, lambda word: F.length(word) <= 3)
        features = {
            "n_words": n_words,
            "chars_per_word": _safe_divide(n_chars, n_words),
            "words_per_line": _safe_divide(n_words, n_lines),
            "short_word_share": _safe_divide(F.size(short_words), n_words),
            "echoed_word_share": _safe_divide(F.size(consecutive_repeats), n_words),
            # Unlike the raw type-token ratio, the log ratio barely decreases with text length.
            "word_variety": _safe_divide(
                F.log1p(F.size(F.array_distinct(words))), F.log1p(n_words)
            ),
            "distinct_line_share": _safe_divide(
                F.size(F.array_distinct(lines)), n_lines
            ),
            "punctuation_per_word": _safe_divide(
                F.regexp_count(full_text, F.lit(_PUNCTUATION)), n_words
            ),
            "capital_share": _safe_divide(
                F.regexp_count(full_text, F.lit(r"\p{Lu}")), n_chars
            ),
            "digit_share": _safe_divide(
                F.regexp_count(full_text, F.lit(r"\d")), n_chars
            ),
            "symbol_share": _safe_divide(
                F.regexp_count(full_text, F.lit(_SYMBOL)), n_chars
            ),
        }
        return F.struct(
            *[value.cast("double").alias(name) for name, value in features.items()]
        )

    text = coalesce_empty(text)
    parsed = F.struct(
        text.alias("text"),
        F.length(text).alias("n_chars"),
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    return bind_once(parsed, compute_features)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_rows` documents labelled 0 or 1 in `labels`.

    See `sample_labelled_documents` for null and duplicate handling. A single-class sample produces
    no rules, and with no labels at all every text scores 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, max_rows)
    features_df = sample_df.select(
        "doc_id", "label", F.inline(F.array(text_statistics(F.col("text"))))
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in table.column_names[2:]}
    return fit_rules(features, table["label"].to_numpy())


def quality_score(text: Column, model: RuleEnsemble) -> Column:
    """Return the probability that a text is high quality. Long texts are not truncated.

    Null is treated as empty and scored like any other text. Identical texts get the same score.
    """
    return model.score(text_statistics(text))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving duplicates and all columns.

    Only `text` is used, so other columns may be null. Empty input returns an empty DataFrame.
    """
    return docs.filter(quality_score(F.col("text"), model) >= threshold)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
