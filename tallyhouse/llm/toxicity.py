"""Toxicity scoring with a weighted lexicon.

Texts are normalized so that homoglyphs and leetspeak cannot obfuscate a term. A single Aho-Corasick
pass finds all terms and exception phrases, and the term weights are summed and divided by the
text's length. A lexicon can be written by hand or learned from labelled documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.llm.arrays import (
    TextUnits,
    strings_from_offsets,
    map_text_batches,
    split_words,
    get_text_buffers,
)
from tallyhouse.llm.corpus import sample_labelled_documents
from tallyhouse.llm.counting import count_units
from tallyhouse.llm.lasso import SparseFeature, fit_lasso, logistic
from tallyhouse.storage.workspace import staged

# Benign phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВΒ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НһΗ",
    "i": "ІіΙι",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Ν",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"0134578@$!", b"oieastbasi")

_HOMOGLYPH_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_INVISIBLE = r"\p{Cf}+"
# Symbols count as letters only inside a word, except that "$" may also start one.
_WORD_BREAK = r"[@$!]*(?:[^\p{L}\p{M}\p{N}@$!][@$!]*)*[^\p{L}\p{M}\p{N}@$!][@!]*"

# Added to each text's word count when computing hits per 100 words. Without smoothing, a single hit
# in a very short text would outweigh anything that a long text can contain.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum distinct words per stem, so that one insult does not flag every word with its prefix.
_MIN_WORDS_PER_STEM = 3
_MIN_TOXIC_SHARE = 0.6


@dataclass(frozen=True)
class Lexicon:
    """A logistic toxicity model over weighted terms.

    The log-odds are `intercept` plus each term's weight times its hits per 100 words. A term is a
    word or phrase; a trailing `*` makes it a prefix match.
    """

    weights: Mapping[str, float]
    intercept: float
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace homoglyphs and leetspeak, and put single spaces around each word."""
    normalized = [
        unicodedata.normalize("NFKC", f" {text or ''} ") for text in texts.to_pylist()
    ]
    has_cyrillic_or_greek = pc.match_substring_regex(
        pa.array(normalized, pa.string()), r"[\p{Cyrillic}\p{Greek}]"
    )
    for index in np.flatnonzero(has_cyrillic_or_greek):
        normalized[index] = (
            normalized[index]
            .translate(_HOMOGLYPH_TO_LATIN)
            .lower()
            .translate(_HOMOGLYPH_TO_LATIN)
        )
    visible = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _INVISIBLE, ""
    )
    data, offsets = get_text_buffers(
        pc.replace_substring_regex(pc.utf8_lower(visible), _WORD_BREAK, " ")
    )
    translated = data.tobytes().translate(_LEETSPEAK_TABLE)
    return strings_from_offsets(np.frombuffer(translated, np.uint8), offsets[:-1])


class TermMatcher:
    """Finds terms in texts, ignoring matches inside an exception phrase."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        terms = list(terms)
        entries = [*terms, *exceptions]
        self._n_terms = len(terms)
        self._automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(
            normalize_texts(pa.array(entries, pa.string())).to_pylist()
        ):
            pattern = pattern[:-1] if entries[index].endswith("*") else pattern
            if pattern.strip():
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def rates(self, texts: pa.Array) -> list[dict[int, float]]:
        """Return one mapping per text from matched term index to smoothed hits per 100 words."""
        rates = []
        for text in normalize_texts(texts).to_pylist():
            rate_per_hit = 100 / (text.count(" ") - 1 + _SMOOTHING_WORDS)
            rates.append(
                {
                    term: n * rate_per_hit
                    for term, n in Counter(self._hits(text)).items()
                }
            )
        return rates

    def _hits(self, text: str) -> Iterable[int]:
        raw_matches = self._automaton.iter(text) if len(self._automaton) else ()
        matches = [(end - length, end, index) for end, (index, length) in raw_matches]
        exception_end = -1
        for _, end, index in sorted(matches, key=lambda match: (match[0], -match[1])):
            if index >= self._n_terms:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield index


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic, scoring the full text without truncation.

    A null or empty text is scored on the intercept alone. Identical texts get identical scores.
    """
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
    score_batch = partial(_sum_weighted_rates, matcher, list(lexicon.weights.values()))
    return logistic(lexicon.intercept + map_text_batches(text, score_batch, "double"))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    l1: float = 0.1,
    l2: float = 0.01,
) -> Lexicon:
    """Fit a lexicon on at most `max_rows` documents labelled 0 or 1 in `labels`.

    Spark selects words and stems associated with toxicity from the deduplicated texts, and their
    weights are then fitted jointly. See `sample_labelled_documents` for null and duplicate handling.
    With only one class the lexicon is empty, and with no labels every text scores 0.5.
    """
    with staged(sample_labelled_documents(docs, labels, label_col, max_rows)) as sample:
        terms = _find_candidate_terms(sample)
        compute_rates = partial(_compute_term_rates, TermMatcher(terms, exceptions))
        rates = map_text_batches(F.col("text"), compute_rates, "map<int,double>").alias(
            "rates"
        )
        table = sample.select("doc_id", "label", rates).toArrow().sort_by("doc_id")

    rate_maps = table["rates"].combine_chunks()
    row_indices = np.repeat(np.arange(len(rate_maps)), np.diff(rate_maps.offsets))
    term_indices, values = rate_maps.keys.to_numpy(), rate_maps.items.to_numpy()
    term_order = np.argsort(term_indices, kind="stable")
    row_indices, values = row_indices[term_order], values[term_order]
    offsets = np.append(0, np.bincount(term_indices, minlength=len(terms)).cumsum())
    features = [
        SparseFeature(row_indices[start:end], values[start:end])
        for start, end in pairwise(offsets)
    ]
    intercept, weights = fit_lasso(
        features, table["label"].to_numpy(), l1, l2, lowest=0
    )
    return Lexicon(
        {t: w for t, w in zip(terms, weights.tolist()) if w}, intercept, exceptions
    )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return all terms found mostly in toxic texts, ranked by a lower bound on their toxic share."""
    # Duplicates add no evidence and would make every rare word in a toxic text look predictive.
    texts = sample.select("text", "label").distinct()
    word_counts = count_units(texts, _distinct_words, StringType(), ["label"])
    stems = [
        F.when(
            F.length("unit") >= length,
            F.concat(F.left("unit", F.lit(length)), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", F.explode(F.array("unit", *stems))).dropna(
        subset=["term"]
    )
    n_total = F.sum("count")
    n_toxic = F.sum(F.col("count") * F.col("label"))
    shares = terms.groupBy("term").agg(
        ((n_toxic - F.sqrt(n_total) / 2) / n_total).alias("share"),
        F.sum("label").alias("n_words"),
    )
    has_min_support = ~F.col("term").endswith("*") | (
        F.col("n_words") >= _MIN_WORDS_PER_STEM
    )
    candidates = shares.filter(has_min_support & (F.col("share") >= _MIN_TOXIC_SHARE))
    ranked = candidates.toArrow().sort_by(
        [("share", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_pylist()


def _distinct_words(texts: pa.Array) -> TextUnits:
    words = split_words(normalize_texts(texts))
    pairs = pa.table({"word": words.values, "owner": words.owners})
    distinct = pairs.group_by(["word", "owner"], use_threads=False).aggregate([])
    return TextUnits(distinct["word"].combine_chunks(), distinct["owner"].to_numpy())


def _compute_term_rates(matcher: TermMatcher, texts: pa.Array) -> pa.Array:
    return pa.array(matcher.rates(texts), pa.map_(pa.int32(), pa.float64()))


def _sum_weighted_rates(
    matcher: TermMatcher, weights: Sequence[float], texts: pa.Array
) -> pa.Array:
    sums = [
        sum(weights[t] * rate for t, rate in rates.items())
        for rates in matcher.rates(texts)
    ]
    return pa.array(sums, pa.float64())
