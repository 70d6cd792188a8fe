import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.ppm import fit_ppm
from tallyhouse.llm.queries import language_model_scores
from tallyhouse.llm.scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_words,
    assign_fold,
    make_df,
    make_junk_text,
    make_prose,
    write_corpus,
)

BOUNDARY = 256


class ReferencePpm:
    """Reference PPM model (escape method C with exclusion) that scores one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text):
        symbols = (*[BOUNDARY] * self.order, *(text or "").encode(), BOUNDARY)
        return [
            (symbols[start : start + self.order], s)
            for start, s in enumerate(symbols[self.order :])
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.followers[context[start:]].items()
                if s not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded.update(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.steps(text))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def test_reference_probabilities_sum_to_one():
    model = ReferencePpm([make_prose(1), make_prose(2)], 3)
    for context in (tuple(b"the"), tuple(b"?he"), tuple(b"???")):
        assert sum(model.probability(context, s) for s in range(257)) == pytest.approx(
            1
        )


@pytest.mark.parametrize("order, max_shipped", [(0, 5), (2, 0), (5, 300)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, max_shipped
):
    training = [make_prose(i, 60, "fr") for i in range(12)] + [None]
    texts = [
        training[0],
        make_prose(99, 60, "fr"),
        make_prose(1, 30, "de"),
        make_junk_text(1),
        "",
        None,
        "日",
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("unit", "count", "_row", "model")
    }
    model = fit_ppm(
        make_df(spark, enumerate(training)).withColumns(conflicting_columns), order
    )
    docs = make_df(spark, enumerate(texts)).withColumns(conflicting_columns)
    rows = sorted(score_documents(docs, {"model": model}, max_shipped).collect())
    expected = map(ReferencePpm(training, order).score, texts)
    assert [row.model.log_prob for row in rows] == pytest.approx(list(expected))


@pytest.mark.parametrize(
    "docs",
    [
        [(i, make_prose(i, 40)) for i in range(50)] + EDGE_CASE_ROWS,
        [(None, "never learned")],
        [],
    ],
)
def test_query_matches_reference_models(spark, tmp_path, docs):
    training = [text for i, text in docs if i is not None and assign_fold(i, 10)]
    counts = Counter(token for text in training for token in [*ascii_words(text), None])
    ppm, expected = ReferencePpm(training, 4), []
    for i, text in docs:
        token_counts = [counts[token] for token in [*ascii_words(text), None]]
        unigram_score = sum(
            math.log10((n + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        sizes = len(token_counts), sum(map(bool, token_counts)), counts.total()
        expected.append(
            (
                i,
                i is None or not assign_fold(i, 10),
                *sizes,
                unigram_score,
                ppm.score(text),
            )
        )

    def normalize_rows(rows):
        return sorted((row[:7] for row in rows), key=lambda row: (str(row[0]), row[2]))

    actual = language_model_scores(spark, write_corpus(tmp_path, docs)).collect()
    assert normalize_rows(actual) == [
        pytest.approx(row) for row in normalize_rows(expected)
    ]
