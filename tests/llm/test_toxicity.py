"""The insults and their obfuscated spellings in this module are synthetic test data."""

import math
import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity import (
    Lexicon,
    TermMatcher,
    fit_lexicon,
    normalize_texts,
    toxicity_score,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assign_fold,
    make_df,
    make_prose,
    write_corpus,
)

INSULTS = ["dolt", "nitwit", "lout", "oaf"]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_prose(seed, 100).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


DOCS = [(i, make_prose(i) if i % 5 else make_toxic_text(i)) for i in range(300)]
LABELS = [(i, 1, int(i % 5 == 0)) for i in range(300)]


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You D0LT!!", " you dolt "),
        ("n!tw1t, $tup1d o@f$$$", " nitwit stupid oaf "),
        ("dоlt NΙTWIT ｏａｆ lo\u200but", " dolt nitwit oaf lout "),
        ("@lout\n\tété", " lout été "),
        ("", " "),
        (None, " "),
    ],
)
def test_normalizes_text(text, folded):
    assert normalize_texts(pa.array([text], pa.string())).to_pylist() == [folded]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("trash trash, TRA5H", {"trash": 3}),
        ("trashy ashtrash", {}),
        ("idiotic idiot anidiot", {"idiot*": 2}),
        ("shut\n up", {"shut up": 1}),
        ("the trash can is trash", {"trash": 1}),
        ("take out the tr4sh idiot", {"idiot*": 1}),
    ],
)
def test_matcher_handles_words_stems_phrases_and_exceptions(text, terms):
    patterns = ["trash", "idiot*", "shut up"]
    (rates,) = TermMatcher(patterns, ["trash can", "take out the trash"]).rates(
        pa.array([text])
    )
    rate_per_match = 100 / (len(text.split()) + 100)
    assert {
        patterns[index]: round(rate / rate_per_match) for index, rate in rates.items()
    } == terms


def test_match_counts_are_normalized_by_document_length(spark):
    docs = make_df(
        spark, [(1, "dolt " * 25), (2, "fine " * 19_875 + "dolt " * 25), (3, None)]
    )
    score = toxicity_score(F.col("text"), Lexicon({"dolt": 0.4}, intercept=-3))
    scores = [row[0] for row in docs.orderBy("doc_id").select(score).collect()]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in (5, -2.95, -3)]
    )


def test_fit_lexicon_handles_column_name_collisions(spark):
    docs = make_df(spark, DOCS).withColumns({"label": F.lit("own"), "toxic": F.lit(1)})
    weights = fit_lexicon(docs, make_df(spark, LABELS, "labels")).weights
    assert {term for term, weight in weights.items() if weight > 0.5} == set(INSULTS)


@pytest.mark.parametrize("exact", [True, False])
def test_lexicon_retains_insults_despite_duplicated_long_toxic_text(spark, exact):
    rng = random.Random(5)
    benign_words = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2500)
    ]
    long_text = " ".join([*benign_words, "dolt"])
    duplicates = [
        (i, long_text if exact else f"{long_text} {i}") for i in range(1000, 1150)
    ]
    labels = make_df(spark, LABELS + [(i, 1, 1) for i, _ in duplicates], "labels")
    lexicon = fit_lexicon(make_df(spark, DOCS + duplicates), labels)
    assert set(INSULTS) <= set(lexicon.weights)
    if exact:
        assert set(benign_words).isdisjoint(lexicon.weights)

    test_df = make_df(
        spark,
        [
            (i, make_prose(i) if i % 2 else make_toxic_text(i))
            for i in range(2000, 2040)
        ],
    )
    scores = (
        test_df.orderBy("doc_id")
        .select(toxicity_score(F.col("text"), lexicon))
        .collect()
    )
    assert [score >= 0.5 for (score,) in scores] == [True, False] * 20


def test_held_out_labels_do_not_leak_and_edge_cases_are_scored(spark, tmp_path):
    flipped_labels = [
        (i, 1, toxic if assign_fold(i, 5) else 1 - toxic) for i, _, toxic in LABELS
    ]
    edge_case_labels = [(i, 1, 0) for i, _ in EDGE_CASE_ROWS] + [(3, 1, None)]
    obfuscated = [(8001, "D0LT l0ut 0@f")]
    corpus_dir = write_corpus(
        tmp_path, DOCS + obfuscated + EDGE_CASE_ROWS, flipped_labels + edge_case_labels
    )
    predicted = [row.predicted for row in toxicity_scores(spark, corpus_dir).collect()]
    assert predicted == [toxic for _, _, toxic in LABELS] + [1] + [0] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("docs", [[], EDGE_CASE_ROWS])
def test_scores_default_to_one_half_without_labels(spark, tmp_path, docs):
    rows = toxicity_scores(spark, write_corpus(tmp_path, docs)).collect()
    assert [row.score for row in rows] == [0.5] * len(docs)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scored_df = toxicity_scores(spark, sample_dir).join(labels, "doc_id")
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        >= 0.95
    )
