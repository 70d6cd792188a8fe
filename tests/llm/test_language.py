import math
import random
import string
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.language import fit_languages, identify_languages
from tallyhouse.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assign_fold,
    make_df,
    make_prose,
    write_corpus,
)
from tests.llm.resources import peak_shuffle_share

LANGUAGES = sorted(SYLLABLES)
DOCS = [(i, make_prose(i, 40, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(90)]


def features(word, size):
    padded = f" {word} "
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_detect_language(text, min_frequency):
    counts = defaultdict(Counter)
    for _, known, lang in DOCS:
        for word in regex.findall(r"\p{L}+", known.lower()):
            for size in range(5):
                counts[lang, size].update(features(word, size))

    min_frequency_by_size = dict.fromkeys(range(5), min_frequency)
    for (_, size), profile in counts.items():
        min_frequency_by_size[size] = min(
            min_frequency_by_size[size], min(profile.values()) / profile.total()
        )

    def score(lang, size, feature):
        frequency = counts[lang, size][feature] / counts[lang, size].total()
        return (
            math.log10(frequency / (min_frequency_by_size[size] / 10))
            if frequency
            else 0
        )

    words = regex.findall(r"\p{L}+", text.lower())
    totals = dict.fromkeys(LANGUAGES, 0)
    for word in words:
        for size in (0, 4, 3, 2, 1):
            known = [
                f
                for f in features(word, size)
                if any(score(x, size, f) for x in LANGUAGES)
            ]
            if known:
                for lang in LANGUAGES:
                    totals[lang] += sum(score(lang, size, f) for f in known) / len(
                        known
                    )
                break
    best_lang = max(totals, key=totals.get)
    return best_lang, 1 / sum(
        10 ** ((t - totals[best_lang]) / len(words) ** 0.5) for t in totals.values()
    )


@pytest.mark.parametrize("floor", [1e-6, 3e-3])
def test_backoff_matches_reference(spark, floor):
    texts = [
        "THE",
        "der und the",
        "Keitüschpfung",
        "zzqè",
        "an ein—ai",
        "qqq",
        "日本",
        "ré42ch’ie",
    ]
    profiles = fit_languages(make_df(spark, DOCS), min_frequency=floor)
    docs = make_df(spark, enumerate(texts))
    for text, prediction in zip(
        texts, identify_languages(docs, profiles).collect(), strict=True
    ):
        assert (prediction.lang, prediction.score) == pytest.approx(
            reference_detect_language(text, floor)
        ), text


def test_rare_words_and_letters_are_recognized_in_large_corpus(spark):
    rows = [(i, "the " * 120_000, "en") for i in range(10)]
    rows += [(10, "schung ø", "en"), (11, "schungen beschung", "de")]
    profiles = fit_languages(make_df(spark, rows))
    predictions = identify_languages(
        make_df(spark, enumerate(["schung", "øøø", "schunge"])), profiles
    )
    assert [row.lang for row in predictions.collect()] == ["en", "en", "de"]
    assert "schung" not in profiles.frequent.words.to_pylist()


def test_training_and_backoff_shuffle_files_do_not_accumulate(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(12_000)]
    rows = [(i, " ".join(words[i::60]), LANGUAGES[i % 3]) for i in range(60)]

    def run_job():
        identify_languages(
            make_df(spark, rows), fit_languages(make_df(spark, rows[:12]))
        ).collect()

    assert peak_shuffle_share(spark, run_job) < 0.75


def test_query_ignores_held_out_labels_and_handles_edge_cases(spark, tmp_path):
    docs = [(i, text, lang if assign_fold(i, 5) else "xx") for i, text, lang in DOCS]
    non_alpha_docs = [(8001, "12 + 3 = 15 … 🙂"), (8002, "\u0301")]
    rows = document_languages(
        spark, write_corpus(tmp_path, docs + non_alpha_docs + EDGE_CASE_ROWS)
    ).collect()
    assert [row.lang_pred for row in rows[:90]] == [lang for _, _, lang in DOCS]
    assert [row.held_out for row in rows[:90]] == [
        assign_fold(i, 5) == 0 for i in range(90)
    ]
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert undetermined == [(i, 0) for i in (8001, 8002, 9001, 9002, 9003, None)]
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("docs", [[], EDGE_CASE_ROWS])
def test_predicts_undetermined_without_language_labels(spark, tmp_path, docs):
    rows = document_languages(spark, write_corpus(tmp_path, docs)).collect()
    assert [row.lang_pred for row in rows] == ["und"] * len(docs)


def test_fit_handles_edge_cases_and_conflicting_columns(spark):
    conflicting_columns = {
        name: F.lit("own") for name in ("lang", "unit", "count", "size")
    }
    assert fit_languages(
        make_df(spark, EDGE_CASE_ROWS).withColumns(conflicting_columns)
    ).languages == ["own"]


def test_fit_raises_when_profiles_exceed_max_entries(spark):
    with pytest.raises(ValueError, match="min_frequency"):
        fit_languages(make_df(spark, DOCS), max_entries=100)


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
