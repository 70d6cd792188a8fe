import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sample_labelled_documents, read_table
from tallyhouse.llm.lasso import SparseFeature, fit_lasso, probability
from tallyhouse.llm.quality import fit_quality, filter_by_quality, text_statistics
from tallyhouse.llm.queries import quality_scores
from tallyhouse.llm.rules import fit_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assign_fold,
    make_df,
    make_junk_text,
    make_prose,
    write_corpus,
)

DOCS = [(i, make_prose(i, 20 + i) if i % 4 else make_junk_text(i)) for i in range(240)]
LABELS = [(i, int(i % 4 > 0), 0) for i in range(240)]


def test_text_statistics_match_hand_computed_values(spark):
    docs = make_df(spark, [(1, "Go go go, 42!\nend\nend"), (2, None), (3, "")]).orderBy(
        "doc_id"
    )
    stats, null_stats, empty_stats = [
        row[0] for row in docs.select(text_statistics(F.col("text"))).collect()
    ]
    assert (stats.n_words, stats.words_per_line, stats.echoed_word_share) == (
        6,
        2,
        1 / 6,
    )
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (
        1 / 21,
        2 / 21,
        1 / 21,
    )
    assert stats.distinct_line_share == 2 / 3
    assert set(null_stats) == set(empty_stats) == {0}


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8, 400))
    labels = (rng.random(400) < probability(2 * features[0] - features[1])).astype(int)
    intercept, weights = fit_lasso(
        [SparseFeature(np.arange(400), v) for v in features], labels, l1=20
    )
    gradient = features @ (probability(intercept + weights @ features) - labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-20, 20], abs=0.05)
    assert np.abs(gradient[2:]).max() <= 20


def test_rules_learn_conjunction_and_spark_scores_match_numpy(spark):
    sample = dict(zip("abc", np.random.default_rng(2).random((3, 600))))
    labels = ((sample["a"] > 0.5) & (sample["b"] <= 0.3)).astype(int)
    model = fit_rules(sample, labels)
    margins = model.intercept + sum(
        weight * np.all([condition.holds(sample) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    df = spark.createDataFrame(
        np.transpose(list(sample.values())).tolist(), list(sample)
    )
    scores = [row[0] for row in df.select(model.score(F.struct(*sample))).collect()]
    assert scores == pytest.approx(probability(margins))
    assert ((margins > 0) == labels).all()
    assert len(model.weights) <= 10 and " and " in str(model)


def test_query_ignores_held_out_labels_and_handles_edge_cases(spark, tmp_path):
    flipped_labels = [
        (i, 1 - label if assign_fold(i, 3) == 1 else label) for i, label, _ in LABELS
    ]
    edge_case_labels = [(9001, None), (None, 1), (9006, 1), (9006, 1), (777, 0)]
    corpus_dir = write_corpus(
        tmp_path, DOCS + EDGE_CASE_ROWS, flipped_labels + edge_case_labels
    )
    rows = quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(DOCS + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert [(row.held_out, row.predicted) for row in rows[:240]] == [
        (assign_fold(i, 3) == 1, label) for i, label, _ in LABELS
    ]


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    labels = make_df(spark, LABELS * 2, "labels")
    assert (
        sample_labelled_documents(
            make_df(spark, DOCS * 3), labels, "quality", 50
        ).count()
        == 50
    )


def test_filter_preserves_duplicates_and_conflicting_columns_without_python_udfs(spark):
    docs = make_df(spark, DOCS * 2).withColumns(
        {"score": F.lit("own"), "label": F.lit(-1)}
    )
    filtered = filter_by_quality(
        docs, fit_quality(docs, make_df(spark, LABELS, "labels"))
    )
    assert sorted(filtered.collect()) == sorted(docs.filter("doc_id % 4 > 0").collect())
    assert "Python" not in filtered._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("docs", [[], EDGE_CASE_ROWS])
def test_scores_default_to_one_half_without_labels(spark, tmp_path, docs):
    rows = quality_scores(spark, write_corpus(tmp_path, docs)).collect()
    assert [row.score for row in rows] == [0.5] * len(docs)


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scored = quality_scores(spark, sample_dir).join(labels, "doc_id")
    assert (
        scored.filter("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        >= 0.97
    )
