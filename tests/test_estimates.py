"""Test sketches against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.model import SALES_ORDER
from tallyhouse.models.categories import suggest_categories
from tallyhouse.models.closing import score_close_probability
from tallyhouse.models.forecast import backtest
from tallyhouse.models.segments import demand_segments
from tallyhouse.operators.flatten import FlatTables
from tallyhouse.plans.sketches import heavy_items
from tallyhouse.queries.statements import statement
from tallyhouse.sources.tables import DataFolder
from tests.building import day, document, make_df, make_line, update
from tests.comparing import assert_same_rows, run_duckdb, duckdb_rows

ITEMS_SCHEMA = "id long, name string, category string"


def parametrize_datasets(name):
    return pytest.mark.parametrize("name, kind", [(name, "sample"), (name, "awkward")])


@parametrize_datasets("approx_distinct_items")
def test_approx_distinct_counts_are_within_five_percent(outcome):
    exact_rows = duckdb_rows(
        outcome.data_dir,
        """SELECT department, month, count(*), count(DISTINCT id)
           FROM sale_lines WHERE id IS NOT NULL GROUP BY department, ROLLUP (month)""",
    )
    assert_same_rows([row[:3] for row in outcome.rows], [row[:3] for row in exact_rows])
    exact_counts = {row[:2]: row[3] for row in exact_rows}
    for row in outcome.rows:
        assert row.n_items == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


@parametrize_datasets("approx_backlog_quantiles")
def test_approx_quantiles_are_observed_values_within_rank_error(outcome):
    amounts = dict(
        duckdb_rows(
            outcome.data_dir,
            """SELECT department, list(unshipped::TEXT::DOUBLE ORDER BY unshipped) FROM pulled_docs
               WHERE entity = 'salesorder' AND is_open AND unshipped IS NOT NULL GROUP BY 1""",
        )
    )
    assert_same_rows(
        [row[:2] for row in outcome.rows], [(k, len(v)) for k, v in amounts.items()]
    )
    for row in outcome.rows:
        values, n = amounts[row.department], row.n_orders
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


@parametrize_datasets("approx_heavy_items")
def test_finds_all_heavy_hitters_and_excludes_infrequent_items(outcome):
    heavy_hitters = {row[:2]: row for row in outcome.rows}
    exact_rows = duckdb_rows(
        outcome.data_dir,
        """SELECT entity, id, count(*), sum(count(*)) OVER (PARTITION BY entity)
           FROM pulled_lines WHERE id IS NOT NULL GROUP BY entity, id""",
    )
    for entity, item_id, n_lines, total in exact_rows:
        if row := heavy_hitters.pop((entity, item_id), None):
            assert n_lines >= 0.004 * total and row.total_lines == total
            assert abs(row.n_lines - n_lines) <= 0.001 * total
        else:
            assert n_lines < 0.005 * total
    assert not heavy_hitters


def test_classifies_borderline_items_when_cardinality_exceeds_sketch_capacity(spark):
    line_number = F.col("id") % 10_000
    item_id = (
        F.when(line_number < 50, -1).when(line_number < 89, -2).otherwise(F.col("id"))
    )
    lines = spark.range(400_000).select(item_id.alias("id"))
    heavy_hitters = heavy_items(FlatTables(lambda _: lines)).collect()
    assert [(row.item_id, row.total_lines) for row in heavy_hitters] == [
        (-1, 400_000)
    ] * 3
    assert all(row.n_lines == pytest.approx(2000, abs=400) for row in heavy_hitters)


@parametrize_datasets("units_sold_forecast")
def test_forecast_beats_seasonal_naive_baseline(outcome, kind):
    rows = run_duckdb(outcome.data_dir, statement("units_sold_by_category"))[1]
    series = {(category, date): value or 0 for date, category, value in rows}
    cutoff = max(date for _, date in series) - timedelta(28)
    keys = {
        (c, cutoff + timedelta(horizon))
        for c, d in series
        if d <= cutoff
        for horizon in range(1, 29)
    }
    assert_same_rows(
        [row[:3] for row in outcome.rows], [(*k, series.get(k, 0)) for k in keys]
    )
    assert all(row.forecast >= 0 for row in outcome.rows)

    def predict_seasonal_naive(row):
        return series.get(
            (row.category, cutoff - timedelta((cutoff - row.date).days % 7)), 0
        )

    if kind == "sample":
        error = sum(abs(row.forecast - row.actual) for row in outcome.rows)
        assert error < sum(
            abs(predict_seasonal_naive(row) - row.actual) for row in outcome.rows
        )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_holdout(spark):
    history = [(None, day(n), 900.0 if n == 50 else float(n % 7)) for n in range(1, 57)]
    holdout = [
        (category, day(n), 1e6) for n in range(57, 85) for category in (None, "new")
    ]
    result = backtest(
        make_df(spark, "category string, date date, value double", history + holdout)
    )
    assert_same_rows(result, [(None, day(n), 1e6, n % 7) for n in range(57, 85)])


@parametrize_datasets("item_category_suggestions")
def test_category_suggestion_accuracy_on_held_out_items(outcome, kind):
    named_items = duckdb_rows(
        outcome.data_dir, "SELECT DISTINCT * FROM catalog_rows WHERE name <> ''"
    )
    assert_same_rows([row[:3] for row in outcome.rows], named_items)
    labelled = [row for row in outcome.rows if row.category not in (None, "Not Set")]
    assert {row.suggested for row in outcome.rows} <= {row.category for row in labelled}
    assert all(0 <= row.confidence <= 1 for row in outcome.rows)
    if kind == "sample":
        assert np.mean([row.suggested == row.category for row in labelled]) >= 0.6


def test_item_label_does_not_leak_into_its_own_suggestion(spark):
    rows = [(1, "oak pod", "PODS"), (1, "oak pod xl", "PODS"), (2, "oak pod", "PANELS")]
    two_items_df = suggest_categories(make_df(spark, ITEMS_SCHEMA, rows))
    assert_same_rows(
        two_items_df.select("id", "suggested"),
        [(1, "PANELS"), (1, "PANELS"), (2, "PODS")],
    )
    single_item_df = suggest_categories(make_df(spark, ITEMS_SCHEMA, rows[:2]))
    assert_same_rows(
        single_item_df.select("suggested", "confidence"), [(None, None)] * 2
    )


@parametrize_datasets("order_close_scores")
def test_close_scores_meet_auc_and_calibration_thresholds(outcome, kind):
    labels = duckdb_rows(
        outcome.data_dir,
        """SELECT id, id IN (SELECT id FROM current_docs WHERE entity = 'salesorder' AND closed)
           FROM salesorder_docs GROUP BY id HAVING bool_or(closed) IS NOT TRUE""",
    )
    assert_same_rows([row[:2] for row in outcome.rows], labels)
    assert all(0 <= row.score <= 1 for row in outcome.rows)
    if kind == "sample":
        open_scores = sorted(row.score for row in outcome.rows if not row.closed_later)
        closed_scores = [row.score for row in outcome.rows if row.closed_later]
        ranks = [
            (bisect_left(open_scores, s) + bisect_right(open_scores, s)) / 2
            for s in closed_scores
        ]
        assert np.mean(ranks) / len(open_scores) >= 0.75
        mean_score = np.mean([row.score for row in outcome.rows])
        assert mean_score == pytest.approx(
            len(closed_scores) / len(outcome.rows), abs=0.02
        )


def test_order_label_does_not_leak_into_its_own_score(spark):
    orders = make_df(
        spark,
        "salesorder_docs",
        [document(n, n, [make_line(1, 2)]) for n in range(1, 40)],
    )

    def score_orders(closed_ids):
        updates = [update(n, 0, document(n, closed=True)) for n in closed_ids]
        scored_df = score_close_probability(
            orders, make_df(spark, "salesorder_updates", updates)
        )
        return {row.id: row.score for row in scored_df.collect()}

    before = score_orders([2, 3])
    after = score_orders([1, 2, 3])
    assert before[1] == after[1] and before != after


@parametrize_datasets("item_demand_segments")
def test_segments_meet_explained_variance_threshold(outcome, kind):
    line_counts = defaultdict(dict)
    for item_id, quarter, n in duckdb_rows(
        outcome.data_dir,
        """SELECT id, date_trunc('quarter', date), count(*)
           FROM sale_lines WHERE id IS NOT NULL GROUP BY ALL""",
    ):
        line_counts[item_id][quarter] = n
    totals = [
        (item_id, sum(counts.values())) for item_id, counts in line_counts.items()
    ]
    assert_same_rows(
        [row[:2] for row in outcome.rows], [row for row in totals if row[1] >= 20]
    )
    segments = np.array([row.segment for row in outcome.rows])
    assert set(segments) <= set(range(5))

    if kind == "sample":
        quarters = {quarter for counts in line_counts.values() for quarter in counts}
        profiles = np.array(
            [
                [line_counts[row.item_id].get(q, 0) / row.n_lines for q in quarters]
                for row in outcome.rows
            ]
        )

        def compute_sse(points):
            return ((points - points.mean(axis=0)) ** 2).sum()

        assert sum(
            compute_sse(profiles[segments == s]) for s in set(segments)
        ) <= 0.6 * compute_sse(profiles)


def test_segments_are_independent_of_input_partitioning(spark, data_dirs, settings):
    orders = DataFolder(spark, data_dirs["sample"]).documents(SALES_ORDER)
    expected = demand_segments(FlatTables(lambda _: orders, nested=True)).collect()
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned = FlatTables(lambda _: orders.repartition(5), nested=True)
    assert_same_rows(demand_segments(repartitioned), expected)


@pytest.mark.parametrize("n_items", [1, 3])
def test_identical_profiles_share_a_segment(spark, n_items):
    orders = [document(n, 1, [make_line(n, 1)] * 20 * (n + 1)) for n in range(n_items)]
    tables = FlatTables(
        lambda _: make_df(spark, "salesorder_docs", orders), nested=True
    )
    assert_same_rows(
        demand_segments(tables), [(n, 20 * (n + 1), 0) for n in range(n_items)]
    )
