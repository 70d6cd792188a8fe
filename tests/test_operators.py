"""Test DataFrame operators against reference results from plain Python or a single window."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.model import SALES_ORDER
from tallyhouse.operators.aggregate import (
    daily_flag_count,
    daily_sum_by,
    daily_sum_unless,
)
from tallyhouse.operators.catalog import (
    filter_categories,
    join_category,
    join_listed_items,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.flatten import flatten
from tallyhouse.operators.joins import match
from tallyhouse.operators.ordering import (
    with_row_index,
    build_range_filters,
    with_running_totals,
    with_lag_and_lead,
)
from tallyhouse.operators.versions import apply_updates
from tests.building import (
    day,
    make_deletion,
    document,
    make_df,
    item,
    make_line,
    update,
)
from tests.comparing import assert_same_rows

ITEMS = [(1, "PODS"), (1, "PODS"), (1, "ASSEMBLY"), (2, "pods"), (3, None)]


@pytest.fixture
def lopsided(spark, settings):
    """Return a skewed DataFrame with about half of its rows in one group.

    Disables AQE partition coalescing so that shuffles produce multiple partitions.
    """
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (
            rng.choice([7, rng.choice([None, *range(12)])]),
            position,
            rng.choice([None, Decimal(rng.randint(-(10**15), 10**15)).scaleb(-12)]),
        )
        for position in rng.sample(range(5000), 600)
    ]
    return make_df(spark, "owner long, turn long, x decimal(38,12)", rows)


def test_flatten_preserves_null_and_duplicate_lines(spark):
    order_with_lines = document(1, lines=[make_line(5, 2), make_line(5, 2), None])
    orders = [order_with_lines, document(2), document(3, lines=None)]
    documents = make_df(spark, "salesorder_docs", orders)
    expected_lines = [(1, 5), (1, 5), (1, None)]
    assert_same_rows(
        flatten(documents, SALES_ORDER, "document_id", "id"), expected_lines
    )
    outer_df = flatten(documents, SALES_ORDER, "document_id", "id", outer=True)
    assert_same_rows(outer_df, [*expected_lines, (2, None), (3, None)])
    assert_same_rows(flatten(documents, SALES_ORDER, "date"), [(day(1),)] * 3)


def test_catalog_joins_count_duplicates_and_drop_unmatched_items(spark):
    items = make_df(spark, "id long, category string", ITEMS)
    facts = make_df(spark, "id long", [(1,), (2,), (3,), (9,), (None,)])
    expected = [(1, "PODS", 2), (1, "ASSEMBLY", 1), (2, "pods", 1), (3, None, 1)]
    assert_same_rows(join_category(facts, items), expected)
    assert_same_rows(join_listed_items(facts, items, ["PODS", "ASSEMBLY"]), [(1, 3)])
    assert filter_categories(items, []).isEmpty()


def test_daily_sums_preserve_zero_totals_and_null_groups(spark):
    rows = [(day(1), None, 1), (day(1), "a", 1), (day(2), "a", 0), (None, "a", 1)]
    facts = make_df(spark, "date date, kind string, n int", rows)
    assert_same_rows(daily_sum_by(facts, "n", "kind"), rows[:3])
    assert_same_rows(daily_flag_count(facts, "n"), [(day(1), 2), (day(2), 0)])
    assert_same_rows(
        daily_sum_unless(facts, "n", F.col("kind") == "a"), [(day(1), 1), (day(2), 0)]
    )


def test_match_is_null_safe(spark):
    left = make_df(spark, "k string", [("a",), ("",), (None,)])
    right = make_df(spark, "k string, v int", [(None, 1)])
    assert_same_rows(
        match(left, right, ["k"], "left"), [("a", None), ("", None), (None, 1)]
    )


def test_latest_update_upserts_or_deletes_document(spark):
    snapshot = [
        item(1, "a"),
        item(1, "b"),
        item(2, "twice"),
        item(2, "twice"),
        item(3, "gone"),
    ]
    updates = [
        update(1, 9, item(1, "tie lost")),
        *[update(2, 9, item(1, "newest"))] * 2,
        update(3, 1, item(1, "late")),
        make_deletion(4, 5, 3),
        make_deletion(5, 1, 4),
        update(6, 2, item(4, "back")),
    ]
    documents = make_df(spark, "item_docs", snapshot)
    current_df = apply_updates(documents, make_df(spark, "item_updates", updates))
    expected = [(1, "newest"), (2, "twice"), (2, "twice"), (4, "back")]
    assert_same_rows(current_df.select("id", "name"), expected)


def test_row_index_is_contiguous_across_partitions(lopsided):
    sort_keys = ["owner", F.desc("turn")]
    expected = lopsided.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_keys)) - 1
    )
    assert_same_rows(
        with_row_index(lopsided, sort_keys).select(*expected.columns), expected
    )


@pytest.mark.parametrize("group", [[], ["owner"]])
def test_running_totals_match_window_sum(lopsided, group):
    window = Window.partitionBy(*group).orderBy("turn")
    expected = lopsided.select("*", F.coalesce(F.sum("x").over(window), F.lit(0)))
    assert_same_rows(
        with_running_totals(lopsided, ["turn"], {"total": F.col("x")}, group), expected
    )


@pytest.mark.parametrize("block_length", [1, 60, 10_000])
def test_lag_and_lead_cross_block_boundaries(lopsided, block_length):
    window = Window.partitionBy("owner").orderBy("turn")
    order_col = F.col("turn")
    expected = lopsided.select(
        "*", F.lag(order_col).over(window), F.lead(order_col).over(window)
    )
    actual = with_lag_and_lead(
        lopsided, ["owner"], "turn", F.floor(order_col / block_length), order_col
    )
    assert_same_rows(actual, expected)


def test_range_filters_split_all_rows_evenly(lopsided):
    filters = build_range_filters(lopsided, "turn", 4)
    assert tuple(lopsided.agg(*map(F.count_if, filters)).first()) == (
        150,
        150,
        150,
        150,
    )


@pytest.mark.parametrize("n_partitions", [1, 16])
def test_connected_components_of_chain_star_and_ring(spark, n_partitions):
    ids = random.Random(5).sample(range(-1000, 1000), 330)
    chain = ids[:200]
    star = ids[200:320]
    ring = ids[320:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
    ]
    members = defaultdict(list)
    edges_df = make_df(spark, "a long, b long", edges).repartition(n_partitions)
    for row in connected_components(edges_df).collect():
        members[row.component].append(row.id)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, ring])
    )
