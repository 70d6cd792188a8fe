"""Test built-in queries on small synthetic tables against hand-computed boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tallyhouse.model import SALES_ORDER
from tallyhouse.operators.flatten import FlatTables
from tallyhouse.plans.baskets import items_ordered_together
from tallyhouse.plans.pull_diff import diff_pulls
from tallyhouse.queries.registry import all_queries
from tallyhouse.sources.chains import PULL_ORDER
from tallyhouse.storage.tables import Table
from tests.building import (
    body,
    day,
    make_deletion,
    document,
    make_df,
    item,
    make_line,
    make_timestamp,
    make_name_json,
    make_page,
    update,
    write_folder,
)
from tests.comparing import assert_same_rows

EAST = make_name_json("East")
WEST = make_name_json("West")
JANUARY, FEBRUARY = day(1), day(32)
MINUTES_PER_DAY = 24 * 60
CASES = {}


def register_case(name, expected, **tables):
    CASES[name] = tables, expected


def fetch_date(day_of_month):
    return date(2025, 1, day_of_month)


def make_complete_pull(account_id):
    return [
        make_page(100 * account_id + n, body([{}]), entity, 1, state, account_id)
        for n, (entity, state) in enumerate(PULL_ORDER)
    ]


register_case(
    "backlog_aging",
    [
        ("East", "0-30", 1, 30),
        ("East", "31-60", 2, 91),
        ("East", "61-90", 2, 151),
        ("East", "91+", 2, 91),
    ],
    salesorder_docs=[
        *[
            document(n, 100 - n, [make_line(1, n)], department=EAST)
            for n in (30, 31, 60, 61, 90, 91)
        ],
        document(1, 1, None, department=EAST, closed=None),
        document(2, 100, [make_line(1, 7)], closed=True),
    ],
)
register_case(
    "fill_rate_by_department",
    [(JANUARY, "Not set", 4, 2, 1, 16, 9 / 16)],
    salesorder_docs=[
        document(
            1,
            31,
            [make_line(1, 4, shipped) for shipped in (4, 5, 1, -1, None)],
            closed=True,
        ),
        document(2, 32, [make_line(1, 0, 1)]),
    ],
)
register_case(
    "backlog_allocation",
    [
        (1, day(1), 9, 4, 4, 0),
        (1, day(2), 1, 2, 2, 0),
        (1, day(2), 2, 5, 1, 4),
        (2, day(2), 2, 1, 0, 1),
    ],
    build_docs=[document(1, 9, [make_line(1, 10)])],
    shipment_docs=[document(1, 1, [make_line(1, 3), make_line(2, 5)])],
    salesorder_docs=[
        document(9, 1, [make_line(1, 3), make_line(1, 2, 1), make_line(1, 1, 6)]),
        document(2, 2, [make_line(1, 5), make_line(2, 1)]),
        document(1, 2, [make_line(1, 2)]),
        document(3, 1, [make_line(1, 50)], closed=True),
    ],
)
register_case(
    "department_category_totals",
    [
        (JANUARY, "both", "East", "PODS", 2, 6),
        (JANUARY, "both", "East", None, 2, 6),
        (JANUARY, "both", "West", "PODS", 5, 0),
        (JANUARY, "department", "East", None, 4, 12),
        (JANUARY, "department", "West", None, 5, 0),
        (JANUARY, "category", None, "PODS", 7, 6),
        (JANUARY, "category", None, None, 2, 6),
        (JANUARY, "total", None, None, 9, 12),
    ],
    item_docs=[item(1, "a"), item(1, "a", None), item(2, "b")],
    salesorder_docs=[
        document(1, 1, [make_line(1, 2, 0, 3), make_line(99, 1)], department=EAST),
        document(2, 31, [make_line(2, 5)], department=WEST, closed=True),
    ],
)
# January 1, 2023 is a Sunday.
register_case(
    "metric_period_rollup",
    [
        ("Units_Built", None, None, *row)
        for row in [
            ("week", day(-5), 1, 1, None),
            ("week", day(2), 2, 1, 1),
            ("week", day(86), 4, 1, None),
            ("month", JANUARY, 3, 2, None),
            ("month", day(91), 4, 1, None),
            ("quarter", JANUARY, 3, 2, None),
            ("quarter", day(91), 4, 1, 3),
            ("year", JANUARY, 7, 3, None),
        ]
    ],
    build_docs=[
        document(1, d, [make_line(1, n)])
        for d, n in [(1, 1), (2, 2), (91, 4), (92, None)]
    ],
)
register_case(
    "daily_scorecard",
    [
        (day(1), 2, 0, 7, 6, 0),
        (day(2), 0, 0, 0, 0, 0),
        (day(3), 0, 5, 0, 0, 1),
        (day(4), *[0] * 5),
    ],
    build_docs=[document(1, 1, [make_line(1, 2)]), document(2, 4, [])],
    shipment_docs=[document(1, 3, [make_line(1, 5)])],
    salesorder_docs=[
        document(1, 1, [make_line(1, 4, 1, 2)]),
        document(2, 1, [make_line(1, 3)], closed=True),
    ],
    workorder_docs=[document(1, 3, closed=None), document(2, 3, closed=True)],
)
# East's Sundays have median 10 and MAD 1, so 5 is just within the anomaly threshold.
# West has only seven observations.
register_case(
    "metric_anomalies",
    [("East", day(50), 15.5, 10, 1)],
    salesorder_docs=[
        document(week, 1 + 7 * week, [make_line(1, units)], department=department)
        for week, units in enumerate([5, 9, 9, 10, 10, 11, 11, 15.5])
        for department in [EAST, WEST][: 1 + bool(week)]
    ],
)
register_case(
    "item_rolling_units",
    [
        (1, day(d), *sums)
        for d, sums in {1: (1, 1, 1), 7: (2, 3, 3), 8: (4, 6, 7)}.items()
    ]
    + [(1, day(28), 8, 8, 15), (1, day(29), 0, 8, 14)],
    salesorder_docs=[
        document(d, d, [make_line(1, n)])
        for d, n in {1: 1, 7: 2, 8: 4, 28: 8, 29: None}.items()
    ],
)
# Items 10 and 11 tie for the last rank.
register_case(
    "top_items_by_month",
    [(JANUARY, "PODS", n, n, 2, 0.1) for n in range(1, 10)]
    + [(JANUARY, "PODS", 10, 10, 1, 0.05)],
    item_docs=[item(n, "a") for n in [*range(1, 13), 1]],
    salesorder_docs=[
        document(
            1,
            1,
            [make_line(11, 1), make_line(10, 1), make_line(12, -4), make_line(99, 9)],
        ),
        document(2, 31, [make_line(n, 2) for n in range(1, 10)]),
    ],
)
# The cumulative share is exactly 80% before rank 3 and exactly 95% before rank 4.
register_case(
    "item_abc_classes",
    [
        (7, 65, 1, 0.65, "A"),
        (2, 15, 2, 0.8, "A"),
        (3, 15, 3, 0.95, "B"),
        (1, 5, 4, 1, "C"),
    ],
    salesorder_docs=[
        document(
            1,
            1,
            [
                make_line(3, 15),
                make_line(2, 5, 0, 3),
                make_line(7, 65),
                make_line(1, 5),
                make_line(4, 0),
            ],
        )
    ],
)
register_case(
    "item_stock_balance",
    [
        (1, day(1), 0, 2, -2),
        (1, day(2), 5, 1, 2),
        (1, day(9), -1, 0, 1),
        (2, day(2), 0, 0, 0),
    ],
    build_docs=[
        document(1, 2, [make_line(1, 5), make_line(2, None)]),
        document(2, 9, [make_line(1, -1)]),
    ],
    shipment_docs=[
        document(1, 1, [make_line(1, 2), make_line(None, 3)]),
        document(2, 2, [make_line(1, 1)]),
    ],
)
# Per-unit lead times are -1, 8, 5 and 5 days. The last build's cumulative quantity range is
# adjacent to the shipped range but does not overlap it.
register_case(
    "build_to_ship_days",
    [(1, 4, 4.25, 8)],
    build_docs=[document(d, d, [make_line(1, 2), make_line(2, 1)]) for d in (2, 5, 6)],
    shipment_docs=[
        document(1, 1, [make_line(1, 1), make_line(2, 0)]),
        document(2, 10, [make_line(1, 3)]),
    ],
)
# A chain of 3,000 IDs linked by shared names, 500 IDs with the same name, and two isolated IDs.
register_case(
    "item_alias_groups",
    [(n, 0, 3000, 3001) for n in range(3000)]
    + [(n, 5000, 500, 1) for n in range(5000, 5500)]
    + [(-1, -1, 1, 1), (-2, -2, 1, 1)],
    item_docs=[
        *[item(n * 7 % 3000, f"name {n}") for n in range(3000)],
        *[item(n, "Hub") for n in range(5000, 5500)],
        *[
            item(-1, "hub"),
            item(-2, "Hub "),
            item(-1, ""),
            item(-2, ""),
            item(-3, None),
        ],
    ],
    salesorder_docs=[
        document(n, 1, [make_line(n * 7 % 3000, 1, name=f"name {n + 1}")])
        for n in range(3000)
    ],
)
register_case(
    "items_ordered_together",
    [(1, 2, 3, 4, 3, 1.25)],
    salesorder_docs=[
        *[
            document(order_id, 1, [make_line(n, 1) for n in (3, 2, 1, 3)])
            for order_id in (1, 2)
        ],
        *[
            document(order_id, 1, [make_line(n, 1)])
            for order_id, n in [(3, 1), (3, 2), (4, 1), (5, 3)]
        ],
        document(6, 1, [make_line(None, 1)]),
    ],
)
register_case(
    "category_restatement",
    [(JANUARY, "PODS", 7, 4), (JANUARY, "KITS", 0, 9)],
    item_docs=[item(n, "a") for n in (1, 2, 3)],
    item_updates=[
        update(1, 9, item(1, "a", "KITS")),
        update(2, 1, item(1, "a", "LATE")),
        make_deletion(3, 1, 2),
        update(4, 1, item(4, "a", "KITS")),
    ],
    salesorder_docs=[
        document(
            1, 1, [make_line(1, 1), make_line(2, 2), make_line(3, 4), make_line(4, 8)]
        ),
        document(2, 32, [make_line(3, 1)]),
    ],
)
register_case(
    "backlog_history",
    [(fetch_date(d), *row) for d in (1, 2) for row in [("East", 1, 2), ("West", 1, 5)]]
    + [(fetch_date(3), "West", 1, 5)],
    salesorder_docs=[
        document(n, 1, [make_line(1, n)], department=EAST) for n in (1, 1, 2)
    ],
    salesorder_updates=[
        update(
            1, MINUTES_PER_DAY - 1, document(1, 1, [make_line(1, 5)], department=WEST)
        ),
        update(2, 0, document(1, closed=True)),
        make_deletion(3, 2 * MINUTES_PER_DAY, 2),
    ],
)
register_case(
    "work_order_close_times",
    [
        (1, date(2024, 12, 30), fetch_date(2), 3, True),
        (3, None, fetch_date(1), None, False),
    ],
    workorder_docs=[document(1), document(2, closed=True)],
    workorder_updates=[
        update(1, 3 * MINUTES_PER_DAY, document(1, closed=None)),
        update(2, MINUTES_PER_DAY, document(1, closed=True, date="2024-12-30")),
        update(3, 0, document(2, closed=True)),
        update(4, 5, document(3, closed=True, date="soon")),
        update(5, 4, document(3)),
        make_deletion(6, 6, 3),
    ],
)
register_case(
    "stream_open_work_orders",
    [(day(1), 0), (day(3), 2), (day(4), 1)],
    workorder_docs=[document(1, 1), document(2, 2), document(3, 3), document(3, 3)],
    workorder_updates=[
        update(1, 9, document(1, 1, closed=True)),
        update(2, 1, document(1, 7)),
        make_deletion(3, 1, 2),
        *[update(4, 1, document(4, 4, closed=None))] * 2,
    ],
)
register_case(
    "repeated_documents",
    [("item", 1, 1, 1, 1), ("build", 1, 3, 0, 2)],
    item_docs=[item(1, "a"), item(1, "a", archived="yes"), item(2, "a")],
    build_docs=[document(1, 1, []), document(1, 1, None), document(1, 1, None)],
)
register_case(
    "item_name_drift",
    [
        (1, " CAFE\u0301", 2, 2, True),
        (1, "Cafe", 1, 1, False),
        (2, "Café", 1, 0, False),
    ],
    item_docs=[item(1, "Café"), item(1, "Bar"), item(2, None)],
    salesorder_docs=[
        document(
            1,
            1,
            [
                make_line(1, 1, name=n)
                for n in ("Bar", "Cafe", None, *[" CAFE\u0301"] * 2)
            ],
        ),
        document(
            2, 1, [make_line(2, None, name="Café"), make_line(99, 1, name="Other")]
        ),
    ],
)
register_case(
    "price_outliers",
    [(1, 1, 1, 10, 1, 2), (1, 1, 100, 10, 1, 200)],
    salesorder_docs=[
        document(1, 1, [make_line(1, 2, 0, p) for p in (1, 1.01, 10, 11, 99.99, 100)])
    ],
)
register_case(
    "totals_by_archive_state",
    [("Units_Built", day(1), 2, 2, 4), ("Units_Shipped", day(2), 0, 0, 0)],
    build_docs=[
        document(1, 1, [make_line(1, 2)], archived=state) for state in ("no", "yes")
    ],
    shipment_docs=[document(1, 2, [None]), document(2, 3, [])],
)
register_case(
    "breakdown_reconciliation",
    [("Units_Built", day(1), 15, 7, 12, 4)],
    item_docs=[item(1, "a"), *[item(2, "b")] * 3],
    build_docs=[
        document(
            1,
            1,
            [make_line(1, 1), make_line(2, 2), make_line(99, 4), make_line(None, 8)],
        )
    ],
)
register_case(
    "shipped_reconciliation",
    [
        (1, 0.3, 0.3, 0, "equal"),
        (2, 1, 3, -2, "differs"),
        (3, 0, 0, 0, "orders_only"),
        (None, 0, 4, -4, "shipments_only"),
    ],
    salesorder_docs=[
        document(
            1,
            1,
            [
                make_line(1, 1, 0.1),
                make_line(1, 1, 0.2),
                make_line(2, 1, 1),
                make_line(3, 1, None),
            ],
        )
    ],
    shipment_docs=[
        document(
            1,
            1,
            [make_line(1, 0.3), make_line(2, 3), make_line(None, 4), None],
            date=None,
        )
    ],
)
# {"$Units_Built":1.000000,"date":"2023-01-01"} is 45 bytes.
register_case(
    "payload_size",
    [
        ("Units_Built", 2, 94, 46, 1),
        ("Open_Work_Orders", 1, 52, 50, 1),
        ("ALL", 3, 145, 50, 1),
    ],
    build_docs=[
        document(d, d, [make_line(1, n)]) for d, n in {1: 1, 2: 10, 3: None}.items()
    ],
    workorder_docs=[document(1)],
)
register_case(
    "carried_cursor_loss",
    [(199, "salesorder", 199, 203, 1, 0), (200, "salesorder", 200, 203, 201, 200)],
    api_pages=[
        make_page(
            10 * n_active + n,
            body([{}] * size),
            start=start,
            archived=state,
            account_id=n_active,
        )
        for n_active in (199, 200)
        for n, (state, start, size) in enumerate(
            [("no", 1, n_active), ("yes", 1, 200), ("yes", 201, 3)]
        )
    ],
)
register_case(
    "page_documents",
    [
        (2, 201, 1, "salesorder", "no", 7, "soon", 2),
        (2, 202, 1, "salesorder", "no", None, None, None),
        (3, 1, 1, "item", "no", 8, None, None),
    ],
    api_pages=[
        make_page(1, body([document(6)]), start=201),
        make_page(
            2,
            body([document(7, lines=[None, {}], date="soon"), None], count=0),
            start=201,
        ),
        make_page(3, body([document(8)]), "item"),
        make_page(4, body([document(9)], status="busy")),
    ],
)
register_case(
    "page_field_profile",
    [
        ("item", "id", "number", 2, 1, True),
        ("item", "id", "string", 1, 1, True),
        ("item", "date", "null", 1, 1, False),
    ],
    api_pages=[
        make_page(1, body([{"id": 1}]), "item"),
        make_page(
            2, body([{"id": 1.5, "date": None}, {"id": "1"}, 3], status="busy"), "item"
        ),
        make_page(3, body(data={"id": 1}), "item"),
    ],
)
register_case(
    "account_pull_status",
    [
        (1, 10, 0, 0, 10, make_timestamp(0), "complete"),
        (2, 9, 0, 1, 9, make_timestamp(0), "broken"),
        (3, 10, 1, 1, 9, make_timestamp(5), "rejected"),
    ],
    api_pages=[
        *make_complete_pull(1),
        *make_complete_pull(2)[1:],
        *make_complete_pull(3),
        make_page(9, "", account_id=3, minutes=5),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because small queries leave cores idle."""

    def run_case(name, data_dir):
        return all_queries()[name](
            spark, write_folder(data_dir, **CASES[name][0])
        ).collect()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        names = [test.callspec.params["name"] for test in selected_tests]
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])


def test_large_orders_produce_item_pairs_across_blocks(spark):
    orders = [
        document(order_id, 1, [make_line(n, 1) for n in range(20 + order_id)])
        for order_id in range(3)
    ]
    tables = FlatTables(
        {SALES_ORDER: make_df(spark, "salesorder_docs", orders)}.get, nested=True
    )
    expected = [(a, b, 3, 3, 3, 1) for b in range(20) for a in range(b)]
    assert_same_rows(items_ordered_together(tables, block_items=6), expected)


def test_diff_pulls_compares_distinct_rows_per_document(spark, folder):
    line_a, line_b = make_line(1, 1), make_line(2, 1)
    old = [
        document(1),
        document(2),
        document(3, 1, []),
        document(4, 1, [line_a, line_b]),
    ]
    new = [
        document(1),
        document(1),
        document(3, 2, None),
        document(4, 1, [line_b, line_a]),
    ]
    old += [document(5, 1), document(5, 2, archived="yes"), document(6, 1, [None])]
    new += [
        document(5, 2),
        document(5, 1, archived="yes"),
        document(6, 1, [{}]),
        document(7),
    ]
    changed_fields = {3: "date,outputs", 4: "outputs", 5: "", 6: "outputs"}
    assert_same_rows(
        diff_pulls(
            make_df(spark, "build_docs", old), make_df(spark, "build_docs", new), folder
        ),
        [
            (2, "deleted", None),
            (7, "new", None),
            *[(n, "changed", changed_fields[n]) for n in changed_fields],
        ],
    )
    written_df = Table(spark, f"{folder}/documents").read().select("id", "deleted")
    assert_same_rows(written_df, [(n, n == 2) for n in (2, 3, 4, 5, 5, 6, 7)])
