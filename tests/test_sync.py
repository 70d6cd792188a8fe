"""End-to-end sync tests on a synthetic account with hand-calculated expected metrics."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.aggregate import METRIC_KEY, to_metric_rows
from tallyhouse.operators.flatten import FlatTables
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans import backlog, metrics, quality
from tallyhouse.plans.extract import read_flat_tables
from tallyhouse.plans.items import abc_classes
from tallyhouse.plans.sql import query_tables
from tallyhouse.plans.sync import sync_dashboard, sync_flat_tables
from tallyhouse.publish.delivery import Outbox
from tallyhouse.publish.lanes import DeliveryError
from tallyhouse.publish.senders import FolderSender
from tallyhouse.sources.landing import land_pages, read_landed_pages
from tallyhouse.sources.pages import page_documents, parse_pages, union_archived
from tallyhouse.storage.workspace import checkpoint
from tests.building import body, day, document, make_df, make_line, make_page
from tests.comparing import assert_same_rows

EAST = {"name": "East"}
DOCUMENTS = {
    ("item", "no"): [
        {"id": 1, "name": "Pod A", "category": {"name": "ASSEMBLY"}},
        {"id": 2, "name": "Pod B", "category": {"name": "PODS"}},
        {"id": 3, "name": "Bolt", "category": None},
    ],
    ("item", "yes"): [
        {"id": 4, "name": "Pod A", "category": {"name": "ASSEMBLY"}},
        {"id": 5, "name": "Panel", "category": {"name": "assembly"}},
        {"id": 6, "name": "Nut", "category": {}},
    ],
    ("salesorder", "no"): [
        document(
            1,
            lines=[
                make_line(1, 3, 1, 100.5, "Pod A"),
                make_line(3, 1, 0, 0.125, "Bolt"),
            ],
            date="2023-01-01T23:30:00-08:00",
            department=EAST,
        ),
        document(2, 1, [make_line(2, 2, 1, 50, "Pod B")], department=None, closed=True),
        document(
            3,
            2,
            [
                make_line(99, 4, 0, 10),
                make_line(2, 1, 2, 50, "Pod B (old)"),
                make_line(5, 1.5, 0, 2, "Panel"),
            ],
            department="n/a",
        ),
        document(4, 3, [], department=EAST),
    ],
    ("salesorder", "yes"): [
        document(5, 1, [make_line(4, 1, 0, 20, "Pod A")], department={"name": None}),
    ],
    ("build", "no"): [
        document(1, 1, [make_line(1, 5), make_line(3, 2), make_line(6, 0.5)])
    ],
    ("build", "yes"): [document(2, 2, [make_line(99, 1)])],
    ("shipment", "no"): [
        document(1, 2, [make_line(1, 1), make_line(2, 4), make_line(99, 2)])
    ],
    ("shipment", "yes"): [],
    ("workorder", "no"): [document(1, 1), document(2, 2, closed=True)],
    ("workorder", "yes"): [document(3, 1)],
}
# Maps (metric, dimension) to its standalone function and expected (day, member, value) rows.
SERIES = {
    ("Open_Sales_Orders_Amount", None): (
        metrics.open_sales_amount,
        [(1, None, "221.125"), (2, None, "-7")],
    ),
    ("Open_Work_Orders", None): (
        metrics.open_work_orders,
        [(1, None, "2"), (2, None, "0")],
    ),
    ("Sales_Orders_Amount", "Department"): (
        metrics.sales_amount_by_department,
        [
            (1, "East", "201.12"),
            (1, "Not set", "0"),
            (1, None, "20"),
            (2, "Not set", "-7"),
        ],
    ),
    ("Sales_Orders_Amount", "Item"): (
        metrics.sales_amount_by_item,
        [(1, "Pod A", "221"), (1, "Pod B", "0"), (2, "Pod B (old)", "-50")],
    ),
    ("Units_Built", None): (metrics.units_built, [(1, None, "7.5"), (2, None, "1")]),
    ("Units_Built", "Category"): (
        metrics.units_built_by_category,
        [(1, "ASSEMBLY", "5"), (1, "Not Set", "2.5")],
    ),
    ("Units_Shipped", None): (metrics.units_shipped, [(2, None, "7")]),
    ("Units_Shipped", "Category"): (
        metrics.units_shipped_by_category,
        [(2, "ASSEMBLY", "1"), (2, "PODS", "4")],
    ),
    ("Units_Sold", None): (metrics.units_sold, [(1, None, "7"), (2, None, "6.5")]),
    ("Units_Sold", "Category"): (
        metrics.units_sold_by_category,
        [
            (1, "ASSEMBLY", "4"),
            (1, "Not Set", "1"),
            (1, "PODS", "2"),
            (2, "PODS", "1"),
            (2, "assembly", "1.5"),
        ],
    ),
    ("Units_Sold", "Department"): (
        metrics.units_sold_by_department,
        [(1, "East", "4"), (1, "Not set", "2"), (1, None, "1"), (2, "Not set", "6.5")],
    ),
    ("Units_Sold", "Item"): (
        metrics.units_sold_by_item,
        [(1, "Pod A", "4"), (1, "Pod B", "2"), (2, "Pod B (old)", "1")],
    ),
}
FEED = [
    (metric, day(day_number), dimension, member, Decimal(value))
    for (metric, dimension), (_, rows) in SERIES.items()
    for day_number, member, value in rows
]


def make_account_pages(account_id):
    return [
        make_page(
            100 * account_id + i, body(documents), entity, 1, archive_state, account_id
        )
        for i, ((entity, archive_state), documents) in enumerate(DOCUMENTS.items())
    ]


def received(spark, sender):
    return sender.received(spark).select("account_id", *METRIC_KEY, "value")


@pytest.fixture(scope="module")
def parsed(spark):
    return checkpoint(parse_pages(make_df(spark, "api_pages", make_account_pages(1))))


def make_flat_tables(parsed):
    return FlatTables(
        lambda entity: page_documents(parsed, entity).drop("account_id"), nested=True
    )


def test_individual_metrics_match_expected_values(parsed):
    metrics_df = union_by_name(
        to_metric_rows(
            compute_metric(make_flat_tables(parsed)), metric, dimension, scale=6
        )
        for (metric, dimension), (compute_metric, _) in SERIES.items()
    )
    assert_same_rows(metrics_df, FEED)


def test_closed_orders_have_ordered_value_but_zero_open_amount(parsed):
    assert_same_rows(
        metrics.closed_sales_amount(make_flat_tables(parsed)), [(day(1), 100)]
    )
    assert_same_rows(
        metrics.closed_sales_amount(make_flat_tables(parsed), "amount"), [(day(1), 0)]
    )


def test_filters_by_archive_state(parsed):
    assert_same_rows(
        metrics.units_built(make_flat_tables(union_archived(parsed, ["yes"]))),
        [(day(2), 1)],
    )


def test_sync_reports_rejections_and_warnings_and_rerun_overwrites_output(
    spark, folder, caplog
):
    error_page = make_page(
        9, body(status="error", message="busy"), "item", account_id=2, minutes=5
    )
    nonempty_pages = [row for row in make_account_pages(3) if row["body"] != body()]
    page_rows = [
        *make_account_pages(1),
        *make_account_pages(2),
        error_page,
        *nonempty_pages,
    ]
    pages_df = make_df(spark, "api_pages", page_rows)
    sender = FolderSender(f"{folder}/first")
    report = sync_dashboard(pages_df, folder, sender)

    assert_same_rows(
        received(spark, sender),
        [(account_id, *row) for account_id in (1, 3) for row in FEED],
    )
    assert report.n_pushes == 2
    rejected_df = report.rejected.select(
        "account_id", "entity", "archived", "start", "reason"
    )
    assert_same_rows(rejected_df, [(2, "item", "no", 1, "busy")])
    assert_same_rows(
        report.warnings.filter(F.col("account_id") != 2),
        [(1, "shipment", "yes", 1, "empty"), (3, "shipment", "yes", 1, "missing_head")],
    )
    assert "1 account(s) rejected" in caplog.text and "missing_head" in caplog.text

    with pytest.raises(ValueError, match="one company"):
        quality.unknown_items(report.tables)
    unknown_items_df = quality.unknown_items(report.tables.of_account(3))
    assert_same_rows(unknown_items_df.select("n_lines"), [(1,)] * 3)

    sender = FolderSender(f"{folder}/second")
    rerun_report = sync_dashboard(
        pages_df.filter("account_id = 3"), folder, sender, ["PODS"]
    )
    items_df = (
        rerun_report.feed.filter("dimension = 'Item'").select("member").distinct()
    )
    assert_same_rows(items_df, [("Pod B",), ("Pod B (old)",)])
    sql = "SELECT account_id, sum(amount) FROM sales GROUP BY account_id"
    amounts_df = query_tables(spark, read_flat_tables(spark, folder), sql)
    assert_same_rows(amounts_df, [(3, Decimal("214.125"))])


def test_stored_tables_support_price_and_order_reports(spark, folder):
    price_outlier_page = make_page(
        99, body([document(6, 2, [make_line(2, 1, 1, 500)])]), start=201
    )
    sync_flat_tables(
        make_df(spark, "api_pages", [*make_account_pages(1), price_outlier_page]),
        folder,
    )
    tables = read_flat_tables(spark, folder).of_account(1)

    assert_same_rows(metrics.closed_sales_amount(tables), [(day(1), 100)])
    fill_rate_df = backlog.fill_rate_by_department(tables).select(
        "department", "n_lines", "n_over"
    )
    assert_same_rows(fill_rate_df, [("East", 2, 0), ("Not set", 5, 1), (None, 1, 0)])
    allocated_df = backlog.backlog_allocation(tables).filter("allocated > 0")
    assert_same_rows(allocated_df, [(1, day(1), 1, 2, 2, 0), (3, day(1), 1, 1, 1, 0)])
    classes_df = abc_classes(tables).select("item_id", "abc_class")
    assert_same_rows(
        classes_df, [(2, "A"), (1, "A"), (99, "B"), (4, "C"), (5, "C"), (3, "C")]
    )
    assert_same_rows(quality.price_outliers(tables), [(6, 2, 500, 50, 1, 0)])
    units_sold_df = (
        quality.totals_by_archive_state(tables)
        .filter("metric = 'Units_Sold'")
        .drop("metric")
    )
    assert_same_rows(units_sold_df, [(day(1), 6, 1, 7), (day(2), 7.5, 0, 7.5)])


def test_failed_sync_from_landed_files_resumes_from_outbox(spark, folder):
    land_pages(make_df(spark, "api_pages", make_account_pages(1)), f"{folder}/landed")
    with pytest.raises(DeliveryError):
        sync_dashboard(
            read_landed_pages(spark, f"{folder}/landed"), folder, lambda push: False
        )
    sender = FolderSender(f"{folder}/delivered")
    Outbox(spark, f"{folder}/outbox").push(sender)
    assert_same_rows(received(spark, sender), [(1, *row) for row in FEED])
