"""Test the column functions that implement business rules."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    open_amount,
    open_flag,
    order_backlog,
    round_metric,
    exact_multiply,
    total_units,
)
from tallyhouse.functions.dates import day_key
from tallyhouse.functions.objects import category_name, department_name, fingerprint
from tests.building import document, make_df, make_line, number

NUMBERS_SCHEMA = "quantity decimal(18,6), shipped decimal(18,6), unitprice decimal(18,6), closed boolean"


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def assert_maps(spark, data_type, expression, cases):
    results = evaluate(
        spark, f"x {data_type}", [(value,) for value in cases], expression
    )
    assert dict(zip(cases, results)) == cases


def test_day_key_parses_date_prefix_and_ignores_utc_offset(spark):
    valid = [
        "2024-02-29",
        "2024-02-29T23:30:00-08:00",
        "2024-02-29 00:00:00Z",
        "2024-02-29x",
    ]
    invalid = [None, "", "2023-02-29", "0000-01-01"]
    invalid += ["2024", "2024-3-5", "2024-03-5T1", "+2024-03-05"]
    cases = {**dict.fromkeys(valid, date(2024, 2, 29)), **dict.fromkeys(invalid)}
    assert_maps(spark, "string", day_key("x"), cases)


def test_category_and_department_handle_defaults_and_empty_objects_differently(spark):
    object_cases = {
        '{"id":2,"name":"PODS "}': "PODS ",
        '{"id":2,"name":""}': "",
        '{"id":2,"name":"19\\" \\u00fc"}': '19" ü',
        '{ "name": "PODS", "id": 2 }': "PODS",
        '{"id":2,"name":null}': None,
        '{"id":2}': None,
    }
    non_objects = [
        None,
        "null",
        "0",
        '"PODS"',
        '[{"name":"PODS"}]',
        '{"id":2,"name":"PODS"',
        "",
    ]
    category_cases = {**object_cases, **dict.fromkeys([*non_objects, "{}"], "Not Set")}
    department_cases = {
        **object_cases,
        **dict.fromkeys(non_objects, "Not set"),
        "{}": None,
    }
    assert_maps(spark, "string", category_name("x"), category_cases)
    assert_maps(spark, "string", department_name("x"), department_cases)


def test_open_amount_is_backlog_not_revenue(spark):
    cases = {
        (3, 1, 100.5, False): 201,
        (3, 1, 100.5, None): 201,
        (3, 1, 100.5, True): 0,
        (None, None, None, True): 0,
        (1, 2, 50, False): -50,
        (1, None, 50, False): None,
        (0.000001, 0, 0.000001, False): Decimal("1e-12"),
    }
    rows = [(*map(number, case[:3]), case[3]) for case in cases]
    amount = open_amount(*map(F.col, ["quantity", "shipped", "unitprice", "closed"]))
    assert evaluate(spark, NUMBERS_SCHEMA, rows, amount) == list(cases.values())


def test_open_flag_treats_null_as_open(spark):
    assert_maps(spark, "boolean", open_flag("x"), {True: 0, False: 1, None: 1})


def test_rounding_is_half_to_even(spark):
    cases = {
        "201.125": "201.12",
        "2.675": "2.68",
        "-2.665": "-2.66",
        "0.005000000001": "0.01",
    }
    decimal_cases = {
        Decimal(value): Decimal(expected) for value, expected in cases.items()
    }
    assert_maps(
        spark, "decimal(38,12)", round_metric("x", 2), {**decimal_cases, None: None}
    )


def test_exact_multiply_preserves_twelve_decimal_places(spark):
    values = ["0.000000000001", "-0.5", "2.999999999999", "-123456789012.345678901234"]
    rows = [
        (Decimal(value), multiplier) for value in values for multiplier in (1, 3, 1001)
    ]
    products = evaluate(
        spark, "x decimal(38,12), n long", rows, exact_multiply(F.col("x"), F.col("n"))
    )
    assert products == [value * multiplier for value, multiplier in rows]


def test_document_totals_skip_nulls(spark):
    tiny_line = make_line(1, 0.000001, 0, 0.000001)
    orders = [
        document(
            1, lines=[tiny_line, None, make_line(1, 2, None), make_line(1, 3, 1, 5)]
        ),
        document(2, lines=[make_line(1, None)]),
        document(3, lines=[make_line(1, 4)], closed=True),
        document(4, lines=None),
    ]
    backlog = evaluate(
        spark, "salesorder_docs", orders, order_backlog("lines", "closed")
    )
    assert backlog == [Decimal("10.000000000001"), None, 0, None]
    units = evaluate(spark, "salesorder_docs", orders, total_units("lines"))
    assert units == [Decimal("5.000001"), 0, 4, None]


def test_fingerprint_distinguishes_null_empty_and_reordered_values(spark):
    a, b = make_line(1, 1), make_line(2, 1)
    variants = [
        None,
        [],
        [None],
        [{}],
        [{"item": {}}],
        [{"item": {"name": ""}}],
        [a, b],
        [b, a],
    ]
    orders = [document(1, lines=lines) for lines in variants + variants]
    hashes = evaluate(
        spark, "salesorder_docs", orders, F.hex(fingerprint(["id", "lines"]))
    )
    assert (
        len(set(hashes)) == len(variants)
        and hashes[: len(variants)] == hashes[len(variants) :]
    )
