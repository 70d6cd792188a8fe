"""Tests for parsing, validating, landing and pulling pages, using synthetic and often malformed bodies."""

import json
import random
import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import ITEM, SALES_ORDER
from tallyhouse.operators.flatten import flatten, flatten_for_storage
from tallyhouse.plans.extract import extract, read_flat_tables
from tallyhouse.plans.page_audit import field_profile, label_pages
from tallyhouse.plans.page_store import PageStore
from tallyhouse.queries.statements import statement
from tallyhouse.sources.chains import PULL_ORDER, chain_progress, check_page_chain
from tallyhouse.sources.landing import land_pages, read_landed_pages, scan_pages
from tallyhouse.sources.pages import (
    InvalidPageError,
    is_valid_page,
    get_latest_fetches,
    page_documents,
    page_headers,
    parse_pages,
)
from tallyhouse.sources.pull import LiveSource, RecordedSource, pull_pages
from tallyhouse.sources.tables import DataFolder, read_pages
from tallyhouse.storage.tables import Table
from tallyhouse.storage.workspace import checkpoint
from tests.building import body, document, make_df, make_line, make_page
from tests.comparing import assert_same_rows, run_duckdb


def make_order_body(fields):
    return '{"status":"ok","count":1,"data":[{' + fields + "}]}"


def make_line_body(fields):
    return make_order_body('"lines":[{' + fields + "}]")


VALID_BODY = body([document(1, lines=[make_line(1, 3, 1, 0.000001)])])
ERROR_BODY = body(status="error", message="too many requests")
LABELS = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n\t",
        json.dumps(json.loads(VALID_BODY), indent=2),
        body([None]),
        body(count=5),
        make_order_body(
            '"department":{"name":7},"tags":[{"date":1,"quantity":"x"}],"name":1'
        ),
        make_order_body('"comment":"\\"date\\": 1","Closed":"yes","outputs":5'),
        make_order_body('"d\\u0061te":"2023-01-01"'),
        make_line_body(
            '"quantity":1.5e2,"shipped":-0,"unitprice":7.0000001,"item":null'
        ),
        '{"status":"ok","count":1,"damaged":"no","_seal":1,"values":2}',
        make_line_body('"unitprice":1000000000000'),
        make_line_body('"quantity":-1e400'),
        make_order_body('"id":9223372036854775808'),
        make_order_body('"department":{"id":1,"id":1,"name":"E"}'),
    ],
    "empty": [body(), body([{}], count=None), '{"status":"ok"}'],
    "error": [ERROR_BODY, "{}", body([{}], status="OK"), body(status=None)],
    "corrupt": [
        None,
        "",
        " ",
        "null",
        "7",
        '"ok"',
        "<html></html>",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY[:40],
        f"{VALID_BODY} x",
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY}\n{VALID_BODY}",
        VALID_BODY + "]}",
        VALID_BODY + ',{"_seal":"0"}]}',
        VALID_BODY + '],"other":[1',
        VALID_BODY + '],"values":[' + VALID_BODY,
        VALID_BODY.replace('"', "'"),
        '{"status":"ok",}',
        '{"status":"ok","extra":NaN}',
        '{"status":"ok","message":"two\nlines"}',
        body(status=True),
        body(message=["x"]),
        body(count="1"),
        body(count=1.5),
        body(data={}),
        body(data=""),
        body([1]),
        make_order_body('"id":"1"'),
        make_order_body('"closed":"True"'),
        make_order_body('"closed":0'),
        make_order_body('"date" :\n20230101'),
        make_order_body('"d\\u0061te":{}'),
        make_order_body('"lines":{}'),
        make_order_body('"lines":[[]]'),
        make_line_body('"quantity":"7"'),
        make_line_body('"unitprice":true'),
        make_line_body('"item":""'),
        make_line_body('"item":{"name":false}'),
        make_line_body('"item":{"id":1.5}'),
        make_line_body('"unitprice":1000000000000,"quantity":"7"'),
        make_order_body('"id":1e2'),
        make_order_body('"date":{"a":1,"a":2}'),
        make_order_body("7:1"),
        '{"status":"ok","message":"\\1}',
    ],
}
CASES = [(text, label) for label, texts in LABELS.items() for text in texts]
REQUEST_LOG_COLUMNS = [
    "account_id",
    "step",
    "entity",
    "archived",
    "start",
    "page_id",
    "outcome",
]


@pytest.fixture(scope="module")
def awkward_pages(spark, data_dirs):
    return DataFolder(spark, data_dirs["awkward"]).pages()


def test_pages_are_labelled_strictly(spark):
    pages = make_df(
        spark, "api_pages", [make_page(n, text) for n, (text, _) in enumerate(CASES)]
    )
    assert_same_rows(parse_pages(pages).select("body", "label"), CASES)


def generate_mutations(text, n):
    """Yield `n` copies of a body, each with one or two JSON tokens randomly replaced."""
    rng = random.Random(11)
    tokens = re.findall(r'"[^"]*"|[\w.+-]+|\S', text)
    pool = [
        *tokens,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '""',
        "-0",
        "01",
        "1.",
        "2e1",
        "/**/",
        "\\",
        "\0",
    ]
    for _ in range(n):
        mutated = list(tokens)
        for _ in range(rng.randint(1, 2)):
            mutated[rng.randrange(len(mutated))] = rng.choice(pool)
        yield "".join(mutated)


def test_live_source_validation_matches_spark_parser(spark):
    texts = [*(text for text, _ in CASES), *generate_mutations(VALID_BODY, 3000)]
    empty_body = body()
    source = LiveSource(
        lambda r: texts[r.account_id] if r.entity == "salesorder" else empty_body
    )
    responses = source.responses(spark.range(len(texts)).toDF("account_id"))
    parsed = parse_pages(responses.filter("archived = 'no'"), [SALES_ORDER])
    results = parsed.select("body", "outcome", is_valid_page().alias("sound")).collect()
    assert len(results) == len(texts) and sum(row.sound for row in results) > 100
    assert [row for row in results if row.sound == (row.outcome == "failed")] == []


def test_out_of_range_numbers_are_nulled_and_reported_without_failing_page(
    spark, folder, caplog
):
    overflow_line = '{"quantity":2,"unitprice":1e12,"item":{"name":"7|"}}'
    lines = '[{"quantity":999999999999.999999},' + overflow_line + "]"
    department = '{"id":1,"id":[1.5],"name":"|\\"E\\" 7|"}'
    text = make_order_body(
        f'"id":9223372036854775808,"department":{department},"lines":{lines}'
    )
    flat = extract(
        make_df(spark, "api_pages", [make_page(1, text)]),
        SALES_ORDER,
        folder,
        strict=True,
    )
    assert_same_rows(
        flat.select("name", "quantity", "amount", "department"),
        [
            (None, Decimal("999999999999.999999"), None, '|"E" 7|'),
            ("7|", 2, None, '|"E" 7|'),
        ],
    )
    assert_same_rows(
        Table(spark, f"{folder}/large_numbers/salesorder")
        .read()
        .select("field", "number"),
        [
            ("$.data[0].id", "9223372036854775808"),
            ("$.data[0].lines[1].unitprice", "1e12"),
        ],
    )
    assert "Numbers too large" in caplog.text


@pytest.mark.parametrize("entity", [ITEM, SALES_ORDER])
def test_slow_path_parse_matches_fast_path(awkward_pages, entity):
    # A Unicode-escaped letter in an unknown key forces the parser onto the slow path.
    escaped_body = F.regexp_replace("body", r'^\{"', r'{"\\u0061":0,"')
    pages = (awkward_pages, awkward_pages.withColumn("body", escaped_body))
    documents = [page_documents(parse_pages(df, [entity]), entity) for df in pages]
    assert_same_rows(*[flatten_for_storage(df, entity) for df in documents])


def test_field_profile_handles_duplicate_keys_and_out_of_range_numbers(spark):
    text = (
        '{"data":[{"x":1,"x":2,"y":1e400,"id":"1"},7,{"x":[],"x":null,"y":{},"":true}]}'
    )
    fetches = [
        make_page(1, text),
        make_page(2, make_order_body('"x":0'), account_id=2),
        make_page(3, text[:-1]),
    ]
    assert_same_rows(
        field_profile(make_df(spark, "api_pages", fetches)).drop("entity"),
        [
            ("x", "number", 2, 2, False),
            ("x", "null", 1, 1, False),
            ("y", "number", 1, 1, False),
            ("y", "object", 1, 1, False),
            ("id", "string", 1, 1, True),
            ("", "boolean", 1, 1, False),
        ],
    )


def test_json_string_department_is_not_parsed_as_object(spark):
    text = body([document(1, lines=[make_line(1, 1)], department='{"name":"East"}')])
    orders = page_documents(
        parse_pages(make_df(spark, "api_pages", [make_page(1, text)])), SALES_ORDER
    )
    assert_same_rows(flatten(orders, SALES_ORDER, "department"), [(1, "Not set")])


def test_latest_fetch_is_selected_by_time_then_page_id(spark):
    fetches = [
        make_page(9, ""),
        make_page(2, "", minutes=1),
        make_page(3, "", minutes=1),
        make_page(1, "", start=201),
    ]
    latest = get_latest_fetches(make_df(spark, "api_pages", fetches))
    assert_same_rows(latest.select("page_id"), [(3,), (1,)])


def test_extract_quarantines_invalid_pages_and_strict_mode_preserves_table(
    spark, folder, caplog
):
    fetches = [
        make_page(1, VALID_BODY),
        make_page(2, body(), start=201),
        make_page(3, "<html>", archived="yes"),
    ]
    flat = extract(make_df(spark, "api_pages", fetches), SALES_ORDER, folder)
    assert_same_rows(flat.select("amount"), [(Decimal("0.000002"),)])
    quarantine = Table(spark, f"{folder}/quarantine/salesorder")
    quarantined = quarantine.read().select("archived", "label", "body")
    assert_same_rows(quarantined, [("yes", "corrupt", "<html>")])
    assert (
        "1 empty page(s), such as account 1, salesorder, archived=no, start=201"
        in caplog.text
    )

    error_pages = make_df(spark, "api_pages", [make_page(4, ERROR_BODY, start=401)])
    with pytest.raises(InvalidPageError, match="start=401: too many requests"):
        extract(error_pages, SALES_ORDER, folder, strict=True)
    assert read_flat_tables(spark, folder).read(SALES_ORDER).count() == 1
    assert extract(error_pages, SALES_ORDER, folder).count() == 0


def test_strict_mode_ignores_errors_in_superseded_fetches(spark, folder):
    pages = make_df(
        spark, "api_pages", [make_page(1, ERROR_BODY), make_page(2, body())]
    )
    labels = label_pages(pages, folder, strict=True)
    assert_same_rows(
        labels.select("label", "is_last"), [("error", False), ("empty", True)]
    )
    assert_same_rows(
        Table(spark, f"{folder}/quarantine").read().select("body"), [(ERROR_BODY,)]
    )
    with pytest.raises(
        InvalidPageError, match="account 1, salesorder.*too many requests"
    ):
        label_pages(pages.filter("page_id = 1"), folder, strict=True)


def test_check_page_chain_detects_pagination_errors(spark):
    chains = {
        1: {1: 200, 201: 0},
        2: {1: 200},
        3: {1: 200, 401: 5},
        4: {201: 5},
        5: {1: None, 201: 5},
    }
    fetches = [
        make_page(
            1000 * account + start, body(count=count), start=start, account_id=account
        )
        for account, counts in chains.items()
        for start, count in counts.items()
    ]
    problems = check_page_chain(
        checkpoint(page_headers(make_df(spark, "api_pages", fetches)))
    )
    is_fetched = (F.col("entity") == "salesorder") & (F.col("archived") == "no")
    assert_same_rows(
        problems.filter(is_fetched).select("account_id", "start", "problem"),
        [
            (2, 201, "missing_tail"),
            (3, 201, "gap"),
            (4, 1, "missing_head"),
            (5, 201, "overrun"),
        ],
    )
    assert_same_rows(
        problems.filter(~is_fetched).select("problem"), [("missing_head",)] * 45
    )


@pytest.mark.parametrize("block_pages", [1, 2])
def test_page_chains_can_span_blocks(awkward_pages, data_dirs, block_pages):
    headers = checkpoint(page_headers(awkward_pages))
    responses = RecordedSource(awkward_pages, block_pages).responses(awkward_pages)
    for name, result in {
        "page_chain_check": check_page_chain(headers, block_pages),
        "stream_pull_progress": chain_progress(headers, block_pages),
        "pull_pages": responses.select(*REQUEST_LOG_COLUMNS),
    }.items():
        assert_same_rows(result, run_duckdb(data_dirs["awkward"], statement(name))[1])


def test_live_and_recorded_sources_make_the_same_requests(spark, awkward_pages, folder):
    responses = {
        (row.account_id, row.entity, row.archived, row.start): row.body
        for row in get_latest_fetches(awkward_pages).collect()
    }
    live = pull_pages(awkward_pages, LiveSource(responses.get), f"{folder}/live")
    recorded = pull_pages(
        awkward_pages, RecordedSource(awkward_pages), f"{folder}/recorded"
    )
    assert_same_rows(
        *[pull.responses.drop("page_id", "fetched_at") for pull in (live, recorded)]
    )


def test_pull_reports_failure_reason_per_account(spark, folder):
    responses = {(1, "item", "yes", 1): ERROR_BODY, (2, "build", "no", 1): None}
    empty_body = body()
    source = LiveSource(lambda request: responses.get(request, empty_body))
    pull = pull_pages(spark.range(1, 4).toDF("account_id"), source, folder)
    assert_same_rows(
        pull.failures.drop("page_id"),
        [
            (1, "item", "yes", 1, "too many requests"),
            (2, "build", "no", 1, "no response"),
        ],
    )
    landed = get_latest_fetches(read_pages(spark, f"{folder}/responses"))
    assert_same_rows(
        landed.groupBy("account_id").count(), [(1, 4), (2, 1), (3, len(PULL_ORDER))]
    )


def test_fetch_exception_is_isolated_to_its_account(spark, folder):
    empty_body = body()

    def fetch(request):
        if request.account_id == 2:
            raise ConnectionError("no route")
        return empty_body

    pull = pull_pages(
        spark.range(1, 4).toDF("account_id"), LiveSource(fetch, lanes=1), folder
    )
    failures = pull.failures.select("account_id", "reason")
    assert_same_rows(failures, [(2, "ConnectionError: no route")])
    assert_same_rows(
        pull.responses.groupBy("account_id").count(), [(1, 10), (2, 1), (3, 10)]
    )


def test_repeated_missing_response_stays_quarantined(spark, folder):
    store = PageStore(spark, f"{folder}/store")
    for _ in range(2):
        pull_pages(
            spark.range(1).toDF("account_id"), LiveSource(lambda request: None), folder
        )
        assert store.load(read_pages(spark, f"{folder}/responses")) == 1
    assert store.quarantine().count() == store.ledger().count() == 1


def test_reingested_page_replaces_its_rows(spark, folder):
    store = PageStore(spark, f"{folder}/store")
    for quantity in (5, 9):
        text = body([document(1, 1, [make_line(1, quantity)])])
        land_pages(
            make_df(spark, "api_pages", [make_page(1, text)]), f"{folder}/landed"
        )
        assert (
            store.load(read_landed_pages(spark, f"{folder}/landed", [SALES_ORDER])) == 1
        )
    assert_same_rows(store.daily_units().select("value"), [(9,)])


def test_landing_preserves_bytes_and_scan_finds_all_pages(spark, tmp_path):
    root = str(tmp_path / "landing zone 100%")
    text = '{\n "status": "ok", "message": "Café"\n}\n'
    fetches = [
        make_page(1, text),
        make_page(2, None, start=201),
        make_page(3, "<", "item", 1, "yes", -4),
    ]
    land_pages(make_df(spark, "api_pages", fetches), root)
    partition_dir = Path(root, "salesorder/account_id=1/archived=no")
    assert (partition_dir / "start=1/page.json").read_bytes() == text.encode()

    (partition_dir / "start=401").mkdir()
    (partition_dir / "start=401/page.json").write_bytes(text.encode("latin-1"))
    (partition_dir / "start=601").mkdir()
    (partition_dir / "notes.txt").touch()
    Path(root, "salesorder/_SUCCESS").touch()
    columns = ["account_id", "entity", "start", "n_bytes", "label"]
    item_page = (-4, "item", 1, 1, "corrupt")
    assert_same_rows(
        scan_pages(spark, root).select(*columns),
        [
            (1, "salesorder", 1, len(text) + 1, "empty"),
            (1, "salesorder", 201, 0, "corrupt"),
            (1, "salesorder", 401, len(text), "corrupt"),
            item_page,
        ],
    )
    assert_same_rows(
        scan_pages(spark, root, entities=[ITEM]).select(*columns), [item_page]
    )
    assert_same_rows(
        scan_pages(spark, root, states=["yes"]).select(*columns), [item_page]
    )
