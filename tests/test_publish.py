"""Tests for encoding, batching and delivery, verified with Python's built-in JSON parser."""

import json
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.aggregate import METRIC_KEY
from tallyhouse.publish.batches import (
    body_fits,
    chunk_by_count,
    chunk_by_size,
    chunk_length_search,
    build_batch_bodies,
)
from tallyhouse.publish.changes import publish_changes
from tallyhouse.publish.delivery import Outbox, RecordTooLargeError, publish
from tallyhouse.publish.lanes import RECEIPTS_SCHEMA, DeliveryError, deliver_batches
from tallyhouse.publish.paced import PacedPush
from tallyhouse.publish.records import encode_records
from tallyhouse.publish.senders import FolderSender
from tallyhouse.queries import publishing
from tallyhouse.queries.statements import statement
from tallyhouse.storage.tables import Table
from tests.awkward import NAMES
from tests.building import FEED_SCHEMA, day, make_df
from tests.comparing import assert_same_rows, run_duckdb, duckdb_rows


def make_feed(spark, members):
    rows = [
        ("Units_Sold", day(n), "Item", name, Decimal(n))
        for n, name in enumerate(members, 1)
    ]
    return make_df(spark, FEED_SCHEMA, rows)


def logging_sender(path, refuse=None):
    """Return a sender that logs each accepted batch ID and raises for bodies containing `refuse`."""

    def send(request):
        if refuse and refuse in request.body:
            raise ConnectionError("service unavailable")
        with open(path, "a") as log:
            log.write(f"{request.batch_id}\n")

    Path(path).touch()
    return send


def test_encoded_records_match_dashboard_format(spark):
    rows = [
        ("Units_Sold", day(1), None, None, Decimal(0)),
        ("Units_Sold", day(1), "Item", None, Decimal("-0.000001")),
        ("Units_Sold", day(1), "Item", 'é"\\/\n\x1f\U0001f600', Decimal("12345678.5")),
        ("Units_Sold", day(2), None, None, None),
    ]
    expected = [
        '{"$Units_Sold":0.000000,"date":"2023-01-01"}',
        '{"$Units_Sold":-0.000001,"date":"2023-01-01","Item":null}',
        '{"$Units_Sold":12345678.500000,"date":"2023-01-01",'
        '"Item":"é\\"\\\\/\\n\\u001F\U0001f600"}',
    ]
    records = encode_records(make_df(spark, FEED_SCHEMA, rows)).select(
        "record", "n_bytes"
    )
    assert_same_rows(records, [(text, len(text.encode())) for text in expected])


def test_feed_round_trip_is_lossless(spark, folder):
    large_value_row = (
        "Units_Built",
        day(1),
        None,
        None,
        Decimal("12345678901234567890123456.123456"),
    )
    feed = make_feed(spark, NAMES).union(make_df(spark, FEED_SCHEMA, [large_value_row]))
    dashboard = FolderSender(f"{folder}/delivered")
    publish(feed, folder, dashboard, max_bytes=5000)
    assert_same_rows(dashboard.received(spark).select(*METRIC_KEY, "value"), feed)
    bodies = [path.read_bytes() for path in Path(folder, "delivered").iterdir()]
    assert max(map(len, bodies)) <= 5000
    records = [record for text in bodies for record in json.loads(text)["data"]]
    members = [record.get("Item", "total") for record in records]
    assert Counter(members) == Counter([*NAMES, "total"])


def test_size_limit_is_inclusive(spark):
    bodies = make_df(spark, "body string", [("é" * 250_000,), ("é" * 250_000 + "x",)])
    assert [row[0] for row in bodies.select(body_fits("body")).collect()] == [
        True,
        False,
    ]
    records = encode_records(make_feed(spark, ["x"]))
    body_bytes = records.first().n_bytes + len('{"data":[]}')
    assert chunk_by_size(records, body_bytes).first().batch_id is not None
    assert chunk_by_size(records, body_bytes - 1).first().batch_id is None


@pytest.mark.parametrize("max_bytes", [150, 700, 20_000])
def test_chunk_by_size_fills_batches_within_limit_per_account(spark, max_bytes):
    rng = random.Random(max_bytes)
    members = ["é" * int(rng.expovariate(1 / 60)) for _ in range(3000)]
    account = F.when(F.col("value") > 50, 1).otherwise(2)
    records = encode_records(
        make_feed(spark, members).withColumn("account_id", account)
    )
    chunked = chunk_by_size(records, max_bytes, shard_bytes=50_000)
    rows = chunked.collect()
    assert_same_rows([row[:-2] for row in rows], records)
    assert all((row.batch_id is None) == (row.n_bytes + 11 > max_bytes) for row in rows)

    bodies = build_batch_bodies(chunked.dropna(), ["account_id", "batch_id"]).collect()
    assert len({row.batch_id for row in bodies}) == len(bodies)
    sizes = [len(row.body.encode()) for row in bodies]
    assert max(sizes) <= max_bytes and sum(sizes) > 0.6 * max_bytes * len(sizes)
    assert_same_rows(
        chunk_by_size(records.repartition(3), max_bytes, shard_bytes=50_000), rows
    )


def test_chunk_by_count_preserves_feed_order(spark):
    chunked = chunk_by_count(encode_records(make_feed(spark, "abcdefghijkl")), length=5)
    bodies = sorted(build_batch_bodies(chunked, ["batch_id"], "position").collect())
    texts = [
        "".join(record["Item"] for record in json.loads(row.body)["data"])
        for row in bodies
    ]
    assert texts == ["abcde", "fghij", "kl"]


@pytest.mark.parametrize("longest, succeeds", [(300, True), (1000, False)])
def test_chunk_length_search_matches_sequential_search(spark, longest, succeeds):
    records = encode_records(
        make_feed(spark, ["a"] * 60 + ["b" * longest] * 2 + ["c"] * 60)
    )
    sizes = [row.n_bytes + 1 for row in records.orderBy("date").collect()]
    expected = []
    for attempt, target in enumerate(range(1000, 0, -100), 1):
        length = math.ceil(len(sizes) / math.ceil((sum(sizes) + 1) / target))
        body_sizes = [
            10 + sum(sizes[i : i + length]) for i in range(0, len(sizes), length)
        ]
        expected.append(
            (
                attempt,
                target,
                length,
                len(body_sizes),
                max(body_sizes),
                max(body_sizes) <= 1000,
            )
        )
        if expected[-1][-1]:
            break
    assert len(expected) > 1 and expected[-1][-1] == succeeds
    assert_same_rows(
        chunk_length_search(records, max_bytes=1000, step_bytes=100), expected
    )


def test_nothing_is_sent_for_an_empty_feed_or_an_oversized_record(
    spark, folder, tmp_path
):
    send = logging_sender(tmp_path / "log")
    assert publish(make_feed(spark, []), folder, send) == 0
    with pytest.raises(RecordTooLargeError, match="Units_Sold.*2023-01-02"):
        publish(make_feed(spark, ["a", "b" * 200]), folder, send, max_bytes=200)
    assert (tmp_path / "log").read_text() == ""


@pytest.mark.parametrize("lanes", [1, 4])
def test_restart_sends_each_pending_batch_once(spark, folder, tmp_path, lanes):
    log = tmp_path / "log"
    outbox = Outbox(spark, folder, max_bytes=200)
    outbox.fill(make_feed(spark, [f"part {n}" for n in range(40)]))
    all_ids = sorted(row.batch_id for row in outbox.pending().collect())
    with pytest.raises(
        DeliveryError, match="not accepted: ConnectionError: service unavailable"
    ):
        outbox.push(logging_sender(log, refuse="part 25"), lanes)
    n_accepted = len(log.read_text().split())
    assert 0 < n_accepted < len(all_ids)

    assert (
        Outbox(spark, folder).push(logging_sender(log), lanes)
        == len(all_ids) - n_accepted
    )
    assert Outbox(spark, folder).push(logging_sender(log), lanes) == 0
    assert sorted(log.read_text().split()) == all_ids


def test_worker_crash_causes_no_data_loss_or_duplicates(spark, folder, tmp_path):
    dashboard = FolderSender(f"{folder}/delivered")
    crash_marker = tmp_path / "died"

    def send_and_crash_once(request):
        dashboard(request)
        if "part 25" in request.body and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)

    feed = make_feed(spark, [f"part {n}" for n in range(40)])
    publish(feed, folder, send_and_crash_once, max_bytes=200)
    assert crash_marker.exists() and Outbox(spark, folder).pending().isEmpty()
    assert_same_rows(dashboard.received(spark).select(*METRIC_KEY, "value"), feed)


def test_no_wave_starts_after_a_failure(spark, folder, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feed = make_feed(spark, [f"<{n}>" for n in range(30)])
    outbox = Outbox(spark, folder)
    outbox.fill(
        feed.withColumn("account_id", F.col("value").cast("long")), wave_bytes=800
    )
    bodies = outbox.pending().collect()
    wave_by_batch = {row.batch_id: row.wave for row in bodies}
    assert set(wave_by_batch.values()) == {0, 1, 2}
    rejected_body = next(row.body for row in bodies if row.wave == 1)
    with pytest.raises(DeliveryError):
        outbox.push(logging_sender(tmp_path / "log", rejected_body))
    sent_counts = Counter(
        wave_by_batch[batch_id] for batch_id in (tmp_path / "log").read_text().split()
    )
    assert sent_counts[0] == Counter(wave_by_batch.values())[0] and sent_counts[2] == 0


def test_rejected_batch_stops_all_tasks(spark, folder):
    bodies = spark.range(3000, numPartitions=30).selectExpr(
        "string(id) AS batch_id", "id AS account_id", "'{}' AS body"
    )
    receipts = Table(spark, folder, RECEIPTS_SCHEMA)
    with pytest.raises(DeliveryError, match="body 3 was not accepted"):
        deliver_batches(
            bodies, lambda request: request.batch_id != "3", receipts, pause_ms=200
        )
    attempts = receipts.read().collect()
    [failure] = [attempt for attempt in attempts if attempt.error]
    after_failure = Counter(
        attempt.lane for attempt in attempts if attempt.offered_ms > failure.offered_ms
    )
    assert (
        failure.lane not in after_failure
        and set(after_failure.values()) <= {1}
        and len(attempts) < 300
    )


def test_paced_push_respects_order_and_rate_limit_and_logs_every_batch(spark, folder):
    publisher = PacedPush(
        make_feed(spark, ["a"] * 120), folder, max_bytes=260, step_bytes=10
    )
    with pytest.raises(DeliveryError, match="body 5 was not accepted"):
        publisher.send(lambda request: request.batch_id != "5", lanes=2, pause_ms=300)
    log = sorted(publisher.log().collect())
    assert [(row.batch_id, row.n_records) for row in log] == [(n, 4) for n in range(30)]
    assert [row.state for row in log[1::2]] == ["accepted"] * 2 + ["refused"] + [
        "unsent"
    ] * 12
    assert all((row.state == "unsent") == (row.offered_ms is None) for row in log)
    for lane in (0, 1):
        times = [row.offered_ms for row in log if row.lane == lane]
        assert all(later - earlier >= 300 for earlier, later in pairwise(times))
        assert sum(time > log[5].offered_ms for time in times) <= 1


def test_paced_push_sends_nothing_if_any_batch_is_oversized(spark, folder, tmp_path):
    publisher = PacedPush(make_feed(spark, ["a", "b" * 300]), folder, max_bytes=200)
    with pytest.raises(RecordTooLargeError, match="Body 1 .* nothing was sent"):
        publisher.send(logging_sender(tmp_path / "log"))
    assert_same_rows(publisher.log().select("state", "lane"), [("unsent", None)] * 2)
    assert (tmp_path / "log").read_text() == ""


def test_folder_sender_rejects_implicit_local_path_on_cluster(spark, monkeypatch):
    assert FolderSender("/out").folder == "file:/out"
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert FolderSender("file:/mount/out").folder == "file:/mount/out"
    with pytest.raises(ValueError, match="own disk"):
        FolderSender("/out")


def test_publish_changes_resends_values_reverted_after_failed_push(spark, folder):
    def publish_values(name, values, send=None):
        rows = [
            ("Units_Sold", day(1), "Item", k, Decimal(v)) for k, v in values.items()
        ]
        dashboard = FolderSender(f"{folder}/{name}")
        publish_changes(make_df(spark, FEED_SCHEMA, rows), folder, send or dashboard)
        return {row.member: row.value for row in dashboard.received(spark).collect()}

    assert publish_values("first", {"a": 1, "b": 2, "c": 3}) == {"a": 1, "b": 2, "c": 3}
    with pytest.raises(DeliveryError):
        publish_values("failed", {"a": 1, "b": 9, "c": 3}, lambda _: False)
    assert publish_values("third", {"a": 1, "b": 2, "d": 4}) == {"b": 2, "c": 0, "d": 4}
    assert publish_values("fourth", {"a": 1, "b": 2, "d": 4}) == {}


def test_publish_changes_rejects_multi_account_feed(spark, folder):
    feed = make_feed(spark, ["a"]).withColumn("account_id", F.lit(1))
    with pytest.raises(ValueError, match="one company"):
        publish_changes(feed, folder, FolderSender(folder))


def test_oversized_records_are_quarantined_and_the_rest_stored(
    spark, data_dirs, folder
):
    rows = publishing.chunk_by_size(
        spark, data_dirs["awkward"], folder, max_bytes=1000
    ).collect()
    quarantined = (
        Table(spark, f"{folder}/quarantine").read().select(*METRIC_KEY).collect()
    )
    assert quarantined
    assert_same_rows(quarantined, [row[:4] for row in rows if row.oversized])
    bodies = Table(spark, f"{folder}/bodies").read().collect()
    sizes = {(row.batch_id, row.body_bytes) for row in rows if not row.oversized}
    assert_same_rows([(row.batch_id, len(row.body.encode())) for row in bodies], sizes)


@pytest.mark.parametrize("kind", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name, cap", [("publish_feed", 500_000), ("chunk_by_size", 4000)]
)
def test_records_are_batched_once_with_bounded_batch_count(outcome, name, cap):
    encoded = run_duckdb(outcome.data_dir, statement("encode_records"))[1]
    record_sizes = {row[:4]: row[5] for row in encoded}
    if name == "publish_feed":
        sql = "SELECT * REPLACE (value::TEXT::DOUBLE AS value) FROM feed_rows WHERE value NOT NULL"
        assert_same_rows(
            [row[:5] for row in outcome.rows], duckdb_rows(outcome.data_dir, sql)
        )
    else:
        expected = [(*key, size, size + 11 > cap) for key, size in record_sizes.items()]
        assert_same_rows([row[:6] for row in outcome.rows], expected)

    body_sizes = defaultdict(lambda: 10)
    batched = [row for row in outcome.rows if row.batch_id is not None]
    for row in batched:
        body_sizes[row.batch_id] += record_sizes[row[:4]] + 1
    assert len(batched) == sum(size + 11 <= cap for size in record_sizes.values())
    assert all(row.body_bytes == body_sizes[row.batch_id] <= cap for row in batched)
    assert len(body_sizes) <= 3 + 1.2 * sum(body_sizes.values()) / cap
