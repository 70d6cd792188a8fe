"""Test streaming jobs batch by batch, including failures that make Spark replay a micro-batch."""

from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.publish.senders import FolderSender
from tallyhouse.streaming import documents, pages, updates
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.replay import Replay, read_inbox
from tests.building import (
    SCHEMAS,
    body,
    day,
    make_deletion,
    document,
    make_df,
    make_line,
    make_timestamp,
    make_page,
    update,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.faults import Stopped


class Inbox:
    """A streaming file source that tests append rows to as Parquet files."""

    def __init__(self, spark, tmp_path, table):
        self._folder = tmp_path / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_inbox(spark, str(self._folder), SCHEMAS[table])

    def add(self, *rows):
        write_table(self._folder / f"{next(self._numbers)}.parquet", self._table, rows)


def process_available(job):
    job.start(availableNow=True).awaitTermination()
    return job.result()


def crash_after_batch(job):
    """Process a micro-batch, then fail before Spark commits it to the checkpoint."""

    def process_then_fail(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_available(replace(job, on_batch=process_then_fail))


def test_replay_delivers_every_row_once_in_three_batches(spark, folder):
    replay = Replay(spark, f"{folder}/replay")
    ids_by_batch = {}

    def record_batch(batch_df, batch_id):
        ids_by_batch[batch_id] = [row.id for row in batch_df.collect()]

    stream_df = replay.stream("numbers", spark.range(60), ["id"])
    replay.run(StreamJob(stream_df, folder, record_batch, lambda: None))
    assert list(ids_by_batch) == [0, 1, 2] and all(ids_by_batch.values())
    assert sorted(sum(ids_by_batch.values(), [])) == list(range(60))


def test_state_store_uses_rocksdb_and_given_partitions_without_changing_session(
    spark, tmp_path, folder
):
    inbox = Inbox(spark, tmp_path, "salesorder_updates")
    inbox.add(make_deletion(1, 0, 1))
    query = updates.restated_days(inbox.stream, folder).start(
        partitions=2, availableNow=True
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert list(tmp_path.rglob("*.changelog"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_shipment_batch_replay_is_idempotent(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path, "shipment_docs")
    items_df = make_df(
        spark, "id long, category string", [(1, None), (1, None), (2, "PODS")]
    )

    def make_job():
        return documents.units_shipped_by_category(inbox.stream, items_df, folder)

    inbox.add(document(1, 9, [make_line(1, 0.002), make_line(2, None)]))
    assert_same_rows(
        process_available(make_job()), [(day(9), None, 0), (day(9), "PODS", None)]
    )
    late_shipment = document(3, 1, [make_line(2, 4)])
    inbox.add(
        document(2, 9, [make_line(1, 0.498), make_line(2, 3), make_line(7, 1)]),
        late_shipment,
    )
    crash_after_batch(make_job())
    assert_same_rows(
        process_available(make_job()),
        [(day(9), None, 1), (day(9), "PODS", 3), (day(1), "PODS", 4)],
    )


def test_document_redelivered_after_restart_is_deduplicated(spark, tmp_path, folder):
    builds, shipments = (
        Inbox(spark, tmp_path, table) for table in ("build_docs", "shipment_docs")
    )
    job = documents.daily_units(builds.stream, shipments.stream, folder)
    original_doc = document(1, 1, [make_line(1, 2), make_line(1, 2)])
    builds.add(original_doc, original_doc)
    crash_after_batch(job)
    builds.add({**original_doc, "archived": "yes"}, document(1, 1, None))
    shipments.add(original_doc)
    assert_same_rows(process_available(job), [(day(1), 2, 1, 4, 4)])


def test_backlog_handles_date_changes_deletions_and_late_updates(
    spark, tmp_path, folder
):
    inbox = Inbox(spark, tmp_path, "salesorder_updates")
    snapshot_df = make_df(
        spark,
        "salesorder_docs",
        [document(n, n, [make_line(1, n)]) for n in (1, 2, 3, 3)],
    )

    def make_job():
        return updates.open_sales_amount(snapshot_df, inbox.stream, folder)

    inbox.add(update(1, 9, document(1, 4, [make_line(1, 7)])), make_deletion(2, 9, 2))
    crash_after_batch(make_job())
    assert_same_rows(process_available(make_job()), [(day(3), 6), (day(4), 7)])
    inbox.add(
        update(3, 1, document(2, 2, [make_line(1, 50)])),
        update(4, 1, document(3, 3, [make_line(1, 3)], closed=True)),
    )
    assert_same_rows(process_available(make_job()), [(day(3), 0), (day(4), 7)])


def test_updates_are_deduplicated_across_batches(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path, "salesorder_updates")
    job = updates.restated_days(inbox.stream, folder)
    backdated_update = update(1, 0, document(1, date="2024-12-01"))
    inbox.add(backdated_update)
    process_available(job)
    inbox.add(backdated_update, make_deletion(2, 5, 1))
    assert_same_rows(process_available(job), [(make_timestamp(0).date(), 2, 1, 1, 31)])


def test_pull_progress_advances_and_regresses_on_failed_refetch(
    spark, tmp_path, folder
):
    inbox = Inbox(spark, tmp_path, "api_pages")
    job = pages.track_pull(inbox.stream, folder)
    for page, expected_progress in [
        (make_page(1, body([{}]), start=201), (False, 1, 0, 0)),
        (make_page(2, body([{}] * 200)), (True, None, 2, 201)),
        (make_page(3, body(status="error"), start=201), (False, 201, 1, 200)),
    ]:
        inbox.add(page)
        assert_same_rows(
            process_available(job), [(1, "salesorder", "no", *expected_progress)]
        )


def test_page_batch_replay_is_idempotent(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path, "api_pages")
    inbox.add(make_page(1, body([document(1, 1, [make_line(1, 5)])]), "build"))
    crash_after_batch(pages.ingest_pages(inbox.stream, folder))
    totals_df = process_available(pages.ingest_pages(inbox.stream, folder))
    assert_same_rows(totals_df, [(1, "Units_Built", day(1), 5)])


def test_failed_send_stops_stream_and_restart_retries_batch(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path, "salesorder_docs")
    sender = FolderSender(f"{folder}/sent")
    inbox.add(document(1, 1, [make_line(1, 1)]), document(2, 2, [make_line(1, 2)]))
    process_available(documents.publish_units_sold(inbox.stream, folder, sender))

    inbox.add(document(3, 1, [make_line(1, 10)]), document(4, 3, [make_line(1, None)]))
    with pytest.raises(StreamingQueryException, match="was not accepted"):
        process_available(
            documents.publish_units_sold(inbox.stream, folder, lambda push: False)
        )
    process_available(documents.publish_units_sold(inbox.stream, folder, sender))
    delivered_rows = sender.received(spark).orderBy("batch_id", "date").collect()
    assert [(row.date, row.value) for row in delivered_rows] == [
        (day(1), 1),
        (day(2), 2),
        (day(1), 11),
    ]
