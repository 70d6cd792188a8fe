"""Tests for table storage: idempotency, late-arriving data and recovery from interrupted runs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import ITEM, SALES_ORDER
from tallyhouse.plans import rollup
from tallyhouse.plans.changes import DocumentTable, upsert_dashboard
from tallyhouse.plans.daily_totals import daily_backlog
from tallyhouse.plans.page_store import PageStore
from tallyhouse.plans.quality import screen_documents
from tallyhouse.queries.statements import statement
from tallyhouse.sources.tables import DataFolder
from tallyhouse.storage import tables
from tallyhouse.storage.tables import KeyedTable, Table
from tallyhouse.storage.workspace import new_folder, shared_folder, staged
from tests.building import (
    FEED_SCHEMA,
    body,
    day,
    make_deletion,
    document,
    make_df,
    item,
    make_line,
    make_page,
    update,
)
from tests.comparing import assert_same_rows, run_duckdb
from tests.faults import Stopped, fail_before_commit


def make_order_page(page_id, order_day, quantity, **page_kwargs):
    return make_page(
        page_id, body([document(1, order_day, [make_line(1, quantity)])]), **page_kwargs
    )


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 1)


def test_workspace_uses_checkpoint_dir_and_cleans_up_staging(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert root in new_folder(spark, "trial")
    with staged(spark.range(3)) as df:
        files = [Path(name.removeprefix("file:")) for name in df.inputFiles()]
        assert all(root in str(path) and path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_write_preserves_previous_table(spark, folder):
    table = Table(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot = table.replace(spark.range(2))
    with fail_before_commit(), pytest.raises(Stopped):
        table.replace(spark.range(50))
    assert Table(spark, folder).read().count() == 2

    table.replace(spark.range(3))
    table.append(spark.range(4))
    assert (first_snapshot.count(), Table(spark, folder).read().count()) == (2, 7)
    assert len(table.log.unused()) == 2


def test_keyed_table_upsert_restatement_and_compaction(spark, folder, eager_compaction):
    schema = "day int, member string, value int"
    table = KeyedTable(spark, folder, ["day", "member"])
    table.replace(
        make_df(spark, schema, [(1, None, 1), (2, None, 2), (2, "a", 3), (3, "a", 4)])
    )
    table.upsert(make_df(spark, schema, [(1, None, 10)]))
    table.restate(
        make_df(spark, "day int", [(2,), (3,)]),
        make_df(spark, schema, [(2, "a", None)]),
    )
    assert len(table.log.live()) == 2
    assert_same_rows(table.read(), [(1, None, 10), (2, "a", None)])
    assert_same_rows(
        table.last_change("value").filter("day < 3"),
        [
            (1, None, False, True, True, 10, 10),
            (2, None, True, True, False, 2, None),
            (2, "a", True, True, True, 3, None),
        ],
    )


def test_small_batches_are_compacted_without_rewriting_base_commit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 3)
    table = KeyedTable(spark, folder, ["id"])
    table.replace(spark.range(50_000))
    base_commit = table.log.live()[0]
    for deleted_id in range(6):
        table.restate(spark.range(deleted_id, deleted_id + 1), spark.range(0))
    assert table.log.live()[0] == base_commit and len(table.log.live()) <= 4
    assert tuple(table.read().agg(F.min("id"), F.count("*")).first()) == (6, 49_994)


def test_stale_update_does_not_overwrite_newer_or_restore_deleted_rows(
    spark, folder, eager_compaction
):
    table = DocumentTable(spark, folder)
    table.load_pull(
        make_df(spark, "item_docs", [item(n, "pulled") for n in (1, 2, 3, 3)])
    )
    newer = make_df(
        spark, "item_updates", [update(1, 9, item(1, "new")), make_deletion(2, 9, 2)]
    )
    stale = make_df(
        spark, "item_updates", [update(n + 2, 1, item(n, "late")) for n in (1, 2)]
    )
    table.merge(newer)
    table.compact()
    assert len(table.log.live()) == 1
    for batch in (stale, newer):
        table.merge(batch)
        assert_same_rows(
            table.read().select("id", "name"), [(1, "new"), *[(3, "pulled")] * 2]
        )


def test_interrupted_dashboard_upsert_can_be_retried(spark, folder):
    def upsert(values):
        feed = make_df(
            spark,
            FEED_SCHEMA,
            [("M", day(n), None, None, v) for n, v in values.items()],
        )
        return {
            r.date.day: (r.value, r.state)
            for r in upsert_dashboard(feed, folder).collect()
        }

    upsert({1: 1, 2: 2, 3: 3})
    new_values = {1: 1, 2: 5, 3: None, 4: 4}
    with fail_before_commit(), pytest.raises(Stopped):
        upsert(new_values)
    expected = {
        1: (1, "unchanged"),
        2: (5, "changed"),
        3: (3, "stale"),
        4: (4, "inserted"),
    }
    assert upsert(new_values) == expected
    assert upsert(new_values) == {**expected, 2: (5, "unchanged"), 4: (4, "unchanged")}


def test_commit_log_prunes_only_its_own_superseded_markers(spark, folder):
    Table(spark, folder).replace(spark.range(1))
    table = Table(spark, folder)
    for n_rows in (2, 3, 4):
        table.replace(spark.range(n_rows))
    assert [path.name[:10] for path in sorted(Path(folder).glob("_commits/0*"))] == [
        "0000000000",
        "0000000003",
    ]
    assert Table(spark, folder).read().count() == 4


def test_refresh_rewrites_only_affected_days_and_recovers_from_interruption(
    spark, folder, eager_compaction
):
    metric = daily_backlog(spark, folder)
    metric.load(
        make_df(
            spark,
            "salesorder_docs",
            [document(n, n, [make_line(1, n)]) for n in (1, 2, 3)],
        )
    )
    updates = make_df(
        spark, "salesorder_updates", [update(1, 0, document(1, 2, [make_line(1, 10)]))]
    )
    with fail_before_commit("/backlog/"), pytest.raises(Stopped):
        metric.apply(updates)

    daily_backlog(spark, folder).apply(updates)
    changes = [(day(1), "removed", 1, None), (day(2), "changed", 2, 12)]
    assert_same_rows(metric.last_changes(), changes)
    written = spark.read.parquet(f"{metric.log.live()[-1]}/days")
    assert_same_rows(written.select("date"), [(day(1),), (day(2),)])

    metric.apply(updates)
    assert metric.last_changes().isEmpty() and len(metric.log.live()) == 2
    assert_same_rows(metric.read(), [(day(2), 12), (day(3), 3)])


def corrupt_all_buckets_but_one(folder):
    """Corrupt 19 of the 20 buckets so that a job fails if it reads any of them."""
    bucket_dirs = [
        path for path in Path(folder).rglob("id_bucket=*") if path.name != "id_bucket=7"
    ]
    assert len({path.name for path in bucket_dirs}) == 19
    for file in (file for path in bucket_dirs for file in path.glob("*.parquet")):
        file.write_bytes(b"ruined for the test")


def test_one_changed_order_reads_one_bucket(spark, folder):
    metric = daily_backlog(spark, folder)
    orders = [document(n << 16, 1, [make_line(1, 1)]) for n in range(20)]
    metric.load(make_df(spark, "salesorder_docs", orders))
    corrupt_all_buckets_but_one(folder)
    metric.apply(make_df(spark, "salesorder_updates", [make_deletion(1, 0, 7 << 16)]))
    assert_same_rows(metric.read(), [(day(1), 19)])


def test_one_changed_item_reads_one_bucket(spark, folder):
    history = rollup.item_history(spark, folder)
    history.load(make_df(spark, "item_docs", [item(n << 16, "old") for n in range(20)]))
    corrupt_all_buckets_but_one(folder)
    history.apply(make_df(spark, "item_updates", [update(1, 0, item(7 << 16, "new"))]))
    written = spark.read.parquet(history.summary.log.live()[-1]).filter("_present")
    assert_same_rows(written.select("name"), [("old",), ("new",)])


def test_item_history_is_independent_of_load_order(spark, data_dirs, folder):
    data = DataFolder(spark, data_dirs["awkward"])
    history = rollup.item_history(spark, folder)
    history.load(data.documents(ITEM))
    for batch_filter in ("update_id >= 60", "update_id < 80", "true"):
        history.apply(data.updates(ITEM).filter(batch_filter))
    _, expected = run_duckdb(data_dirs["awkward"], statement("item_history"))
    assert_same_rows(history.summary.read(), expected)


def test_interrupted_load_resumes_without_duplicates(spark, folder):
    fetches = [make_order_page(n, 1, 10**n, start=1 + 200 * n) for n in range(4)]
    pages = make_df(spark, "api_pages", fetches)
    store = PageStore(spark, folder)
    assert store.load_in_slices(pages, slices=2, stop_after=1) == 2
    with fail_before_commit(), pytest.raises(Stopped):
        store.load(pages)
    assert len(store.log.unused()) == 1
    assert_same_rows(store.contents(), [(1, "salesorder", 2, 2, 11)])

    restarted = PageStore(spark, folder)
    assert restarted.load(pages) == 2
    commits = restarted.log.live()
    assert (
        restarted.load_in_slices(pages, slices=2) == 0
        and restarted.log.live() == commits
    )
    assert_same_rows(restarted.contents(), [(1, "salesorder", 4, 4, 1111)])


def test_newer_fetch_supersedes_rows_even_if_invalid(spark, folder, eager_compaction):
    store = PageStore(spark, folder)
    fetches = [
        make_order_page(1, 1, 5),
        make_order_page(2, 2, 6, start=201),
        make_order_page(3, 2, None, start=401),
    ]
    store.load(make_df(spark, "api_pages", fetches))
    refetches = [
        make_order_page(4, 3, 7, minutes=9),
        make_page(5, "cut off", start=201, minutes=9),
    ]
    store.load(make_df(spark, "api_pages", refetches))
    assert len(store.log.live()) == 1
    assert (
        store.load(make_df(spark, "api_pages", [make_order_page(6, 1, 8, minutes=1)]))
        == 0
    )

    assert_same_rows(
        store.daily_units().select("date", "value"), [(day(2), None), (day(3), 7)]
    )
    assert_same_rows(store.tables().read(SALES_ORDER, "quantity"), [(1, None), (1, 7)])
    assert_same_rows(store.quarantine().select("body"), [("cut off",)])


def test_partial_compaction_does_not_restore_superseded_pages(
    spark, folder, monkeypatch
):
    store = PageStore(spark, folder)
    for version in (1, 2, 3):
        if version == 3:
            monkeypatch.setattr(store.log, "to_compact", lambda: store.log.live()[1:])
        store.load(
            make_df(spark, "api_pages", [make_order_page(version, version, version)])
        )
    assert len(store.log.live()) == 2
    assert_same_rows(store.contents(), [(1, "salesorder", 1, 1, 3)])
    assert_same_rows(store.daily_units(), [(1, "Units_Sold", day(3), 3)])


def test_every_document_is_either_clean_or_quarantined(spark, data_dirs, folder):
    orders = DataFolder(spark, data_dirs["awkward"]).documents(SALES_ORDER)
    result = screen_documents(orders, SALES_ORDER, folder)
    combined = result.clean.union(result.quarantine.drop("faults"))
    assert_same_rows(
        *[df.select(F.to_json(F.struct("*"))) for df in (combined, orders)]
    )
    assert (
        result.clean.count() and result.quarantine.filter("size(faults) = 0").isEmpty()
    )
