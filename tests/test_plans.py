"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import SALES_ORDER
from tallyhouse.operators import sizing
from tallyhouse.operators.joins import match
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.plans import backlog, items, metrics
from tallyhouse.plans.feed import metric_feed
from tallyhouse.plans.sql import TABLE_PROFILE, query_tables
from tallyhouse.publish.batches import (
    chunk_by_size,
    chunk_length_search,
    build_batch_bodies,
)
from tallyhouse.publish.records import encode_records
from tallyhouse.sources.pages import (
    is_valid_page,
    get_latest_page_ids,
    page_documents,
    parse_latest_fetches,
    parse_pages,
)
from tallyhouse.sources.tables import DataFolder
from tests.comparing import assert_same_rows, executed_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data(spark, data_dirs, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return DataFolder(spark, data_dirs["awkward"])


def get_read_schemas(df):
    return re.findall(r"ReadSchema: (.*)", executed_plan(df))


def test_scans_prune_unused_line_fields(data):
    assert sorted(get_read_schemas(metrics.units_sold_by_category(data.flat()))) == [
        "struct<date:string,lines:array<struct<item:struct<id:bigint>,quantity:decimal(18,6)>>>",
        "struct<id:bigint,category:string>",
    ]
    history = backlog.backlog_history(
        data.documents(SALES_ORDER), data.updates(SALES_ORDER)
    )
    assert not any("item" in schema for schema in get_read_schemas(history))


def test_sql_query_prunes_unused_line_fields(spark, data):
    schemas = " ".join(
        get_read_schemas(query_tables(spark, data.flat(), TABLE_PROFILE))
    )
    assert "quantity" in schemas and not re.search(
        "name|shipped|unitprice|department", schemas
    )


def test_semi_join_filters_unmatched_items_before_shuffle(data):
    above_scan = executed_plan(metrics.units_sold_by_item(data.flat())).split(
        "salesorder_docs"
    )[0]
    assert "LeftSemi" in above_scan.rpartition("Exchange hashpartitioning")[2]


def test_chunk_length_search_explodes_only_chunk_boundaries(data):
    plan = executed_plan(
        chunk_length_search(encode_records(metric_feed(data.flat())), 9000, 900)
    )
    assert re.search(r"Generate explode\(filter\(.*\[chunk_length", plan)


def test_session_tuning_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "77")
    DataFolder(session, "anywhere")
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"


def test_feed_shares_scans_across_series_and_avoids_python_udfs(data):
    plan = executed_plan(metric_feed(data.flat()))
    scans = Counter(re.findall(r"FileScan .*/(\w+)_docs", plan))
    assert scans == {
        "salesorder": 2,
        "build": 2,
        "shipment": 2,
        "workorder": 1,
        "item": 1,
    }
    assert "Python" not in plan


def test_feed_is_independent_of_broadcast_joins_and_time_zone(data, settings):
    expected = metric_feed(data.flat()).collect()
    settings({**NO_BROADCASTS, "spark.sql.session.timeZone": "America/Adak"})
    shuffled = metric_feed(data.flat())
    assert "Broadcast" not in executed_plan(shuffled)
    assert_same_rows(shuffled, expected)


def test_filters_do_not_reparse_pages(data):
    parsed = parse_pages(data.pages(), [SALES_ORDER])
    filtered = page_documents(
        parsed.filter(is_valid_page() & (F.col("count") > 1)), SALES_ORDER
    )
    assert executed_plan(filtered).count("from_json") == executed_plan(parsed).count(
        "from_json"
    )


@pytest.mark.parametrize("max_keys", [0, sizing.MAX_BROADCAST_KEYS])
def test_bodies_are_parsed_before_any_shuffle(data, settings, monkeypatch, max_keys):
    settings(NO_BROADCASTS)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", max_keys)
    parsed = parse_latest_fetches(data.pages())
    below_parse = re.search(
        r"from_json.*?FileScan[^\n]*", executed_plan(parsed), re.DOTALL
    )[0]
    assert "body:string" in below_parse and "Exchange" not in below_parse
    assert parsed.filter(is_valid_page() & F.col("body").isNotNull()).isEmpty()
    assert_same_rows(parsed.select("page_id"), get_latest_page_ids(data.pages()))


def test_rankings_apply_window_group_limit_before_shuffle(data):
    for ranked in (
        get_latest_records(data.updates(SALES_ORDER)),
        items.top_items_by_month(data.flat()),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", executed_plan(ranked))


def test_chunking_and_building_bodies_share_one_shuffle(spark):
    records = spark.range(100).select(F.col("id").cast("string").alias("record"))
    chunked = chunk_by_size(records.withColumn("n_bytes", F.length("record")))
    assert (
        executed_plan(build_batch_bodies(chunked, ["shard", "batch_id"])).count(
            "Exchange"
        )
        == 1
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.greatest("id", F.lit(55_000))
    )
    assert "skew=true" in executed_plan(match(df, df.groupBy("key").count(), ["key"]))


def test_keys_are_broadcast_only_within_count_threshold(spark, monkeypatch):
    keys = spark.range(3000).select(F.least("id", F.lit(9)).alias("id"))

    def has_broadcast_hint():
        return (
            "broadcast"
            in sizing.select_distinct_keys(keys, "id")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 9)
    assert not has_broadcast_hint()
