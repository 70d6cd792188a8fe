import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import SLICE_BYTES
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeats import (
    _TASK_WAVES,
    _DistributedSuffixSort,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tallyhouse.llm.suffix_sort import find_tied_suffixes
from tests.comparing import executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_prose, write_corpus
from tests.llm.resources import peak_shuffle_share


def reference_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[start : start + window] for t in texts for start in range(len(t) - window + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        yield [run.span() for run in re.finditer(b"\1+", duplicate_mask)]


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes), st.integers(1, 20)
)
def test_tied_suffixes_are_sorted(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    window_counts = Counter(data[start : start + depth] for start in starts)
    tied_starts = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    assert len(set(tied_starts)) == len(tied_starts)
    expected = sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )
    assert [data[start : start + depth] for start in tied_starts] == expected


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_buckets_are_sorted_by_spark_and_can_span_arrow_batches(
    spark, settings, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rows = [
        (i, f"{make_prose(i, 10)} {make_prose(i % 9, 15, 'fr')} {make_prose(-i, 10)}")
        for i in range(30)
    ]
    result = find_duplicate_spans(make_df(spark, rows), window=40)
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result.collect()}
    assert spans == dict(enumerate(reference_spans(rows, 40)))
    assert "Sort [bucket" in executed_plan(result)


def test_buckets_are_processed_lazily():
    excerpt = {"start": [0], "n_windows": [1], "content": [b"same"]}
    batches = (
        pa.record_batch({"bucket": [i // 2], "key": [i], **excerpt}) for i in range(10)
    )
    runs = _DistributedSuffixSort(window=4, task_bytes=100, n_tasks=1).finish(batches)
    assert next(filter(len, runs))["key"].to_pylist() == [0, 1]
    assert len(list(batches)) == 7


def test_excerpt_shuffle_files_do_not_accumulate(spark):
    rows = [
        (i, f"{make_prose(i, 500)} {make_prose(i % 100, 60, 'fr')}") for i in range(200)
    ]
    spans = {}

    def run_job():
        for row in find_duplicate_spans(make_df(spark, rows)).collect():
            spans[row.doc_id] = list(map(tuple, row.spans))

    assert peak_shuffle_share(spark, run_job) < 0.65
    assert spans == dict(enumerate(reference_spans(rows, 200)))


def test_excerpt_batch_size_is_bounded():
    text = random.Random(1).randbytes(2 * SLICE_BYTES)
    input_batch = pa.record_batch({"key": [{"id": 1, "checksum": 2}], "text": [text]})
    sorter = _DistributedSuffixSort(window=200, task_bytes=2**24, n_tasks=4)
    output_batches = [
        batch
        for wave in range(_TASK_WAVES)
        for batch in sorter.deal(np.empty(0), wave, [input_batch])
    ]
    assert (
        sum(batch["n_windows"].to_numpy().sum() for batch in output_batches)
        == len(text) - 199
    )
    assert max(batch["content"].nbytes for batch in output_batches) < 1.1 * SLICE_BYTES


def test_query_matches_brute_force(spark, tmp_path):
    passage = make_prose("passage", 70, "fr")
    boundary_text = make_prose("exact", 80)
    rows = [
        *[
            (i, make_prose(i, 50, "de") + passage * (i % 3 == 0) + make_prose(-i, i))
            for i in range(1, 60)
        ],
        (100, f"<{boundary_text[:200]}>"),
        (101, f"[{boundary_text[:200]}]"),
        (102, f"<{boundary_text[-199:]}>"),
        (103, f"[{boundary_text[-199:]}]"),
        (104, passage[:150]),
        (105, passage[150:290]),
        (106, "ab" * 100 + "a"),
        (107, "cd" * 101),
        (108, make_prose("long", 15_000) + make_prose("long", 100)),
        *EDGE_CASE_ROWS,
    ]
    expected = Counter()
    for (doc_id, text), spans in zip(rows, reference_spans(rows, 200)):
        data, offsets = (text or "").encode(), [
            0,
            *[offset for span in spans for offset in span],
            None,
        ]
        cleaned = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        digest = hashlib.sha256(cleaned).hexdigest()
        expected[doc_id, len(data), len(data) - len(cleaned), len(spans), digest] += 1
    actual = repeated_passages(spark, write_corpus(tmp_path, rows)).collect()
    assert Counter(map(tuple, actual)) == expected
    bytes_removed = {row.doc_id: row.n_removed for row in actual}
    assert [bytes_removed[i] for i in range(100, 108)] == [200, 200, 0, 0, 0, 0, 0, 202]


@pytest.mark.parametrize(
    "window, task_bytes", [(2, 2**20), (13, 2**20), (40, 2**20), (40, 1500)]
)
def test_anchor_skew_and_task_size_do_not_change_spans(spark, window, task_bytes):
    rng = random.Random(8)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    rows = [
        (i % 150, f"{make_noise()}a line in nearly every text{make_noise()}")
        for i in range(400)
    ]
    actual = find_duplicate_spans(make_df(spark, rows), window, task_bytes).collect()
    expected = [
        (*row, spans) for row, spans in zip(rows, reference_spans(rows, window))
    ]
    assert sorted(
        (r.doc_id, r.text, list(map(tuple, r.spans))) for r in actual
    ) == sorted(expected)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ũ" share their last byte.
    rows = [
        (1, "1é-shared-é1"),
        (2, "2ũ-shared-è2"),
        (3, "-shared-"),
        (4, None),
        (5, ""),
    ]
    rows += [(6, "own"), (None, "x-shared-y"), (7, "row twice"), (7, "row twice")]
    docs = make_df(spark, rows).withColumns(
        dict.fromkeys(("spans", "key", "start"), F.lit("own"))
    )
    cleaned = remove_duplicate_spans(docs, window=6)
    assert cleaned.columns == docs.columns
    expected = [(1, "11"), (2, "22"), (4, None), (5, ""), (6, "own"), (None, "xy")]
    actual = cleaned.select("doc_id", "text", "spans").collect()
    assert Counter(map(tuple, actual)) == Counter((*row, "own") for row in expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_query_handles_empty_table_and_null_text(spark, tmp_path, rows):
    actual = repeated_passages(spark, write_corpus(tmp_path, rows)).collect()
    assert [row[1:4] for row in actual] == [(0, 0, 0)] * len(rows)
