import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tallyhouse.llm.queries import benchmark_contamination
from tallyhouse.llm.wu_manber import PatternSet
from tallyhouse.storage.workspace import checkpoint
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_words,
    make_df,
    make_prose,
    write_corpus,
)

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = make_prose("question", 30, "fr").split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:20])),
    (10, " ".join(QUESTION[5:20])),
    (3, "Very same, ROW?"),
    (4, "日本語"),
    (5, "?!"),
    (6, None),
    (None, "without an id"),
]
DOCS = [
    (1, "x " * 247 + " ".join(QUESTION[:13])),
    (2, "x " * 248 + " ".join(QUESTION[:13])),
    (3, " ".join(QUESTION[:12])),
    (4, " ".join(QUESTION[12:24])),
    (5, make_prose(5, 20_000) + " " + "--".join(QUESTION * 2)),
    *EDGE_CASE_ROWS,
]


def reference_overlap(text, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        words = ascii_words(item, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    words = ascii_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@given(st.integers(1, 9), st.integers(0, 700), st.integers(2, 6), st.integers(0, 99))
def test_wu_manber_finds_all_occurrences(length, n_words, vocab_size, seed):
    rng = np.random.default_rng(seed)
    words, text = rng.integers(vocab_size, size=20), rng.integers(
        -1, vocab_size, size=n_words
    )
    text = np.insert(text, n_words // 3, words)
    matches = PatternSet(words, np.arange(11), length).search(text)
    assert sorted(
        pair for starts, patterns in matches for pair in zip(starts, patterns)
    ) == [
        (start, pattern)
        for start in range(len(text))
        for pattern in range(11)
        if text[start : start + length].tolist()
        == words[pattern : pattern + length].tolist()
    ]


@pytest.mark.parametrize(
    "docs, items", [(DOCS, BENCHMARK_ITEMS), (DOCS, []), ([], BENCHMARK_ITEMS)]
)
def test_query_matches_brute_force(spark, tmp_path, docs, items):
    expected = []
    for doc_id, text in docs:
        n_words, n_hit, result = reference_overlap(text, items, 13)
        digest = hashlib.sha256(",".join(result).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_hit, len(result), digest, 20 * n_hit >= max(n_words, 1))
        )
    result = benchmark_contamination(
        spark, write_corpus(tmp_path, docs, benchmark=items)
    )
    assert list(map(tuple, result.collect())) == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_sharded_benchmark_matches_reference(spark):
    rng = random.Random(9)
    items = [
        (i % 9, " ".join(rng.choices("abc", k=rng.randint(3, 8)))) for i in range(12)
    ]
    docs = make_df(spark, [(i, " ".join(rng.choices("abcd", k=i))) for i in range(80)])
    result = find_benchmark_overlap(
        docs, make_df(spark, items, "benchmark"), window=5, shard_bytes=50
    )
    for text, overlap in result.select("text", "overlap").collect():
        assert (overlap.n_words, overlap.n_hit, overlap["items"]) == reference_overlap(
            text, items, 5
        )


@pytest.mark.parametrize("shard_bytes", [300, 2**20])
def test_search_tables_are_built_on_executors(spark, monkeypatch, shard_bytes):
    driver_pid = os.getpid()

    def build_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("Search tables were built outside a task")
        return PatternSet(*args)

    monkeypatch.setattr(decontamination, "PatternSet", build_on_executor_only)
    docs = make_df(spark, DOCS)
    items = make_df(spark, BENCHMARK_ITEMS, "benchmark")
    result = find_benchmark_overlap(docs, items, shard_bytes=shard_bytes).collect()
    assert len(result) == len(DOCS)
    for row in result:
        n_words, _, n_hit, items = row.overlap
        assert (n_words, n_hit, items) == reference_overlap(
            row.text, BENCHMARK_ITEMS, 13
        )


def test_only_matches_are_checkpointed_between_shards(spark, monkeypatch):
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(decontamination, "checkpoint", record_checkpoint)
    conflicting_columns = dict.fromkeys(
        ("key", "stored", "spans", "items"), F.lit("own")
    )
    docs = make_df(spark, DOCS).withColumns(conflicting_columns)
    result = find_benchmark_overlap(
        docs, make_df(spark, BENCHMARK_ITEMS, "benchmark"), shard_bytes=40
    ).collect()
    assert Counter(row[:-1] for row in result) == Counter(map(tuple, docs.collect()))
    for row in result:
        n_words, _, n_hit, items = row.overlap
        assert (n_words, n_hit, items) == reference_overlap(
            row.text, BENCHMARK_ITEMS, 13
        )

    n_matched_rows = sum(row.overlap.n_hit > 0 for row in result)
    assert len(checkpoints) > 1
    assert all(
        "text" not in df.columns and df.count() <= n_matched_rows for df in checkpoints
    )


def test_drops_rows_with_at_least_five_percent_overlap(spark):
    docs = make_df(spark, DOCS).withColumns(
        {"overlap": F.lit("own"), "matches": F.lit("own")}
    )
    cleaned = drop_contaminated(docs, make_df(spark, BENCHMARK_ITEMS[:2], "benchmark"))
    assert cleaned.collect() == [row for row in docs.collect() if row.doc_id != 1]
