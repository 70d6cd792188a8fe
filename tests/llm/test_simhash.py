import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import near_duplicates
from tallyhouse.llm.simhash import drop_near_duplicates, find_fingerprint_components
from tallyhouse.storage import files, workspace
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_words,
    make_df,
    make_prose,
    write_corpus,
)
from tests.llm.resources import max_python_steps_per_task

DOCS = [
    *[(i, make_prose(i % 15, 900) + " more" * (i // 15)) for i in range(60)],
    (100, "One"),
    (101, "one  TWO"),
    (102, "one\vtwo"),
    (103, "a b c d"),
    (104, make_prose(0, 20_000)),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text):
    words = ascii_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            g
            for g in groups
            if any((fingerprint ^ member).bit_count() <= max_distance for member in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def expected_rows():
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in DOCS]
    for group in reference_groups(value for _, value in fingerprints):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [(doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members]


def test_groups_match_brute_force(spark, tmp_path):
    actual = near_duplicates(spark, write_corpus(tmp_path, DOCS)).collect()
    groups = list(expected_rows())
    assert Counter(map(tuple, actual)) == Counter(
        row for group in groups for row in group
    )
    assert any(len({value for _, value, _ in group}) > 1 for group in groups)


@pytest.mark.parametrize(
    "max_distance, shard_size", [(3, 512), (3, 40), (5, 512), (0, 1)]
)
def test_components_match_reference_for_dense_cluster_and_chain(
    spark, max_distance, shard_size
):
    rng = random.Random(7)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.choice([2, 3, 3, 3, 4])))
    fingerprints = {*chain, *[flip_bits(centre, rng.randint(1, 6)) for _ in range(600)]}
    signed_df = spark.createDataFrame(
        [(v - (v >> 63 << 64),) for v in fingerprints], "fingerprint long"
    )
    actual = defaultdict(set)
    for row in find_fingerprint_components(
        signed_df, max_distance, shard_size
    ).collect():
        actual[row.component].add(row.fingerprint % 2**64)
    expected = [
        group
        for group in reference_groups(fingerprints, max_distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_converges_when_duplicate_fingerprints_exceed_shard_size(spark):
    fingerprints = spark.createDataFrame(
        [(0,)] * 50 + [(7,), (-1,)], "fingerprint long"
    )
    components = find_fingerprint_components(fingerprints, shard_size=8).collect()
    assert sorted(row.fingerprint for row in components) == [0, 7]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    conflicting_columns = {
        name: F.lit("own") for name in ("key", "copy", "fingerprint", "keeper")
    }
    docs = make_df(spark, DOCS).withColumns(conflicting_columns)
    deduplicated = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        group[0][2] for group in expected_rows()
    )
    assert set(deduplicated) <= set(docs.collect())


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert near_duplicates(spark, write_corpus(tmp_path)).isEmpty()


def test_tasks_use_at_most_one_python_worker(spark, monkeypatch):
    python_step_counts = []

    def spy_write_parquet(df, path):
        python_step_counts.append(
            max_python_steps_per_task(df._jdf.queryExecution().executedPlan())
        )
        files.write_parquet(df, path)

    monkeypatch.setattr(workspace, "write_parquet", spy_write_parquet)
    components = find_fingerprint_components(
        spark.range(4).toDF("fingerprint")
    ).collect()
    assert list(Counter(row.component for row in components).values()) == [4]
    assert max(python_step_counts) == 1
