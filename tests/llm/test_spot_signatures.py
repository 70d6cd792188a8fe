import random
from itertools import groupby

import pytest
import regex
from pyspark.sql import functions as F

from tallyhouse.llm.spot_signatures import (
    ANCHORS,
    find_candidate_pairs,
    fingerprint_to_hex,
    pruned_jaccard_similarity,
    search_fingerprints,
    spot_signatures,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_prose


def reference_signatures(text, distance=1, chain_length=2):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    starts = []
    for is_anchor, run in groupby(range(len(words)), lambda i: words[i] in ANCHORS):
        run = list(run)
        starts += run if is_anchor or len(run) > 20 or len(run) == len(words) else []
    following_words = {
        start: [word for word in words[start + 1 :] if word not in ANCHORS]
        for start in starts
    }
    return {
        (words[start], *following_words[start][distance - 1 :: distance][:chain_length])
        for start in starts
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize("distance, chain", [(1, 2), (2, 3)])
def test_similarity_matches_jaccard_of_reference_signatures(spark, distance, chain):
    texts = [
        make_prose(1),
        make_prose(1).upper(),
        make_prose(1)[:400] + make_prose(2)[:300],
        "Home News Shop",
        "the",
    ]
    texts += [
        make_prose(1, lang="de"),
        "home, news; shop help",
        *[text for _, text in EDGE_CASE_ROWS],
    ]
    non_anchor_runs = [
        " ".join(f"item{n}" for n in range(length)) for length in (20, 21)
    ]
    texts += [
        template.format(run)
        for run in non_anchor_runs
        for template in ("{}", "{} the end", "a b the {}")
    ]
    pairs = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a string, b string"
    )
    signatures = [
        spot_signatures(F.col(column), ANCHORS, distance, chain) for column in "ab"
    ]
    for a, b, similarity in pairs.select(
        "a", "b", pruned_jaccard_similarity(*signatures, 0.001)
    ).collect():
        assert similarity == jaccard(
            *[reference_signatures(text, distance, chain) for text in (a, b)]
        )


def test_length_partitions_prune_only_pairs_below_the_threshold(spark):
    pairs = [(a, b) for a in range(1, 70) for b in range(a, 70)]
    sizes = spark.createDataFrame(pairs, "a int, b int")
    nested_sets = [F.sequence(F.lit(1), size) for size in "ab"]
    thresholds = (0.25, 0.44, 0.5, 0.8, 1)
    for a, b, *scores in sizes.select(
        "*", *[pruned_jaccard_similarity(*nested_sets, t) for t in thresholds]
    ).collect():
        for threshold, score in zip(thresholds, scores):
            assert score == a / b or score == 0 and a / b < threshold
            assert score == 0 or a / b >= threshold**2 - 1e-6


def test_fingerprints_are_deterministic_and_cover_full_text(spark):
    long_text = make_prose(4, 30_000)
    docs = make_df(
        spark,
        [
            (1, long_text),
            (2, long_text),
            (3, long_text + " the very end"),
            (4, None),
            (5, "…"),
        ],
    )
    fingerprints = docs.orderBy("doc_id").select(
        fingerprint_to_hex(spot_signatures(F.col("text")))
    )
    original, duplicate, extended, null, punctuation_only = [
        row[0] for row in fingerprints.collect()
    ]
    assert original == duplicate != extended and regex.fullmatch(
        "([0-9a-f]{8})+", original
    )
    assert null == punctuation_only == ""
    assert "Python" not in fingerprints._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold, n_rows", [(0.44, 200), (0.8, 200), (0.8, 0)])
def test_search_matches_brute_force(spark, threshold, n_rows):
    rng = random.Random(6)
    signature_sets = [
        frozenset(rng.sample(range(12), rng.randint(0, 11))) for _ in range(n_rows)
    ]
    rows = [
        (None, [1]),
        *[(i, sorted(signatures)) for i, signatures in enumerate(signature_sets)] * 2,
    ]
    corpus = spark.createDataFrame(rows, "doc_id long, signatures array<int>")
    corpus = corpus.withColumns({"likeness": F.lit("own"), "query_id": F.lit("own")})
    matches = search_fingerprints(corpus.filter("doc_id % 20 = 0"), corpus, threshold)
    assert sorted(map(tuple, matches.collect())) == sorted(
        (
            20 * signature_sets[::20].index(query),
            signature_sets.index(candidate),
            jaccard(query, candidate),
        )
        for query in set(signature_sets[::20])
        for candidate in set(signature_sets)
        if query and jaccard(query, candidate) >= threshold
    )


def test_shared_footer_adds_no_candidate_pairs(spark):
    footer = [-3, -2, -1]
    rows = [(i, [*footer, *range(20 * i, 20 * i + 20)]) for i in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, signatures array<int>")
    candidates = find_candidate_pairs(corpus.filter("doc_id % 20 = 0"), corpus)
    assert sorted(map(tuple, candidates.collect())) == [
        (i, i) for i in range(0, 600, 20)
    ]
