import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_packs,
    solve_repeat_counts,
)
from tallyhouse.llm.queries import TOKENIZER_FILE, packed_pieces
from tallyhouse.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_prose, write_corpus

SPACES = [*" \n\t\r\v\x1c\x85\xa0\u2003\u3000", "  "]
FRAGMENTS = [*SPACES, *".,!'\"-aZ7éŁж×÷日🙂", "'s", "'ll", "the", "<|endoftext|>"]


@cache
def loaded(name):
    return Tokenizer.from_file(tokenizer_path(name)), DocumentEncoder(
        tokenizer_path(name), 0
    )


def reference_token_ids(text, name=TOKENIZER_FILE):
    return [*loaded(name)[0].encode(text or "", add_special_tokens=False).ids, 0]


def count_shuffled_rows(plan, column):
    """Count the rows written by an executed plan's shuffles that include the given column."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    shuffles_column = plan.nodeName() == "Exchange" and column in list(
        plan.schema().fieldNames()
    )
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return rows_written + sum(count_shuffled_rows(child, column) for child in children)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = loaded(name)[1].encode(pa.array(texts, pa.string()))
    actual = [part.tolist() for part in np.split(ids, offsets)[1:-1]]
    assert actual == [reference_token_ids(text, name) for text in texts]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 100, 10**6]), min_size=1, max_size=40))
def test_repeat_counts_are_optimal_and_plan_uses_each_piece_once(counts):
    histogram = np.array([0, *counts])
    combinations = find_exact_fit_combinations(histogram)
    repeats = solve_repeat_counts(combinations, histogram)
    residual = histogram - np.bincount(
        combinations.ravel(), repeats.repeat(3), len(histogram)
    )
    gains = (residual[combinations] * combinations / len(histogram)).sum(axis=1)
    assert (
        (repeats >= 0).all()
        and (gains < 0.01).all()
        and (gains[repeats > 0] > -0.01).all()
    )

    packs = plan_packs(histogram)
    packed_counts = sum(
        p.repeats * np.bincount(p.lengths, minlength=len(histogram)) for p in packs
    )
    assert (packed_counts == histogram).all() and all(
        sum(p.lengths) <= len(counts) for p in packs
    )


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([4, 4, 3, 3, 3, 3] * 10**3, minlength=11)
    assert [tuple(pack) for pack in plan_packs(histogram)] == [((4, 3, 3), 2000)]


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = (
        [(i, make_prose(i, i % 50)) for i in range(150)]
        + [(200, "copy")] * 80
        + EDGE_CASE_ROWS
    )
    docs = make_df(spark, rows).withColumns(
        dict.fromkeys(("ids", "block", "length"), F.lit("own"))
    )
    pieces = pack_documents(
        docs, DocumentEncoder(tokenizer_path(TOKENIZER_FILE), 0), window=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, 9, 64).collect()
    }

    actual = Counter()
    for piece in pieces.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        for position, token in enumerate(ids.tolist(), piece.start):
            actual[piece.doc_id, piece.doc_tokens, position, token] += 1
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (i, len(ids), *x) for i, ids in encoded for x in enumerate(ids)
    )
    for row in sequences.values():
        n_ids = sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[n_ids:].tolist() == [9] * (64 - n_ids)
    assert sorted(sequences) == list(range(len(sequences)))


def test_sample_packs_contiguously_with_minimal_padding(spark, sample_dir):
    texts = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    ids = {doc_id: np.array(reference_token_ids(text), "<u4") for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    for piece in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        >= 0.995 * 1024 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 1024


def test_full_windows_are_not_shuffled(spark, request):
    request.getfixturevalue("settings")({"spark.sql.adaptive.enabled": "false"})
    docs = make_df(spark, [(i, make_prose(i, 300)) for i in range(20)])
    pieces = pack_documents(
        docs, DocumentEncoder(tokenizer_path(TOKENIZER_FILE), 0), window=16
    )
    n_remainders = sum(piece.length < 16 for piece in pieces.collect())
    assert (
        0
        < count_shuffled_rows(pieces._jdf.queryExecution().executedPlan(), "ids")
        <= n_remainders
    )


def test_empty_table_returns_no_pieces(spark, tmp_path):
    assert packed_pieces(spark, write_corpus(tmp_path)).isEmpty()
