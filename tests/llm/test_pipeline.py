from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import TOKENIZER_FILE
from tallyhouse.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    make_junk_text,
    make_prose,
    write_corpus,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = make_prose("passage", 60)
    question = make_prose("question", 30)
    texts = {
        i: make_prose(i, 60 + i) if i % 4 else make_junk_text(i) for i in range(120)
    } | {
        200: make_prose(1, 61),
        201: make_prose(2, 62).replace(" ", "  ", 1),
        202: f"{make_prose(202)}a{passage}b{make_prose(-202)}",
        203: f"{make_prose(203)}c{passage}d{make_prose(-203)}",
        204: f"{make_prose(204)} {question}",
    }
    docs = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    labels = [(i, int(i % 4 > 0), 0) for i in range(100)]
    corpus_dir = write_corpus(tmp_path, docs, labels, [(0, question)])
    pieces = (
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
        .orderBy("start")
        .collect()
    )

    changes_by_stage = {
        "quality": dict.fromkeys(range(0, 120, 4)),
        "near_duplicates": {200: None, 201: None},
        "repeated_passages": {i: texts[i].replace(passage, "") for i in (202, 203)},
        "decontamination": {204: None},
    }
    for stage, changes in changes_by_stage.items():
        texts = {i: text for i, text in (texts | changes).items() if text}
        output_rows = spark.read.parquet(f"{corpus_dir}/out/{stage}").collect()
        assert sorted(output_rows) == [
            (i, t, "en", "web", len(t)) for i, t in texts.items()
        ]

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    packed = {
        p.doc_id: b"".join(q.ids for q in pieces if q.doc_id == p.doc_id)
        for p in pieces
    }
    decoded = {
        i: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1]) for i, ids in packed.items()
    }
    assert decoded == texts


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality", 10),
        ("near_duplicates", 6),
        ("repeated_passages", 9),
        ("decontamination", 10),
    ],
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, tmp_path, name, n_rows
):
    extra_columns = dict.fromkeys(
        ("score", "key", "spans", "overlap", "component_id"), F.lit("own")
    )
    docs = make_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path))
    assert result.dtypes == docs.dtypes
    assert [set(row) for row in result.select(*extra_columns).collect()] == [
        {"own"}
    ] * n_rows


def test_packing_handles_edge_cases_and_ignores_extra_columns(spark, tmp_path):
    docs = make_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(("start", "ids_crc32"), F.lit("own"))
    )
    pieces = corpus_pipeline.pack(spark, docs, write_corpus(tmp_path)).collect()
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        i for i, _ in EDGE_CASE_ROWS
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
