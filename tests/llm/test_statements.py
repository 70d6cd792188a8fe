import pytest

from tallyhouse.llm.queries import benchmark_contamination, repeated_passages
from tallyhouse.llm.statements import BENCHMARK_CONTAMINATION_SQL, REPEATED_PASSAGES_SQL
from tests.comparing import assert_same_rows, run_duckdb
from tests.llm.corpora import EDGE_CASE_ROWS, make_prose, write_corpus

PASSAGE = make_prose("passage", 60, "fr")
DOCS = [
    (i, f"{make_prose(i, i)} {PASSAGE * (i % 3)}{make_prose(-i, i % 4)}")
    for i in range(30)
] + EDGE_CASE_ROWS
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (10, PASSAGE[:150]),
    (3, "Same ROW?"),
    (4, None),
    (None, "日本語"),
]


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, tmp_path) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_corpus(
        tmp_path, DOCS if request.param == "odd" else [], benchmark=BENCHMARK_ITEMS
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(repeated_passages, REPEATED_PASSAGES_SQL, id="repeats"),
        pytest.param(
            benchmark_contamination, BENCHMARK_CONTAMINATION_SQL, id="contamination"
        ),
    ],
)
def test_query_matches_duckdb_sql(spark, corpus_dir, query, sql):
    result = query(spark, corpus_dir)
    expected_columns, expected_rows = run_duckdb(corpus_dir, sql)
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)
