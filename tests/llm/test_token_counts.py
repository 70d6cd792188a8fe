import numpy as np
import pytest

from tallyhouse.llm.token_counts import count_tokens

SEPARATOR = 7
FILES = {
    "random": np.random.default_rng(3).integers(5, 15, 300).tolist(),
    "one-long": [1] * 100 + [SEPARATOR],
    "empty-documents": [SEPARATOR] * 5,
    "unterminated": [1, SEPARATOR, 2, 3],
    "no-separator": [SEPARATOR * 256] * 9,
    "empty": [],
}


def reference_scan(file_name, token_ids):
    rows, start = [], 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 3), ("<u4", 999)]
)
def test_merged_block_counts_match_sequential_scan(
    spark, tmp_path, dtype, block_tokens
):
    input_dir = tmp_path / "odd name 100%"
    input_dir.mkdir()
    for name, token_ids in FILES.items():
        np.array(token_ids, dtype).tofile(input_dir / name)
    rows = count_tokens(spark, str(input_dir), SEPARATOR, dtype, block_tokens).collect()
    actual = [(row.file.rpartition("/")[2], *row[1:]) for row in rows]
    assert sorted(actual) == sorted(
        row for name in FILES for row in reference_scan(name, FILES[name])
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).isEmpty()


def test_truncated_token_id_raises(spark, tmp_path):
    # Deliberately truncated: the file holds one and a half 2-byte token IDs.
    (tmp_path / "cut").write_bytes(b"\x07\x00\x01")
    with pytest.raises(Exception, match="ends within a 2-byte id"):
        count_tokens(spark, str(tmp_path), SEPARATOR)
