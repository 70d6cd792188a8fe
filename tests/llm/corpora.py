"""Small test corpora. All text, including low-quality and toxic samples, is synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an re ed nd ha ing tion ble wh".split(),
    "de": "en ch ie ein ung sch ber keit ü ä pf tz".split(),
    "fr": "é è eau oi ou ment que elle eux ç ai tre".split(),
}
STOPWORDS = {
    "en": "the of and a is",
    "de": "der die und ist ein",
    "fr": "le la et est une",
}

# Null, empty and blank texts, a very long word, non-Latin scripts, a duplicate row, a duplicate
# id with different text, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "x" * 70_000),
    (9005, "Ünï 日本語 テキスト 🙂 İ ǅ a\x00b\x0bC"),
    (9006, "Twice the very same row"),
    (9006, "Twice the very same row"),
    (9006, "The same id with another text"),
    (None, "A row without an id"),
    (None, None),
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def make_prose(seed, n_words=120, lang="en") -> str:
    """Generate sentences of synthetic words mixed with the language's stopwords."""
    rng = random.Random(f"{seed}{lang}")

    def make_word():
        if rng.random() < 0.3:
            return rng.choice(STOPWORDS[lang].split())
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    words = [make_word() for _ in range(n_words)]
    sentences = [
        " ".join(words[i : i + 11]).capitalize() for i in range(0, n_words, 11)
    ]
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def make_junk_text(seed) -> str:
    """Generate low-quality text: all caps, symbol noise or a single repeated word."""
    words = make_prose(seed, 40 + seed % 90).split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return variants[seed % 3]


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def ascii_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the schema for `name`, filling omitted columns with nulls."""
    schema = pa.schema(_SCHEMAS[name].items())
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, name="documents"):
    return spark.createDataFrame(table(name, rows))


def write_corpus(folder: Path, documents=(), labels=(), benchmark=()) -> str:
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table(name, rows), folder / f"{name}.parquet")
    return str(folder)
