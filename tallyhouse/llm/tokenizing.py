"""Utilities for encoding text as token ids."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    WHITESPACE,
    strings_from_offsets,
    bytes_isin,
    concat_ranges,
    get_text_buffers,
)

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 64
# An optional space, then Latin or Cyrillic letters. Byte-level pre-tokenization never splits this.
_PLAIN_WORD = re.compile(
    " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0400-\u045f]+"
)
_LAST_PLAIN_LETTER = 0x45F


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text with a `tokenizers` JSON file and appends `end_id`.

    Null texts are treated as empty. The file is read once and serialized with the tasks. With
    `plain_text`, special tokens that appear in a text are encoded as ordinary text.

    Byte-level BPE never merges across words, so for these tokenizers texts are split at word
    boundaries and each distinct chunk is encoded only once. This gives the same ids much faster.
    """

    def __init__(self, path: str, end_id: int, plain_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._plain_text = plain_text
        self._cuts_words = _splits_at_word_boundaries(json.loads(self._definition))
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and the offsets that delimit each text."""
        data, offsets = get_text_buffers(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        chunks = strings_from_offsets(data, starts).dictionary_encode()

        encoded = self._encode_chunks(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        chunk_indices = chunks.indices.to_numpy()
        positions = concat_ranges(
            (sizes.cumsum() - sizes)[chunk_indices], sizes[chunk_indices]
        )
        ids = np.frombuffer(b"".join(encoded), np.uint32)[positions]

        bounds = np.append(0, sizes[chunk_indices].cumsum())[
            np.searchsorted(starts, offsets)
        ]
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def unload(self) -> None:
        """Release the parsed tokenizer and the chunk cache. Both are rebuilt on next use."""
        self._remembered.clear()
        vars(self).pop("_tokenizer", None)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> dict[int, str]:
        """Translation table from each `_PLAIN_WORD` character to its byte-level representation."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {
            code: pre_tokenize(chr(code))[0][0]
            for code in range(_LAST_PLAIN_LETTER + 1)
        }

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        encoded = list(map(self._remembered.get, chunks))
        cache_has_capacity = len(self._remembered) < _MAX_CACHED_CHUNKS
        tokenize_word = self._tokenizer.model.tokenize
        encode_batch = self._tokenizer.encode_batch_fast
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            chunk = chunks[index]
            if self._cuts_words and _PLAIN_WORD.fullmatch(chunk):
                # Fast path: a plain word can skip pre-tokenization, which dominates encoding time.
                ids = [
                    token.id
                    for token in tokenize_word(chunk.translate(self._byte_level))
                ]
            else:
                ids = encode_batch([chunk], add_special_tokens=False)[0].ids
            encoded[index] = array("I", ids).tobytes()
            if cache_has_capacity and len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
                self._remembered[chunk] = encoded[index]
        return encoded


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is guaranteed to split wherever `_find_word_boundaries` does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not is_byte_level or pre_tokenizer["add_prefix_space"]:
        return False
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _PLAIN_WORD.fullmatch(f"{token['content']}a")
        or _find_word_boundaries(
            np.frombuffer(f"a{token['content']}a".encode(), np.uint8)
        )[2:-2].any()
        for token in config["added_tokens"]
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions up to `len(data)` where byte-level pre-tokenization always splits.

    Boundaries occur at whitespace after a visible character, after an isolated newline, and at
    punctuation such as a period or comma after an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte UTF-8 character from U+00C0 onward is whitespace.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = is_visible | np.append(False, is_lead_byte)[:-1]
    is_letter = bytes_isin(data, string.ascii_letters.encode())

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & bytes_isin(data, WHITESPACE)[1:]
    is_boundary[1:-1] |= is_letter[:-1] & bytes_isin(data, b'!"#$%&()*,-./:;?')[1:]
    is_boundary[2:-1] |= (
        ends_visible[:-2] & (data[1:-1] == ord("\n")) & (is_visible | is_lead_byte)[2:]
    )
    return is_boundary
