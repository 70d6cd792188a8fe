"""Vectorised helpers for processing batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.session import register_pickle_by_value

WHITESPACE = b" \t\n\v\f\r"
# Intermediate arrays are many times larger than the text, so tasks process slices of this size.
SLICE_BYTES = 2 * 2**20


class TextUnits(NamedTuple):
    """Words or other units from a batch of texts, each with the index of its source text."""

    values: pa.Array
    owners: np.ndarray


def map_text_batches(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, one slice of complete texts at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts, n_bytes):
                yield func(texts[row_slice])
        release_memory()

    register_pickle_by_value()
    return F.arrow_udf(process_batches, return_type)(text)


def release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise retain it even while idle."""
    pa.default_memory_pool().release_unused()
    # The system pool uses the C allocator, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()


def slice_texts(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into slices of roughly `n_bytes`, without splitting any individual text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and the start offset of each string."""
    offsets = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that appear in `values`."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(values)] = True
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TextUnits:
    """Lowercase A-Z and split texts into words on ASCII `separators`, preserving order."""
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    in_word = ~bytes_isin(data, separators)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    n_words = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    words = strings_from_offsets(data[in_word], np.flatnonzero(is_word_start[in_word]))
    return TextUnits(words.cast(pa.string()), np.repeat(np.arange(len(texts)), n_words))


def group_by_parent(values: pa.Array, parents: np.ndarray, n_parents: int) -> pa.Array:
    """Group values into one list per parent index. Parents with no values get an empty list."""
    offsets = np.append(0, np.bincount(parents, minlength=n_parents).cumsum()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(parents, kind="stable"))
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is under `limit`."""
    prefix_sums = np.cumsum(weights) - weights
    starts = np.flatnonzero(run_start_mask(prefix_sums // limit)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(weights)])]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
