"""Split texts into excerpts so that identical windows are always shuffled to the same partition.

A window's anchor is its minimizer: the smallest hash of its short substrings. Identical windows
always share an anchor, and adjacent windows usually do (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). An excerpt is a run of consecutive windows
with the same anchor. Excerpts total about three times the text size, compared with 200 times for
individual 200-byte windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import concat_ranges, run_start_mask, get_text_buffers
from tallyhouse.llm.suffix_sort import DIGIT_BYTES, RadixDigitReader

_ANCHOR_BYTES = 16
# Windows per batch when computing anchors. This also bounds the length of an excerpt.
_WINDOW_BATCH_SIZE = 2**15
# 2 ** 64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """Runs of `n_windows` consecutive windows that share an `anchor` and begin at offset `start`."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Excerpts:
        return Excerpts(*[column[indexer] for column in self])


class TextBuffer:
    """A buffer of concatenated texts, viewed as sliding windows of `window` bytes."""

    def __init__(self, texts: pa.Array, window: int):
        data, self.offsets = get_text_buffers(texts)
        self._bytes = data.tobytes()
        self._window = window

    def excerpts(self) -> Excerpts:
        """Return excerpts that cover every window exactly once without crossing text boundaries."""
        change_positions, anchors = map(np.concatenate, zip(*self._anchor_changes()))
        start_limits = np.maximum(
            self.offsets[1:] - self._window + 1, self.offsets[:-1]
        )
        boundaries = np.sort(
            np.concatenate([change_positions, self.offsets, start_limits])
        )
        starts = boundaries[:-1][np.diff(boundaries) > 0]
        n_windows = np.diff(boundaries[run_start_mask(boundaries)])
        in_bounds = starts < start_limits[self.owners(starts)]
        excerpt_anchors = anchors[
            np.searchsorted(change_positions, starts[in_bounds], "right") - 1
        ]
        return Excerpts(
            starts[in_bounds], n_windows[in_bounds], excerpt_anchors.view(np.int64)
        )

    def single_windows(self, excerpts: Excerpts) -> Excerpts:
        """Split excerpts into single windows, using the hash of each whole window as its anchor."""
        starts = concat_ranges(excerpts.start, excerpts.n_windows)
        hashes = [
            xxh3_64_intdigest(self._bytes[start : start + self._window])
            for start in starts.tolist()
        ]
        return Excerpts(
            starts, np.ones_like(starts), np.array(hashes, np.uint64).view(np.int64)
        )

    def split_copies(self, excerpts: Excerpts) -> tuple[Excerpts, Excerpts]:
        """Return the excerpts deduplicated by content, and all excerpts that have a duplicate."""
        # Duplicates always share an anchor, so most excerpts need not be materialized and compared.
        _, anchor_ids, anchor_counts = np.unique(
            excerpts.anchor, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(anchor_counts[anchor_ids] > 1)
        seen: dict[bytes, int] = {}
        first_occurrences = map(
            seen.setdefault,
            self.contents(excerpts.take(candidates)),
            candidates.tolist(),
        )
        canonical_indices = np.arange(len(anchor_ids))
        canonical_indices[candidates] = np.fromiter(first_occurrences, np.int64)
        n_copies = np.bincount(canonical_indices, minlength=len(canonical_indices))
        return excerpts.take(n_copies > 0), excerpts.take(
            n_copies[canonical_indices] > 1
        )

    def contents(self, excerpts: Excerpts) -> Iterator[bytes]:
        """Return an iterator over the bytes of each excerpt."""
        ends = excerpts.start + excerpts.n_windows + self._window - 1
        return (
            self._bytes[start:end]
            for start, end in zip(excerpts.start.tolist(), ends.tolist())
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _anchor_changes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the window positions where the anchor changes and the new anchors."""
        yield np.empty(0, np.int64), np.empty(0, np.uint64)
        data = np.frombuffer(self._bytes, np.uint8)
        width = min(_ANCHOR_BYTES, self._window)
        hashes_per_window = self._window - width + 1
        for batch_start in range(0, len(data) - self._window + 1, _WINDOW_BATCH_SIZE):
            batch = data[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + self._window - 1
            ]
            anchors = _sliding_minimum(_hash_windows(batch, width), hashes_per_window)
            change_positions = np.flatnonzero(run_start_mask(anchors))
            yield batch_start + change_positions, anchors[change_positions]


def merge_adjacent_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs that start exactly where the previous one ends. `starts` must be ascending."""
    first_indices = np.flatnonzero(
        run_start_mask(starts - (np.cumsum(lengths) - lengths))
    )
    return starts[first_indices], np.add.reduceat(lengths, first_indices)


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes starting at each position."""
    digits = RadixDigitReader(data)
    hashes = np.ones(len(data) - width + 1, np.uint64)
    for offset in range(0, width, DIGIT_BYTES):
        hashes ^= digits.at(slice(offset, offset + len(hashes)), width - offset)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
