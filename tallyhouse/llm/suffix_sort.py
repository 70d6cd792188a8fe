"""Depth-limited suffix sorting using most-significant-digit (MSD) radix sort."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.arrays import run_start_mask

DIGIT_BYTES = 8


class RadixDigitReader:
    """Reads bytes at arbitrary buffer positions as integers that preserve lexicographic order."""

    def __init__(self, data: np.ndarray):
        padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
        self._overlapping = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def at(self, positions: np.ndarray | slice, n_bytes: int) -> np.ndarray:
        """Return one radix digit per position, built from `n_bytes` bytes (capped at eight)."""
        digits = self._overlapping[positions].byteswap()
        return (
            digits >> 8 * (DIGIT_BYTES - n_bytes) if n_bytes < DIGIT_BYTES else digits
        )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first `depth` bytes and return those still tied, in sorted order.

    `suffixes` are positions in `data`, already grouped into buckets marked by `is_bucket_start`.
    Each pass sorts every bucket by its next digit and splits it where that digit changes.
    Singleton buckets are fully sorted and are dropped from later passes.
    """
    reader = RadixDigitReader(data)
    suffixes, is_bucket_start = _filter_tied_suffixes(suffixes, is_bucket_start)
    for offset in range(0, depth, DIGIT_BYTES):
        digits = reader.at(suffixes + offset, depth - offset)
        digit_changed = run_start_mask(digits) & ~is_bucket_start
        if not digit_changed.any():
            continue
        bucket_ids = np.cumsum(is_bucket_start)
        needs_sort = np.zeros(bucket_ids[-1] + 1, bool)
        needs_sort[bucket_ids[digit_changed]] = True
        target = np.flatnonzero(needs_sort[bucket_ids])
        source = target[
            _argsort_by_bucket_and_digit(bucket_ids[target], digits[target])
        ]
        suffixes[target], digits[target] = suffixes[source], digits[source]
        suffixes, is_bucket_start = _filter_tied_suffixes(
            suffixes, is_bucket_start | run_start_mask(digits)
        )
    return suffixes


def _argsort_by_bucket_and_digit(
    bucket_ids: np.ndarray, digits: np.ndarray
) -> np.ndarray:
    """Argsort by bucket, then digit. Two plain integer sorts are much faster than `lexsort`."""
    digit_order = np.argsort(digits)
    return digit_order[
        np.sort(bucket_ids[digit_order] << 32 | np.arange(len(digits))) & 0xFFFFFFFF
    ]


def _filter_tied_suffixes(
    suffixes: np.ndarray, is_bucket_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    tied_indices = np.flatnonzero(
        ~(is_bucket_start & np.append(is_bucket_start[1:], True))
    )
    return suffixes[tied_indices], is_bucket_start[tied_indices]
