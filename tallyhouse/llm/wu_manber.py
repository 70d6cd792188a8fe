"""Wu-Manber search (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

The alphabet consists of word ids. To vectorize the skip loop, the text is split into lanes whose
cursors advance in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_SLOTS_PER_PATTERN = 16
# The standard Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of `length`-word patterns, defined by their start offsets in `words`."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._words, self._starts = words, starts
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._slot_bits = (_SLOTS_PER_PATTERN * len(starts)).bit_length()

        # Shift table: how far a cursor can skip, indexed by the hash of its window's last block.
        self._shifts = np.full(2**self._slot_bits, length - self._block + 1, np.int16)
        for offset in range(length - self._block + 1):
            self._shifts[self._slots(words, starts + offset)] = (
                length - self._block - offset
            )

        keys = self._keys(words, starts)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlaps, as batches of start offsets and pattern indices."""
        starts = self._candidates(text)
        keys = self._keys(text, starts)
        cursor = np.searchsorted(self._sorted_keys, keys, "left")
        bucket_end = np.searchsorted(self._sorted_keys, keys, "right")
        while (is_active := cursor < bucket_end).any():
            starts = starts[is_active]
            cursor = cursor[is_active]
            bucket_end = bucket_end[is_active]
            match_starts = starts
            patterns = self._by_key[cursor]
            for offset in range(self.length):
                is_match = (
                    text[match_starts + offset]
                    == self._words[self._starts[patterns] + offset]
                )
                match_starts = match_starts[is_match]
                patterns = patterns[is_match]
            yield match_starts, patterns
            cursor = cursor + 1

    def _candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table cannot rule out."""
        n_positions = len(text) - self.length + 1
        cursor = np.arange(0, n_positions, _LANE_WORDS)
        lane_end = np.minimum(cursor + _LANE_WORDS, n_positions)
        candidates = [cursor[:0]]
        while len(cursor):
            shift = self._shifts[self._slots(text, cursor + self.length - self._block)]
            candidates.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, lane_end = cursor[cursor < lane_end], lane_end[cursor < lane_end]
        return np.concatenate(candidates)

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys that bucket by the last block's hash and disambiguate by the first's."""
        suffix_slots = self._slots(words, starts + self.length - self._block)
        return suffix_slots << self._slot_bits | self._slots(words, starts)

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._slot_bits)).astype(np.int64)
