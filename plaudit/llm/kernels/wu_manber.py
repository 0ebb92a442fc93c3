"""Multi-pattern search based on Wu and Manber (1994), with words as the alphabet."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from plaudit.llm.kernels.arrays import GOLDEN_GAMMA, concat_ranges
from plaudit.llm.kernels.words import Words

BLOCK_WORDS = 2

# Words per lane in the vectorized scan. Each lane has one cursor, and all cursors advance together.
_LANE_WORDS = 128
_HALF_BITS = 32


class Matcher:
    """Finds all occurrences of the ``length``-word patterns at word indices ``pattern_starts`` in ``source``."""

    def __init__(self, source: Words, pattern_starts: np.ndarray, length: int):
        self.source, self.length = source, length
        self._block = min(BLOCK_WORDS, length)
        max_shift = length - self._block + 1

        self._table_bits = min(
            max(int(len(pattern_starts) * max_shift).bit_length() + 2, 16), 26
        )
        self._shifts = np.full(1 << self._table_bits, min(max_shift, 255), np.uint8)
        for shift in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(source, pattern_starts + length - shift)] = shift

        keys = self._bucket_keys(source, pattern_starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._firsts = pattern_starts[order]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's starting word index in ``words`` and in the source. Matches never span texts."""
        match_starts = self._scan(words) - self.length
        next_text_indices = np.searchsorted(words.bounds, match_starts, side="right")
        match_starts = match_starts[
            match_starts + self.length <= words.bounds[next_text_indices]
        ]

        keys = self._bucket_keys(words, match_starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        match_starts = np.repeat(match_starts, bucket_sizes)
        pattern_starts = self._firsts[concat_ranges(bucket_starts, bucket_sizes)]

        for offset in range(self.length if len(match_starts) else 0):
            is_match = np.asarray(
                pc.equal(
                    words.spelled(match_starts + offset),
                    self.source.spelled(pattern_starts + offset),
                )
            )
            match_starts = match_starts[is_match]
            pattern_starts = pattern_starts[is_match]
        return match_starts, pattern_starts

    def _scan(self, words: Words) -> np.ndarray:
        """Return the end positions of candidate windows that the shift table cannot rule out."""
        stop = len(words.starts) + 1
        ends = np.arange(self.length, stop, _LANE_WORDS)
        lane_ends = np.minimum(ends + _LANE_WORDS, stop)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(words, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < lane_ends
            ends = ends[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, words: Words, ends: np.ndarray) -> np.ndarray:
        word_indices = ends + np.arange(-self._block, 0)[:, None]
        combined = np.zeros(len(ends), np.uint64)
        for hashes in words.hashes(word_indices.ravel()).reshape(word_indices.shape):
            combined = (combined + hashes) * GOLDEN_GAMMA
        return combined

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, ends) >> 64 - self._table_bits

    def _bucket_keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket patterns by suffix block hash and sort each bucket by prefix block hash."""
        suffix = self._block_hashes(words, starts + self.length)
        prefix = self._block_hashes(words, starts + self._block)
        return (suffix >> _HALF_BITS << _HALF_BITS) | (prefix >> _HALF_BITS)
