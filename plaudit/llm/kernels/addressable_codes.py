"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013): variable-length integers with random access.

Values are replaced by their frequency rank, and each rank is split into chunks, least significant first.
Level ``k`` holds the ``k``-th chunks of the ranks that have one, and a bitmap of continuation bits. The
number of set bits before a position is the position of the next chunk, and a rank directory gives it
in constant time. Reading one value thus touches a few bytes per level.

An encoded sequence is a series of little-endian sections: the values by rank as 32-bit integers, and for
each level its chunks, its bitmap, the number of set bits before each superblock of 65,536 positions (64-bit)
and, within the superblock, before each block of 256 (16-bit).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from plaudit.llm.kernels.arrays import counts_to_offsets

# Half of all tokens are among the 256 most frequent, and most others among the top 4,096.
CHUNK_BITS = (8, 4, 4, 8, 8)

_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SUPERBLOCK_BLOCKS = 256
_LEVEL_TYPES = ("u1", "<u8", "<i8", "<u2")


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Encode a sequence of token ids as a list of sections."""
    frequencies = np.bincount(values)
    rank_to_value = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    value_to_rank = np.zeros(len(frequencies), np.uint32)
    value_to_rank[rank_to_value] = np.arange(len(rank_to_value))

    sections = [rank_to_value.astype("<u4")]
    remaining = value_to_rank[values]
    for bits in CHUNK_BITS:
        if not len(remaining):
            break
        chunks = remaining.astype(np.uint8) & (1 << bits) - 1
        remaining = remaining >> bits
        has_next = remaining != 0
        sections += [_pack_chunks(chunks, bits), *_build_rank_bitmap(has_next)]
        remaining = remaining.compress(has_next)
    return sections


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    if bits == 8:
        return chunks
    padded = np.pad(chunks, (0, len(chunks) % 2))
    return padded[0::2] | (padded[1::2] << 4)


def _build_rank_bitmap(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bitmap = np.packbits(
        np.pad(flags, (0, -len(flags) % _BLOCK_BITS)), bitorder="little"
    ).view("<u8")
    absolute_ranks = counts_to_offsets(np.bitwise_count(bitmap))[:-1:_BLOCK_WORDS]
    superblock_ranks = absolute_ranks[::_SUPERBLOCK_BLOCKS]
    block_ranks = (
        absolute_ranks
        - np.repeat(superblock_ranks, _SUPERBLOCK_BLOCKS)[: len(absolute_ranks)]
    )
    return bitmap, superblock_ranks.astype("<i8"), block_ranks.astype("<u2")


@dataclass(frozen=True)
class _Level:
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    superblock_ranks: np.ndarray
    block_ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        if self.bits == 8:
            return self.chunks[positions]
        return (self.chunks[positions >> 1] >> 4 * (positions & 1)) & 15

    def first_chunks(self, n: int) -> np.ndarray:
        return (
            self.chunks
            if self.bits == 8
            else np.column_stack([self.chunks & 15, self.chunks >> 4]).ravel()[:n]
        )

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions // _BLOCK_BITS
        word = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        ranks = (
            self.superblock_ranks[block // _SUPERBLOCK_BLOCKS] + self.block_ranks[block]
        )
        for offset in range(_BLOCK_WORDS - 1):
            block_word = block * _BLOCK_WORDS + offset
            ranks += np.bitwise_count(self.bitmap[block_word]) * (block_word < word)
        return ranks + np.bitwise_count(self.bitmap[word] & low_mask)


class AddressableCodes:
    """A view of encoded sections, which may be memory-mapped."""

    def __init__(self, sections: Sequence):
        self._by_rank = np.frombuffer(sections[0], "<u4")
        level_starts = range(1, len(sections), len(_LEVEL_TYPES))
        self._levels = [
            _Level(bits, *map(np.frombuffer, sections[start:], _LEVEL_TYPES))
            for bits, start in zip(CHUNK_BITS, level_starts)
        ]

    def __len__(self) -> int:
        return len(self._levels[0].chunks) if self._levels else 0

    def at(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the values at the given positions without decoding the rest of the sequence."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"positions must lie in 0 to {len(self) - 1}")
        ranks = np.zeros(len(positions), np.int64)
        active = np.arange(len(positions))
        shift = 0
        for level in self._levels:
            ranks[active] |= level.chunks_at(positions).astype(np.int64) << shift
            has_next = level.goes_on(positions)
            active = active[has_next]
            positions = level.rank(positions[has_next])
            shift = shift + level.bits
        return self._by_rank[ranks]

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding does not need the rank directory."""
        return self._by_rank[self._ranks_from(0, len(self))]

    def _ranks_from(self, depth: int, n: int) -> np.ndarray:
        if n == 0:
            return np.zeros(0, np.uint32)
        level = self._levels[depth]
        ranks = level.first_chunks(n).astype(np.uint32)
        continuation_idx = np.flatnonzero(
            np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
        )
        ranks[continuation_idx] |= (
            self._ranks_from(depth + 1, len(continuation_idx)) << level.bits
        )
        return ranks
