"""Split a batch of texts into words, represented as offsets into a shared byte array and as hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plaudit.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    uint64_windows,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_VALUE_BITS = 52


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
NON_ALPHANUMERIC_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``content[starts[i]:][:lengths[i]]``, and text ``t`` begins with word ``bounds[t]``."""

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split binary texts into words using ``WHITESPACE_SPLIT_TABLE`` or ``NON_ALPHANUMERIC_SPLIT_TABLE``."""
        raw, offsets = flatten_bytes(texts)
        content = np.frombuffer(
            raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        is_word_byte = content[: len(raw) + 1] != _SPACE
        is_continuation = np.concatenate(
            ([False], is_word_byte[:-1] & is_word_byte[1:])
        )
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation)
        ends = np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1
        return cls(content, starts, ends - starts, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as a binary array."""
        lengths = self.lengths[indices]
        return to_binary_array(
            self.content[concat_ranges(self.starts[indices], lengths)],
            counts_to_offsets(lengths),
        )

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        hashes = self._chunk_hashes(starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, n_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_chunks)
        tail_hashes = self._chunk_hashes(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        )
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(tail_hashes, counts_to_offsets(n_chunks)[:-1])
        )
        return hashes

    def _chunk_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = (
            uint64_windows(self.content)[starts]
            & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)


def shingles(
    hashes: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``size``-word shingle. Shorter non-empty texts yield one shingle."""
    offsets = counts_to_offsets(counts + size - 1)
    padded = np.zeros(offsets[-1] + size, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hashes
    combined = padded[:-size]
    for step in range(1, size):
        combined = combined * GOLDEN_GAMMA + padded[step : step - size]
    n_shingles = np.maximum(counts - size + 1, counts > 0)
    return (
        np.repeat(np.arange(len(counts)), n_shingles),
        combined[concat_ranges(offsets[:-1], n_shingles)],
    )


def count_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each hash per text and return sorted, distinct ``(text_index, hash, count)`` triples.

    Hashes are truncated to 52 bits so that the text index and hash fit in a single sort key.
    """
    keys = np.sort(
        (text_indices.view(np.uint64) << _VALUE_BITS) | (hashes >> 64 - _VALUE_BITS)
    )
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    boundaries = np.flatnonzero(is_boundary)
    keys = keys[boundaries[:-1]]
    return (
        (keys >> _VALUE_BITS).view(np.int64),
        keys & np.uint64((1 << _VALUE_BITS) - 1),
        np.diff(boundaries),
    )
