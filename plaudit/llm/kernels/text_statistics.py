"""Language-agnostic character, word and repetition statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from plaudit.llm.kernels.arrays import flatten_bytes
from plaudit.llm.kernels.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    count_per_text,
    shingles,
)

# Each byte maps to the first class that contains it. Lowercase and non-ASCII letters default to class 0.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    string.punctuation,
    "\n",
    string.whitespace,
)
_BYTE_TO_CLASS = bytes(
    next((n for n, cls in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in cls), 0)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_REPEAT_LENGTHS = (1, 2, 4)

N_STATISTICS = 4 + len(_CHARACTER_CLASSES) + 2 * len(_REPEAT_LENGTHS)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per binary text. Empty texts produce all zeros.

    Each row contains ``log1p`` of the word count and mean word length, followed by the square roots of
    these ratios: each byte class, short words, long words, and both total duplicates and duplicates of
    the most frequent word n-gram for n = 1, 2 and 4.
    """
    n_texts = len(texts)
    content, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    classes = np.frombuffer(content.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + classes,
        None,
        n_texts * n_classes,
    )
    ratios = list(
        class_counts.reshape(n_texts, n_classes).T[1:] / np.maximum(n_bytes, 1)
    )

    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    word_to_text = np.repeat(np.arange(n_texts), words.counts)
    n_words = np.maximum(words.counts, 1)

    def average_per_word(
        values: np.ndarray, text_indices: np.ndarray = word_to_text
    ) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / n_words

    ratios += [
        average_per_word(words.lengths <= _SHORT_WORD_BYTES),
        average_per_word(words.lengths >= _LONG_WORD_BYTES),
    ]
    hashes = words.hashes()
    for length in _REPEAT_LENGTHS:
        text_indices, _, counts = count_per_text(
            *shingles(hashes, words.counts, length)
        )
        max_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(max_repeats, text_indices, counts - 1)
        ratios += [average_per_word(counts - 1, text_indices), max_repeats / n_words]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(average_per_word(words.lengths)),
            *np.sqrt(ratios),
        ]
    )
