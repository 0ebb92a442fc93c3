"""Vectorized operations on Arrow batches of reviews.

This module is pickled by value, so executors need NumPy, pandas and PyArrow but not this package.
"""

from __future__ import annotations

import string
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LETTER_LOOKALIKES = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")

_LOWERCASE_TRANSLATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    for byte in range(256)
)


def split_words(texts: pa.Array) -> pa.Array:
    """Lowercase each text and split it into ``[a-z]+`` tokens, possibly with an empty token at either end."""
    for letter in _LETTER_LOOKALIKES:
        if pc.any(pc.match_substring_regex(texts, letter)).as_py():
            texts = pc.replace_substring(texts, letter, letter.lower())
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(
        bytes(data or b"").translate(_LOWERCASE_TRANSLATION_TABLE)
    )
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, translated], offset=texts.offset
    )
    return pc.ascii_split_whitespace(normalized)


def sum_vectors(
    texts: pa.Array, terms: pd.Index, vectors_by_dim: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of in-vocabulary words in each text and the sum of their vectors.

    ``vectors_by_dim`` has one column per entry in ``terms``. The index builds its hash table once per
    worker, and only the distinct words in a batch are looked up.
    """
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    term_ids = terms.get_indexer(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    ).take(encoded.indices.to_numpy())
    known_ids = term_ids[term_ids >= 0]
    n_known = np.bincount(
        pc.list_parent_indices(words).to_numpy()[term_ids >= 0], minlength=len(texts)
    )
    nonempty_rows = np.flatnonzero(n_known)
    offsets = (np.cumsum(n_known) - n_known)[nonempty_rows]
    vector_sums = np.zeros((len(texts), len(vectors_by_dim)))
    # Sum one dimension at a time so that memory per word does not grow with the vector size.
    for dimension, values in enumerate(vectors_by_dim):
        vector_sums[nonempty_rows, dimension] = np.add.reduceat(
            values.take(known_ids), offsets
        )
    return n_known, vector_sums


def mean_vectors(n_known: np.ndarray, vector_sums: np.ndarray) -> np.ndarray:
    """Divide each vector sum by its word count. Texts with no known words get a zero vector."""
    return vector_sums / np.maximum(n_known, 1)[:, None]


def to_matrix(vectors: pa.Array, n_columns: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), n_columns)


def to_struct(columns: dict[str, np.ndarray], is_null: pa.Array) -> pa.Array:
    """Convert named NumPy arrays to an Arrow struct array. Matrices become list fields."""

    def to_arrow(values: np.ndarray) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return pa.StructArray.from_arrays(
        [to_arrow(values) for values in columns.values()], list(columns), mask=is_null
    )


@dataclass(frozen=True)
class LinearHead:
    """A linear classifier head. Like all heads, it maps embeddings to positive-class log-odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, embeddings: np.ndarray) -> np.ndarray:
        return np.einsum("rd,d->r", embeddings, self.weights) + self.bias


@dataclass(frozen=True)
class NetworkHead:
    """A classifier head with one hidden ReLU layer.

    Uses ``einsum`` because floating-point rounding in a BLAS product depends on a row's position in the batch.
    """

    unit_weights: np.ndarray
    unit_biases: np.ndarray
    output_weights: np.ndarray

    def __call__(self, embeddings: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            np.einsum("rd,ud->ru", embeddings, self.unit_weights) + self.unit_biases, 0
        )
        return np.einsum("ru,u->r", activations, self.output_weights)
