"""Build sparse term-frequency vectors with vectorized Arrow UDFs.

MLlib's stages convert, look up and box each token individually. Here each distinct term is indexed once per batch, and
a single sort produces the counts for all rows. The resulting vectors are identical.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The seed used by ``HashingTF``, which is also its hash value for a null term.
HASH_SEED = 42

_SKIPPED_INDEX = -1


def vocabulary_counts(tokens: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return a sparse vector with the count of each vocabulary term in ``tokens``."""
    vocab_array = pa.array(vocabulary, pa.string())
    return _counts(
        tokens,
        len(vocab_array),
        lambda terms: pc.index_in(terms, vocab_array)
        .fill_null(_SKIPPED_INDEX)
        .to_numpy(),
    )


def bucket_counts(tokens: Column | str, n_buckets: int) -> Column:
    """Return a sparse vector of token counts per MurmurHash3 bucket."""
    if n_buckets < 1:
        raise ValueError("there must be at least one bucket")
    return _counts(tokens, n_buckets, lambda terms: _murmur3(terms) % n_buckets)


def _counts(
    tokens: Column | str, n_features: int, index_terms: Callable[[pa.Array], np.ndarray]
) -> Column:
    def count_terms(batch: pa.Array) -> pa.Array:
        encoded_tokens = batch.flatten().dictionary_encode(null_encoding="encode")
        feature_indices = index_terms(encoded_tokens.dictionary)[
            encoded_tokens.indices.to_numpy()
        ]
        row_starts = np.arange(len(batch) + 1, dtype=np.int64) * n_features
        lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
        flat_indices = np.repeat(row_starts[:-1], lengths) + feature_indices
        flat_indices, counts = np.unique(
            flat_indices[feature_indices != _SKIPPED_INDEX], return_counts=True
        )
        offsets = np.searchsorted(flat_indices, row_starts).astype(np.int32)
        indices = flat_indices - np.repeat(row_starts[:-1], np.diff(offsets))
        fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), n_features, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
        }
        return pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=batch.is_null()
        )

    return F.arrow_udf(count_terms, VectorUDT())(tokens).alias(
        "counts", metadata={"ml_attr": {"num_attrs": n_features}}
    )


def _murmur3(terms: pa.Array) -> np.ndarray:
    """Compute the signed 32-bit MurmurHash3 of each term's UTF-8 bytes."""
    term_bytes = terms.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        term_bytes.buffers()[1], np.int64, len(term_bytes) + 1, term_bytes.offset * 8
    )
    data = bytes(term_bytes.buffers()[2] or b"") + bytes(4)
    blocks = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)

    hashes = np.full(len(terms), HASH_SEED, np.uint32)
    active_indices = np.flatnonzero(lengths >= 4)
    block_offset = 0
    while len(active_indices):
        mixed = hashes[active_indices] ^ _mix_blocks(
            blocks[starts[active_indices] + block_offset]
        )
        hashes[active_indices] = _rotate_left(mixed, 13) * 5 + 0xE6546B64
        block_offset += 4
        active_indices = active_indices[lengths[active_indices] >= block_offset + 4]
    tail_lengths = lengths % 4
    hashes ^= _mix_blocks(
        blocks[offsets[1:] - tail_lengths]
        & ((1 << 8 * tail_lengths) - 1).astype(np.uint32)
    )

    hashes ^= lengths.astype(np.uint32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ (hashes >> shift)) * factor
    return np.where(terms.is_null(), HASH_SEED, hashes.view(np.int32))


def _mix_blocks(blocks: np.ndarray) -> np.ndarray:
    return _rotate_left(blocks * 0xCC9E2D51, 15) * 0x1B873593


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (32 - bits))
