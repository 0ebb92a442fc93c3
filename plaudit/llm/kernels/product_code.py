"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven 2016).

A filter is a direction, and a unit vector passes it if their dot product is at least the cap height. After a
random rotation, each direction is the concatenation of one short random codeword from each of a few codebooks.
This yields a very large number of filters, and a vector's matches can be found without scanning all of them.

With a single global height, some vectors pass dozens of filters and others none. A vector therefore also passes
filters within a margin of its best score, which achieves the same recall with a third of the replication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from plaudit.llm.kernels.arrays import concat_ranges

_MAX_CODEBOOK_WORDS = 512
_MIN_BLOCK_DIMENSIONS = 4
_TRIAL_PAIRS = 2000
_INITIAL_MARGIN = 0.01
_MARGIN_GROWTH = 1.07


@dataclass(frozen=True)
class ProductCode:
    """A product code with one codebook column per codeword, rotated and scaled so directions have unit length."""

    codebooks: tuple[np.ndarray, ...]
    height: float
    margin: float

    @classmethod
    def for_table(
        cls,
        dimensions: int,
        n_vectors: int,
        bucket_size: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> ProductCode:
        """Build a code sized so that about ``bucket_size`` of ``n_vectors`` random vectors pass each filter."""
        trial_vectors, _ = _sample_pairs_at_cosine(
            cosine, dimensions, np.random.default_rng(seed)
        )
        filters_per_vector = 4.0
        for _ in range(3):
            n_filters = math.ceil(n_vectors * filters_per_vector / bucket_size)
            code = cls.design(dimensions, n_filters, cosine, recall, seed)
            filters_per_vector = max(
                len(code.decode(trial_vectors)[0]) / len(trial_vectors),
                filters_per_vector,
            )
        return code

    @classmethod
    def design(
        cls, dimensions: int, n_filters: int, cosine: float, recall: float, seed: int
    ) -> ProductCode:
        """Build about ``n_filters`` caps covering half the sphere, with the smallest margin that meets ``recall``.

        Recall is measured on random pairs with similarity ``cosine``. The random rotation makes these
        representative of any dataset.
        """
        rng = np.random.default_rng(seed)
        target_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEBOOK_WORDS)))
        n_blocks = max(1, min(target_blocks, dimensions // _MIN_BLOCK_DIMENSIONS))
        n_codewords = min(math.ceil(n_filters ** (1 / n_blocks)), _MAX_CODEBOOK_WORDS)
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        codebooks = tuple(
            axes.T
            @ np.unique(
                normalize_rows(rng.standard_normal((n_codewords, len(axes)))), axis=0
            ).T
            / math.sqrt(n_blocks)
            for axes in np.array_split(rotation, n_blocks)
        )

        left, right = _sample_pairs_at_cosine(cosine, dimensions, rng)
        height = float(
            np.median(sum((left @ codebook).max(axis=1) for codebook in codebooks))
        )
        code = cls(codebooks, height, _INITIAL_MARGIN)
        while code.margin < 2 and code._share_meeting(left, right) < recall:
            code = replace(code, margin=code.margin * _MARGIN_GROWTH)
        return code

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, filter)`` pairs where a row of unit ``vectors`` passes the filter, in ascending order.

        For each codebook, a partial direction is extended only with codewords that could still pass given
        the best scores in the remaining codebooks. Every partial direction therefore yields a match.
        """
        scores = [vectors @ codebook for codebook in self.codebooks]
        slack = np.maximum(
            sum(block.max(axis=1) for block in scores) - self.height, self.margin
        )
        rows = np.arange(len(vectors))
        filters = np.zeros(len(vectors), np.int64)
        for block in scores:
            n_codewords = block.shape[1]
            order = np.argsort(-block, axis=1)
            losses = block.max(axis=1, keepdims=True) - np.take_along_axis(
                block, order, axis=1
            )
            # Losses and slack stay below 4, so rows offset by multiples of 4 can be searched as one sorted array.
            offset_losses = (losses + 4 * np.arange(len(block))[:, None]).ravel()
            n_feasible = (
                np.searchsorted(offset_losses, slack + 4 * rows, side="right")
                - rows * n_codewords
            )
            parents = np.repeat(np.arange(len(rows)), n_feasible)
            ranks = concat_ranges(0, n_feasible)
            rows = rows[parents]
            filters = filters[parents] * n_codewords + order[rows, ranks]
            slack = slack[parents] - losses[rows, ranks]
        return rows, filters[np.lexsort((filters, rows))]

    def _share_meeting(self, left: np.ndarray, right: np.ndarray) -> float:
        keys = [
            filters * len(left) + rows
            for rows, filters in map(self.decode, (left, right))
        ]
        return len(
            np.unique(np.intersect1d(*keys, assume_unique=True) % len(left))
        ) / len(left)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision. Rows must be finite and nonzero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sample_pairs_at_cosine(
    cosine: float, dimensions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    base, noise = (
        normalize_rows(rng.standard_normal((_TRIAL_PAIRS, dimensions)))
        for _ in range(2)
    )
    if dimensions == 1:
        return base, base
    orthogonal = normalize_rows(
        noise - base * np.einsum("ij,ij->i", base, noise)[:, None]
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
