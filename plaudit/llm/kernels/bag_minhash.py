"""BagMinHash signatures (Ertl 2018) and exact weighted Jaccard similarity for multisets of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plaudit.llm.kernels.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from plaudit.llm.kernels.words import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    count_per_text,
    shingles,
)

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class WeightedSets:
    """Sparse multisets: bag ``owners[i]`` contains ``elements[i]`` with multiplicity ``weights[i]``."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> WeightedSets:
        words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
        return cls(
            len(texts),
            *count_per_text(*shingles(words.hashes(), words.counts, shingle_size)),
        )

    def signatures(self, size: int) -> np.ndarray:
        """Return one signature row per bag. The per-column collision probability is the weighted Jaccard similarity.

        Each unit of an element's weight is a Poisson process of rate 1 whose points are assigned to random columns,
        and each column keeps its minimum arrival time. The units form a hierarchy of intervals (0, 1], (1, 2], (2, 4]
        and so on. An interval is simulated as one process, whose points are assigned to a random unit and accepted
        if that unit is within the weight, so the cost is logarithmic in the weight. A process stops as soon as its
        time reaches the maximum of its bag's signature. Signatures of empty bags are all infinity.
        """
        n_intervals = np.frexp(self.weights - 1)[1] + 1
        element_idx = np.repeat(np.arange(len(self.weights)), n_intervals)
        interval = concat_ranges(0, n_intervals)
        lower_bounds = (1 << interval) >> 1
        widths, unit_limits = (
            np.maximum(lower_bounds, 1),
            self.weights[element_idx] - lower_bounds,
        )
        bag_ids, states = self.owners[element_idx], mix64(
            self.elements[element_idx] | interval.view(np.uint64) << 56
        )

        min_times = np.full((self.n_bags, size), np.inf)
        last_times, n_drawn = np.zeros(len(states)), 0
        while len(states):
            # All processes use the same draw schedule, so a point's arrival time is identical across bags.
            draws = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 3, dtype=np.uint64)
            bits = mix64(states + (draws * GOLDEN_GAMMA)[:, None])
            gaps = -np.log(((bits >> 32) + 0.5) / 2**32) / widths
            times = last_times + (np.cumsum(gaps, axis=0) if len(draws) > 1 else gaps)
            columns = ((bits & 0xFFFFFFFF) * size >> 32).view(np.int64)
            units = (bits * GOLDEN_GAMMA >> 32).view(np.int64) & widths - 1
            accepted_times = np.where(units < unit_limits, times, np.inf)
            np.minimum.at(
                min_times.reshape(-1),
                (bag_ids * size + columns).ravel(),
                accepted_times.ravel(),
            )

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
            bag_ids, states, widths, unit_limits = (
                a[active] for a in (bag_ids, states, widths, unit_limits)
            )
            last_times = times[-1, active]
            n_drawn = n_drawn + len(draws)
        return min_times

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a bag id and hash per occurrence, expanding the bags into sets with the same intersection sizes."""
        hashes = (
            np.repeat(self.elements, self.weights)
            + concat_ranges(0, self.weights).view(np.uint64) * GOLDEN_GAMMA
        )
        return np.repeat(self.owners, self.weights), hashes

    def similarities(self) -> np.ndarray:
        """Return the exact pairwise weighted Jaccard similarity matrix. Two empty bags have similarity 0."""
        bag_ids, hashes = self.occurrences()
        order = np.argsort(hashes)
        equals_previous = np.zeros(len(order) + 1, bool)
        equals_previous[1:-1] = np.diff(hashes[order]) == 0
        is_shared = equals_previous[:-1] | equals_previous[1:]
        rows = bag_ids[order][is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

        intersections = np.zeros((self.n_bags, self.n_bags))
        block_width = _MATRIX_CELLS // self.n_bags
        for start in range(0, columns[-1] + 1 if len(columns) else 0, block_width):
            block = slice(*np.searchsorted(columns, [start, start + block_width]))
            incidence = np.zeros(
                (self.n_bags, columns[block][-1] - start + 1), np.float32
            )
            incidence[rows[block], columns[block] - start] = 1
            intersections += incidence @ incidence.T
        sizes = np.bincount(bag_ids, minlength=self.n_bags)
        np.fill_diagonal(intersections, sizes)
        return intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, using a different seed per band."""
    # Round to float32 because the last bit of a logarithm can differ between CPU types.
    bands = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), -1, n_bands)
    )
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[1]):
        keys = mix64(keys + bands[:, row])
    return keys.view(np.int64)
