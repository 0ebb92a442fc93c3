"""Isotonic calibration, which turns a classifier's raw scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear function that is constant outside the fitted score range."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, n_positive: np.ndarray, n_total: np.ndarray
    ) -> Calibration:
        """Fit by pooling adjacent violators over distinct, ascending scores. Empty input gives a constant 0.5."""
        pools: list[tuple[float, float, float, float]] = []
        for score, positive, total in zip(scores, n_positive, n_total):
            min_score = score
            while pools and pools[-1][2] * total >= positive * pools[-1][3]:
                min_score, _, prev_positive, prev_total = pools.pop()
                positive = positive + prev_positive
                total = total + prev_total
            pools.append((min_score, score, positive, total))
        table = np.array(pools or [(0, 0, 1, 2)], float)
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
