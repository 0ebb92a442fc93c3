"""Gradient-boosted trees with logistic loss (Friedman 2001), small enough to serialize with every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` routes values above its threshold to ``2i + 1``, else ``2i``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        y: np.ndarray,
        n_trees: int = 50,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2: float = 1.0,
    ) -> BoostedTrees:
        """Grow each tree level by level from gradient histograms and compute its leaf values with a Newton step."""
        n_rows, n_features = X.shape
        bin_edges = np.array([_compute_bin_edges(column) for column in X.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, X.T)))
        flat_bins = bins + np.arange(n_features) * _N_BINS
        model = cls(
            *(
                np.zeros((n_trees, 2**depth), dtype)
                for dtype in (np.int64, float, float)
            )
        )
        margins = np.zeros(n_rows)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = y - probabilities, probabilities * (1 - probabilities)
            nodes = np.zeros(n_rows, np.int64)
            for n_nodes in 2 ** np.arange(depth):
                level = slice(n_nodes, 2 * n_nodes)
                shape = (n_nodes, n_features, _N_BINS)
                features[level], split_bins = _find_best_splits(
                    flat_bins, nodes, shape, residuals, hessians, l2
                )
                thresholds[level] = bin_edges[features[level], split_bins]
                nodes = 2 * nodes + (
                    bins[np.arange(n_rows), features[level][nodes]] > split_bins[nodes]
                )
            resid_sum, hess_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = learning_rate * resid_sum / (hess_sum + l2)
            margins += leaves[nodes]
        return model

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        n_trees, n_leaves = self.leaves.shape
        tree_idx = np.arange(n_trees)
        nodes = np.ones((len(X), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(X, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - n_leaves].sum(axis=1)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges at evenly spaced quantiles of the distinct values."""
    return np.append(
        np.quantile(np.unique(column), np.linspace(0, 1, _N_BINS - 1), method="lower"),
        np.inf,
    )


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    shape: tuple,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""
    n_nodes, n_features, n_bins = shape
    keys = (flat_bins + (nodes * n_features * n_bins)[:, None]).ravel()
    resid_sum, hess_sum = (
        np.bincount(keys, np.repeat(values, n_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = resid_sum**2 / (hess_sum + l2) + (
        resid_sum[..., -1:] - resid_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), n_bins)
