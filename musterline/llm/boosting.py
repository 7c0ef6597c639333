"""Histogram-based gradient-boosted trees for binary classification, fitted on a sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of ``samples``."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each tree level by level."""
    bin_edges = np.quantile(
        samples, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    bins = np.column_stack(
        [edges.searchsorted(x) for edges, x in zip(bin_edges, samples.T, strict=True)]
    )
    flat_bins = bins + _NUM_BINS * np.arange(len(bin_edges))
    row_indices = np.arange(len(samples))
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(samples))
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in 1 << np.arange(depth):
            feature, split_bin = _find_best_splits(
                flat_bins, nodes, n_nodes, residuals, hessians
            )
            model.features[tree, n_nodes : 2 * n_nodes] = feature
            model.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (bins[row_indices, feature[nodes]] > split_bin[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 1 << depth) for weights in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as its feature and the last bin of the left child."""
    n_features = flat_bins.shape[1]
    hist_indices = (flat_bins + n_features * _NUM_BINS * nodes[:, None]).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            hist_indices,
            np.repeat(weights, n_features),
            n_nodes * n_features * _NUM_BINS,
        )
        .reshape(n_nodes, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
    right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
    )
