"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 5


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, with one tree per row of each array.

    Node ``n`` routes values above its threshold to node ``2n + 2`` and all others to ``2n + 1``.
    A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level per step."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_splits = (1 << depth) - 1
    shape = (trees, n_splits)
    forest = Forest(
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((trees, n_splits + 1)),
        prior,
    )
    if not len(samples):
        return forest
    bin_edges = np.quantile(samples, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0).T
    bins = np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(bin_edges, samples.T)
        ]
    )
    margins = np.full(len(samples), prior)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.int64)
        for level in range(depth):
            n_nodes = 1 << level
            feature, split_bin, should_split = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians
            )
            features[n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[n_nodes - 1 : 2 * n_nodes - 1] = np.where(
                should_split, bin_edges[feature, split_bin], np.inf
            )
            nodes = 2 * nodes + (
                should_split[nodes]
                & (bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes])
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, len(leaves))
            for weights in (gradients, hessians)
        )
        leaves[:] = -rate * gradient_sums / (hessian_sums + _L2_REGULARIZATION)
        margins += leaves[nodes]
    return forest


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per node in a level, the best feature, the left child's last bin, and whether the gain is positive."""
    node_bins = bins + nodes * _NUM_BINS
    histograms = np.array(
        [
            [
                np.bincount(indices, weights, n_nodes * _NUM_BINS)
                for indices in node_bins
            ]
            for weights in (gradients, hessians, None)
        ]
    )
    cumulative_sums = (
        histograms.reshape(3, len(bins), n_nodes, _NUM_BINS)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    left = cumulative_sums[..., :-1]
    parent = cumulative_sums[..., -1:]
    right = parent - left
    gains = sum(
        sign * stats[0] ** 2 / (stats[1] + _L2_REGULARIZATION)
        for sign, stats in ((1, left), (1, right), (-1, parent))
    )
    gains = np.where(np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS, gains, 0).reshape(
        n_nodes, -1
    )
    return *np.divmod(gains.argmax(axis=1), _NUM_BINS - 1), gains.max(axis=1) > 1e-6


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
