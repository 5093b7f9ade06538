"""Histogram-based gradient boosting for binary classification, with the trees flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``k`` has children ``2k + 1`` and ``2k + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes that do not split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level per step."""
        (n_trees, n_internal), trees = self.features.shape, np.arange(
            len(self.features)
        )
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss on quantile bins (Chen and Guestrin 2016)."""

    n_trees: int = 60
    depth: int = 4
    rate: float = 0.15
    n_bins: int = 64
    l2: float = 2.0
    min_leaf_hessian: float = 0.5
    min_gain: float = 4.0

    def _best_splits(
        self, bins: np.ndarray, nodes: np.ndarray, n_nodes: int, derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and the highest bin that goes left; bin ``n_bins - 1`` means no split."""
        hist_indices = bins + nodes * self.n_bins
        hists = [
            [np.bincount(row, weights, n_nodes * self.n_bins) for row in hist_indices]
            for weights in derivatives
        ]
        left = np.reshape(hists, (2, len(bins), n_nodes, self.n_bins)).cumsum(axis=3)
        parent = left[..., -1:]
        left_score, right_score, parent_score = (
            g**2 / (h + self.l2) for g, h in (left, parent - left, parent)
        )
        is_valid = np.minimum(left[1], (parent - left)[1]) >= self.min_leaf_hessian
        gains = (
            np.where(is_valid, left_score + right_score - parent_score, 0)
            .swapaxes(0, 1)
            .reshape(n_nodes, -1)
        )
        features, split_bins = np.divmod(gains.argmax(axis=1), self.n_bins)
        return features, np.where(
            gains.max(axis=1) > self.min_gain, split_bins, self.n_bins - 1
        )

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> FlatTrees:
        """Fit the trees. Empty input gives probability 0.5; single-class input gives probabilities near that label."""
        n_leaves = 1 << self.depth
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        shape = (self.n_trees, n_leaves - 1)
        model = FlatTrees(
            base_margin,
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros((self.n_trees, n_leaves)),
        )
        if not len(labels):
            return model
        edges = np.quantile(
            samples, np.arange(1, self.n_bins + 1) / self.n_bins, axis=0
        ).T
        edges[:, -1] = np.inf
        bins = np.stack(
            [
                np.searchsorted(upper_edges, column)
                for upper_edges, column in zip(edges, samples.T)
            ]
        )
        margins = np.full(len(labels), base_margin)
        sample_indices = np.arange(len(labels))
        for tree in range(self.n_trees):
            probs = _sigmoid(margins)
            derivatives, nodes = np.stack(
                [probs - labels, probs * (1 - probs)]
            ), np.zeros(len(labels), np.int64)
            for n_nodes in 1 << np.arange(self.depth):
                features, split_bins = self._best_splits(
                    bins, nodes, n_nodes, derivatives
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                model.features[tree, level], model.thresholds[tree, level] = (
                    features,
                    edges[features, split_bins],
                )
                nodes = 2 * nodes + (
                    bins[features[nodes], sample_indices] > split_bins[nodes]
                )
            gradient, hessian = (
                np.bincount(nodes, weights, n_leaves) for weights in derivatives
            )
            model.leaves[tree] = -self.rate * gradient / (hessian + self.l2)
            margins += model.leaves[tree, nodes]
        return model
