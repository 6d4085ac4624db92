"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 4096


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``smoothing`` is the L2 leaf penalty and ``leaf_weight`` the minimum Hessian sum per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0
    leaf_weight: float = 0.1


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its ``feature`` exceeds the ``threshold``. Unsplit nodes have an infinite
    threshold, so all paths have the same length and traversal is vectorised across samples and trees.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of ``features``."""
        margins = [
            self._margins(batch)
            for batch in np.array_split(features, len(features) // _BATCH_ROWS + 1)
        ]
        return _sigmoid(np.concatenate(margins))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    features[rows, self.feature[trees, node]]
                    > self.threshold[trees, node]
                )
            )
        return self.base + self.leaf[trees, node - n_splits].sum(axis=1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, at midpoints between adjacent values. Unused bins have infinite edges."""
    edges = np.full(bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        lower = (
            distinct
            if len(distinct) <= bins
            else np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
        indices = np.unique(
            np.searchsorted(distinct, lower).clip(max=len(distinct) - 2)
        )
        edges[: len(indices)] = (distinct[indices] + distinct[indices + 1]) / 2
    return edges


def _best_splits(
    grad_hist: np.ndarray, hess_hist: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and its left child's last bin, given (node, feature, bin) histograms."""
    left_grad = grad_hist.cumsum(axis=2)
    left_hess = hess_hist.cumsum(axis=2)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gain = (
        left_grad**2 / (left_hess + config.smoothing)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + config.smoothing)
        - total_grad**2 / (total_hess + config.smoothing)
    )
    gain[np.minimum(left_hess, total_hess - left_hess) < config.leaf_weight] = 0
    gain = gain.reshape(len(gain), -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)


def fit_forest(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit trees level-wise with Newton boosting on logistic loss. With no training rows, the model predicts 0.5."""
    edges = np.array([_bin_edges(column, config.bins) for column in features.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, features.T)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_leaves = 2**config.depth
    rows = np.arange(len(labels))
    shape = (config.trees, n_leaves - 1)
    model = TreeEnsemble(
        base_margin,
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((config.trees, n_leaves)),
    )

    def build_histograms(
        node: np.ndarray, n_nodes: int, values: np.ndarray
    ) -> np.ndarray:
        bin_offset = node * config.bins
        sums = [
            np.bincount(bin_offset + column, values, n_nodes * config.bins)
            for column in binned
        ]
        return np.array(sums, float).reshape(-1, n_nodes, config.bins).swapaxes(0, 1)

    margins = np.full(len(labels), base_margin)
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        grad, hess = probabilities - labels, probabilities * (1 - probabilities)
        node = np.zeros(len(labels), np.intp)
        for n_nodes in (2**level for level in range(config.depth)):
            feature, split_bin = _best_splits(
                *(build_histograms(node, n_nodes, x) for x in (grad, hess)), config
            )
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        newton_step = np.bincount(node, grad, n_leaves) / (
            np.bincount(node, hess, n_leaves) + config.smoothing
        )
        model.leaf[tree] = -config.learning_rate * newton_step
        margins += model.leaf[tree, node]
    return model
