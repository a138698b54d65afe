"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Boosting:
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete trees in heap order, one per row: node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            value = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.thresholds[tree, node])
        return sigmoid(
            self.base + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: Boosting = Boosting()
) -> Forest:
    """Fit trees by Newton boosting on logistic loss. With no samples, the model predicts 0.5."""
    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [cuts.searchsorted(column) for cuts, column in zip(edges, samples.T)]
    )
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.intp),
        thresholds=np.zeros((params.trees, num_internal_nodes)),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    margins = np.full(len(labels), forest.base)
    sample_indices = np.arange(len(labels))
    for tree in range(params.trees):
        predicted = sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _best_splits(
                binned, node, num_nodes, gradients, hessians, params
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += forest.leaves[tree, node]
    return forest


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints at quantiles and the widest gaps, padded with infinity."""
    values, counts = np.unique(column.astype(float), return_counts=True)
    edges = np.full(num_bins, np.inf)
    if len(values) > 1:
        ranks = np.linspace(0, len(column), num_bins - num_bins // 4 + 1)[1:-1]
        quantile_indices = np.minimum(
            np.cumsum(counts).searchsorted(ranks), len(values) - 2
        )
        cut_indices = np.union1d(
            quantile_indices, np.argsort(-np.diff(values))[: num_bins // 4]
        )
        edges[: len(cut_indices)] = (values[cut_indices] + values[cut_indices + 1]) / 2
    return edges


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: Boosting,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_bins = params.bins
    hist_indices = binned + node * num_bins
    histograms = [
        [
            np.bincount(indices, weights, num_nodes * num_bins)
            for indices in hist_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), num_nodes, num_bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left
    scores = [stats[0] ** 2 / (stats[1] + params.l2) for stats in (left, right, parent)]
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(is_valid, scores[0] + scores[1] - scores[2], 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return feature, np.where(
        gains.max(axis=1) > params.min_gain, split_bin, num_bins - 1
    )
