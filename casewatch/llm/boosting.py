"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `penalty` is the L2 regularization strength on leaf values."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    penalty: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, one per row of each array.

    Node n routes values above its threshold to 2n + 2 and all others to 2n + 1. Nodes without a useful split have
    an infinite threshold, so all paths have equal depth and traversal is vectorized across samples and trees.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int32)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.base
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def grow_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> TreeEnsemble:
    """Train an ensemble by minimizing logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    ensemble = TreeEnsemble(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.int32),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return ensemble
    edges = np.stack([_bin_edges(values, params.bins) for values in samples.T])
    binned = np.stack(
        [
            np.searchsorted(upper_edges, values)
            for upper_edges, values in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), ensemble.base)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        node_indices = np.zeros(len(samples), np.int64)
        for num_nodes in (2**level for level in range(params.depth)):
            features, split_bins = _find_best_splits(
                binned, node_indices, num_nodes, gradients, hessians, params
            )
            level_nodes = slice(num_nodes - 1, 2 * num_nodes - 1)
            (
                ensemble.features[tree, level_nodes],
                ensemble.thresholds[tree, level_nodes],
            ) = (features, edges[features, split_bins])
            node_indices = 2 * node_indices + (
                binned[features[node_indices], sample_indices]
                > split_bins[node_indices]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_indices, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        ensemble.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.penalty)
        )
        margins += ensemble.leaves[tree, node_indices]
    return ensemble


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between adjacent distinct values. The last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, num_bins + 1) / num_bins, method="lower"),
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a level."""
    node_offsets = node_indices * params.bins
    histograms = [
        [
            np.bincount(flat_indices, weights, num_nodes * params.bins)
            for weights in (gradients, hessians, None)
        ]
        for flat_indices in (node_offsets + bins for bins in binned)
    ]
    # The axes are (statistic, node, feature, bin), where the statistics are gradient, hessian and count.
    left = (
        np.array(histograms)
        .reshape(len(binned), 3, num_nodes, -1)
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    total = left[..., -1:]
    right = total - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.penalty)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(total), 0
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
