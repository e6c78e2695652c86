"""Histogram-based gradient-boosted trees for binary classification.

Every tree is complete and stored in level order, so the children of node n are 2n + 1 and 2n + 2.
This lets prediction be vectorised across all rows and trees, with one array operation per level.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 2048


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    fewest_leaf_rows: int = 3
    l2_penalty: float = 1.0
    least_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble's split features, thresholds and leaf values. Rows above a threshold go to the right child."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        batches = np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
        return _sigmoid(np.concatenate([self._log_odds(batch) for batch in batches]))

    def _log_odds(self, rows: np.ndarray) -> np.ndarray:
        num_trees, num_splits = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_splits.bit_length()):
            flat_idx = tree * num_splits + node
            values = np.take_along_axis(rows, self.features.take(flat_idx), axis=1)
            node = 2 * node + 1 + (values > self.thresholds.take(flat_idx))
        return self.base + self.leaves[tree, node - num_splits].sum(axis=1)


def fit_forest(rows: np.ndarray, labels: np.ndarray, config: BoostingConfig) -> Forest:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no training rows, it always predicts 0.5."""
    num_splits = (1 << config.depth) - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_splits), np.intp),
        thresholds=np.full((config.trees, num_splits), np.inf),
        leaves=np.zeros((config.trees, num_splits + 1)),
    )
    if not len(labels):
        return forest
    edges = np.stack([_bin_edges(column, config.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T, strict=True)
        ]
    )
    log_odds = np.full(len(labels), forest.base)
    row_idx = np.arange(len(labels))
    for tree in range(config.trees):
        predicted = _sigmoid(log_odds)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            num_nodes = 1 << level
            feature, split_bin = _best_splits(
                binned, node, num_nodes, gradient, hessian, config
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
        gradient_sums, hessian_sums = (
            np.bincount(node, values, num_splits + 1) for values in (gradient, hessian)
        )
        forest.leaves[tree] = (
            -config.learning_rate * gradient_sums / (hessian_sums + config.l2_penalty)
        )
        log_odds += forest.leaves[tree, node]
    return forest


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each halfway to the next distinct value. The last edge is infinite."""
    distinct_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (
        quantiles
        + distinct_values[np.searchsorted(distinct_values, quantiles, side="right")]
    ) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    If no split exceeds the minimum gain, all of the node's rows go to the left child.
    """
    num_bins = config.bins
    node_offset = node * config.bins
    histograms = np.empty((3, num_nodes, len(binned), num_bins))
    for feature, feature_bins in enumerate(binned):
        flat_idx = node_offset + feature_bins
        for stat, weights in enumerate((gradient, hessian, None)):
            histograms[stat, :, feature] = np.bincount(
                flat_idx, weights, num_nodes * num_bins
            ).reshape(num_nodes, num_bins)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + config.l2_penalty)

    meets_min_rows = np.minimum(left[2], right[2]) >= config.fewest_leaf_rows
    gain = np.where(
        meets_min_rows, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(num_nodes, -1)
    best_split = np.where(
        gain.max(axis=1) > config.least_gain, gain.argmax(axis=1), num_bins - 1
    )
    return np.divmod(best_split, num_bins)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
