"""Gradient-boosted trees and isotonic calibration in numpy, fitted to a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, stored in level order. Node ``i`` has children ``2i`` and ``2i + 1``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each input row."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(inputs), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(inputs, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.base + self.leaves[trees, nodes - n_leaves].sum(axis=1)


def fit_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.25,
    l2_penalty: float = 1.0,
    min_gain: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    n_rows, n_features = inputs.shape
    edges = np.stack([_bin_edges(values) for values in inputs.T])
    bins = np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, inputs.T)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    shape = (n_trees, 1 << depth)
    model = BoostedTrees(
        base_margin, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    margins = np.full(n_rows, base_margin)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probs = 1 / (1 + np.exp(-margins))
        grad_stats = (labels - probs, probs * (1 - probs))
        nodes = np.ones(n_rows, np.int64)
        for width in 1 << np.arange(depth):
            gains = _compute_split_gains(
                bins + (nodes - width) * _BINS, grad_stats, width, l2_penalty
            )
            best_splits = gains.argmax(axis=1)
            features[width : 2 * width] = best_splits // _BINS
            thresholds[width : 2 * width] = np.where(
                gains.max(axis=1) > min_gain, edges.ravel()[best_splits], np.inf
            )
            nodes = 2 * nodes + (
                inputs[np.arange(n_rows), features[nodes]] > thresholds[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes - len(leaves), stat, len(leaves)) for stat in grad_stats
        )
        leaves[:] = learning_rate * residual_sums / (hessian_sums + l2_penalty)
        margins += leaves[nodes - len(leaves)]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, evenly subsampled if needed and padded with infinity."""
    distinct = np.unique(values)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _BINS:
        edges = edges[np.linspace(0, len(edges) - 1, _BINS - 1).astype(int)]
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _compute_split_gains(
    bin_ids: np.ndarray,
    grad_stats: tuple[np.ndarray, np.ndarray],
    n_nodes: int,
    l2_penalty: float,
) -> np.ndarray:
    """Compute each node's gain from splitting each feature after each bin."""
    histograms = np.array(
        [
            [np.bincount(row, stat, n_nodes * _BINS) for row in bin_ids]
            for stat in grad_stats
        ]
    )
    left = histograms.reshape(2, len(bin_ids), n_nodes, _BINS).cumsum(axis=3)
    total = left[..., -1:]

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + l2_penalty)

    return (
        (score_leaf(left) + score_leaf(total - left) - score_leaf(total))
        .transpose(1, 0, 2)
        .reshape(n_nodes, -1)
    )


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
    """Fit a least-squares isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    unique_margins, groups, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(groups, labels), counts
    ):
        lower_bound = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            lower_bound, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((lower_bound, margin, positives, count))
    pools = np.array(pools)
    return IsotonicCurve(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))
