"""Gradient-boosted trees with isotonic calibration, for a bounded sample with a few dense features."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``n`` routes values above its threshold to child ``2n + 2`` and all others to ``2n + 1``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        lr: float = 0.2,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss. Each tree samples half the features so that none dominates."""
        rng = np.random.default_rng(0)
        n_splits = 2**depth - 1
        edges = np.array([_bin_edges(column) for column in x.T])
        binned = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, x.T)
            ]
        )
        model = cls(
            np.zeros((n_trees, n_splits), int),
            np.zeros((n_trees, n_splits)),
            np.zeros((n_trees, 2**depth)),
        )
        margins = np.zeros(len(y))
        rows = np.arange(len(y))
        for tree in range(n_trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = y - probabilities, probabilities * (1 - probabilities)
            feature_subset, node = rng.permutation(len(edges))[
                : (len(edges) + 1) // 2
            ], np.zeros(len(y), int)
            for width in 2 ** np.arange(depth):
                best, split_bin = _find_best_splits(
                    binned[feature_subset] + node * _BINS, residuals, hessians, width
                )
                feature = feature_subset[best]
                level = slice(width - 1, 2 * width - 1)
                model.features[tree, level], model.thresholds[tree, level] = (
                    feature,
                    edges[feature, split_bin],
                )
                node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            residual_sum, hessian_sum = (
                np.bincount(node, values, 2**depth) for values in (residuals, hessians)
            )
            model.leaves[tree] = lr * residual_sum / (hessian_sum + _LEAF_L2_PENALTY)
            margins += model.leaves[tree, node]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), int)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(x, self.features[trees, node], 1)
                    > self.thresholds[trees, node]
                )
            )
        return self.leaves[trees, node - n_splits].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCurve:
    """A non-decreasing, piecewise linear map from margins to probabilities that minimizes squared error."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, y: np.ndarray) -> "IsotonicCurve":
        """Fit using the pool adjacent violators algorithm (PAVA). With empty input, every margin maps to 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for high, positives, n in zip(unique_margins, np.bincount(inverse, y), counts):
            low = high
            while pools and pools[-1][2] * n >= positives * pools[-1][3]:
                low, _, prev_positives, prev_n = pools.pop()
                positives = positives + prev_positives
                n = n + prev_n
            pools.append((low, high, positives, n))
        pools = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges at midpoints between adjacent distinct values, padded with infinity.

    With more than ``_BINS`` distinct values, the edges approximate the quantiles of the values above the minimum.
    """
    distinct, counts = np.unique(values, return_counts=True)
    cumulative_counts = np.cumsum(counts[1:])
    quantile_idx = np.unique(
        np.searchsorted(
            cumulative_counts, np.arange(_BINS - 1) / (_BINS - 1) * counts[1:].sum()
        )
    )
    edges = ((distinct[:-1] + distinct[1:]) / 2)[
        quantile_idx if len(distinct) > _BINS else slice(None)
    ]
    return np.append(edges, np.full(_BINS - len(edges), np.inf))


def _find_best_splits(
    node_bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_nodes: int
) -> tuple:
    """Return the feature index and the left child's last bin for each node's highest-gain split."""

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, n_nodes * _BINS).reshape(n_nodes, _BINS)
            for bins in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    g_left = build_cumulative_histograms(residuals)
    h_left = build_cumulative_histograms(hessians)
    child_sums = (g_left, h_left), (
        g_left[..., -1:] - g_left,
        h_left[..., -1:] - h_left,
    )
    gains = sum(g**2 / (h + _LEAF_L2_PENALTY) for g, h in child_sums)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _BINS)
