"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from quotelake.llm.network import sigmoid

_BINS = 32
_LEARNING_RATE = 0.3
_REGULARISATION = 2.0
# Per-tree subsampling: the fraction of features and the approximate number of rows.
_FEATURE_FRACTION = 0.6
_ROWS_PER_TREE = 8000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node ``i`` has children ``2i`` and ``2i + 1``; values above the threshold go to the latter.
    Feature matrices have shape ``(n_features, n_samples)``.
    """

    split_features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
    ) -> "BoostedTrees":
        """Fit the ensemble with Newton boosting on the logistic loss.

        Each tree samples rows by gradient magnitude and corrects the resulting bias with
        inverse probability weighting.
        """
        rng = np.random.default_rng(seed)
        edges = np.array([_compute_bin_edges(values) for values in features])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, features)], np.uint8
        )
        shape = (trees, 2**depth)
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
        )
        logits = np.zeros(len(labels))
        for tree in range(trees):
            probs = sigmoid(logits)
            gradients = probs - labels
            hessians = probs * (1 - probs)
            importance = np.abs(gradients) + 0.2 * np.abs(gradients).mean() + 1e-12
            sample_probs = np.minimum(
                importance * (_ROWS_PER_TREE / importance.sum()), 1
            )
            rows = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            feature_ids = rng.permutation(len(bins))[
                : int(len(bins) * _FEATURE_FRACTION) + 1
            ]
            weighted = (
                gradients[rows] / sample_probs[rows],
                hessians[rows] / sample_probs[rows],
            )
            split_features, split_bins, values = _grow_tree(
                bins[np.ix_(feature_ids, rows)], *weighted, depth
            )
            model.split_features[tree] = feature_ids[split_features]
            model.thresholds[tree] = edges[feature_ids[split_features], split_bins]
            model.leaf_values[tree] = _LEARNING_RATE * values
            logits += model._tree_values(tree, features)
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        return sum(
            self._tree_values(tree, features) for tree in range(len(self.leaf_values))
        )

    def _tree_values(self, tree: int, features: np.ndarray) -> np.ndarray:
        n_samples = features.shape[1]
        n_leaves = self.leaf_values.shape[1]
        sample_ids = np.arange(n_samples)
        feature_offsets = self.split_features[tree] * n_samples
        nodes = np.ones(n_samples, np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = features.take(feature_offsets.take(nodes) + sample_ids)
            nodes = 2 * nodes + (values > self.thresholds[tree].take(nodes))
        return self.leaf_values[tree].take(nodes - n_leaves)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: distinct values for a low-cardinality feature, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= _BINS:
        edges = np.unique(
            np.quantile(values, np.arange(_BINS - 1) / (_BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise; return each split's feature and last left bin, and leaf values."""
    split_features, split_bins = np.zeros((2, 2**depth), np.intp)
    sample_ids, nodes = np.arange(len(gradients)), np.zeros(len(gradients), np.intp)
    for width in 2 ** np.arange(depth):
        histogram_indices = nodes * _BINS + bins
        left_gradient, left_hessian = (
            np.array(
                [np.bincount(row, weights, width * _BINS) for row in histogram_indices]
            )
            .reshape(len(bins), width, _BINS)
            .cumsum(axis=2)
            for weights in (gradients, hessians)
        )
        right_gradient = left_gradient[:, :, -1:] - left_gradient
        right_hessian = left_hessian[:, :, -1:] - left_hessian
        gains = left_gradient**2 / (left_hessian + _REGULARISATION)
        gains += right_gradient**2 / (right_hessian + _REGULARISATION)
        # The last bin sends every sample left. Prefer it when no split improves the gain.
        gains[:, :, -1] += 1e-6
        best_splits = gains.transpose(1, 0, 2).reshape(width, -1).argmax(axis=1)
        level = slice(width, 2 * width)
        split_features[level], split_bins[level] = np.divmod(best_splits, _BINS)
        nodes = 2 * nodes + (
            bins[split_features[level][nodes], sample_ids] > split_bins[level][nodes]
        )
    leaf_sums = [
        np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
    ]
    return split_features, split_bins, -leaf_sums[0] / (leaf_sums[1] + _REGULARISATION)
