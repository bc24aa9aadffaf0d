"""Gradient-boosted trees as NumPy arrays, for two use cases that MLlib does not support inside a task.

One is training a separate small model for each of many zones. The other is recursive forecasting, where each
hour's predictions are fed back into the model.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1


class TreeSettings(NamedTuple):
    """Hyperparameters for boosting up to ``n_trees``. With a validation period, training stops early once a tree's
    relative improvement in validation error is below ``min_progress * learning_rate``, as smaller steps gain less.
    """

    max_depth: int
    n_trees: int
    learning_rate: float
    max_bins: int = 64
    min_leaf_rows: int = 20
    min_progress: float = 0.01
    seed: int = 42


class Forest(NamedTuple):
    """A tree ensemble as parallel arrays with one entry per node. A prediction sums one leaf value per tree.

    A row goes to ``left`` if its ``feature`` is at most ``threshold``. Categorical splits have a NaN
    threshold, and row n of ``left_categories`` is a mask of the codes that go left at the n-th such split.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    left_categories: np.ndarray | None = None

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        node = np.tile(self.roots, (len(inputs), 1))
        category_row = np.isnan(self.threshold).cumsum() - 1
        while (is_internal := self.left[node] != LEAF).any():
            feature_values = np.take_along_axis(inputs, self.feature[node], axis=1)
            threshold = self.threshold[node]
            goes_left = feature_values <= threshold
            if (is_categorical := np.isnan(threshold)).any():
                codes = feature_values[is_categorical].astype(int)
                goes_left[is_categorical] = self.left_categories[
                    category_row[node[is_categorical]], codes
                ]
            node = np.where(
                is_internal,
                np.where(goes_left, self.left[node], self.right[node]),
                node,
            )
        return self.value[node].sum(axis=1)


def fit_forest(
    inputs: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> tuple[Forest, np.ndarray]:
    """Run least-squares boosting (Friedman, 2001) on binned features. Return the forest and total gain per feature."""
    n_bins = settings.max_bins
    edges = np.sort(inputs, axis=0)[
        np.arange(1, n_bins) * (len(inputs) - 1) // n_bins
    ].T
    # Offset each feature's bin indices so that a single bincount builds the histograms of all features.
    bin_indices = np.column_stack(
        [
            i * n_bins + np.searchsorted(edge, inputs[:, i])
            for i, edge in enumerate(edges)
        ]
    )
    residual = labels - labels.mean()
    gains = np.zeros(len(edges))
    # The first tree is a single leaf that predicts the mean.
    roots = [0]
    nodes = [(0, 0.0, LEAF, LEAF, labels.mean())]

    def build_histogram(
        binned: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        flat_weights = None if weights is None else weights.repeat(len(edges))
        return np.bincount(binned.ravel(), flat_weights, len(edges) * n_bins).reshape(
            -1, n_bins
        )

    def grow_subtree(
        rows: np.ndarray, counts: np.ndarray, sums: np.ndarray, depth: int
    ) -> int:
        gain, feature, split_bin = (
            _find_best_split(counts, sums, settings.min_leaf_rows)
            if depth
            else (0.0, 0, 0)
        )
        if gain <= 1e-9:
            leaf_value = settings.learning_rate * residual[rows].mean()
            residual[rows] -= leaf_value
            nodes.append((0, 0.0, LEAF, LEAF, leaf_value))
            return len(nodes) - 1
        gains[feature] += gain
        goes_left = bin_indices[rows, feature] <= feature * n_bins + split_bin
        child_rows = rows[goes_left], rows[~goes_left]
        # Build histograms only for the smaller child and get its sibling's by subtraction. Leaves need none.
        smaller = min(child_rows, key=len) if depth > 1 else rows[:0]
        binned = bin_indices.take(smaller, axis=0)
        smaller_hist = build_histogram(binned), build_histogram(
            binned, residual[smaller]
        )
        sibling_hist = counts - smaller_hist[0], sums - smaller_hist[1]
        children = [
            grow_subtree(
                child, *(smaller_hist if child is smaller else sibling_hist), depth - 1
            )
            for child in child_rows
        ]
        nodes.append((feature, edges[feature, split_bin], *children, 0.0))
        return len(nodes) - 1

    all_rows = np.arange(len(labels))
    root_counts = build_histogram(bin_indices)
    for _ in range(settings.n_trees):
        roots.append(
            grow_subtree(
                all_rows,
                root_counts,
                build_histogram(bin_indices, residual),
                settings.max_depth,
            )
        )
    return Forest(np.array(roots), *map(np.array, zip(*nodes))), gains


def _find_best_split(
    counts: np.ndarray, sums: np.ndarray, min_leaf_rows: int
) -> tuple[float, int, int]:
    """Return the best split's gain, feature and last left bin, given a node's row count and residual histograms."""
    n_left = counts.cumsum(axis=1)
    left_sum = sums.cumsum(axis=1)
    n, total = n_left[0, -1], left_sum[0, -1]
    is_valid = np.minimum(n_left, n - n_left) >= max(min_leaf_rows, 1)
    gain = np.zeros(left_sum.shape)
    np.divide(
        n * (left_sum - total * n_left / n) ** 2,
        n_left * (n - n_left),
        out=gain,
        where=is_valid,
    )
    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    return gain[feature, split_bin], feature, split_bin
