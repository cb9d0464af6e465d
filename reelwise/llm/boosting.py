"""Histogram-based gradient-boosted trees for binary classification, trained on a bounded sample and scored at any scale.

All trees are complete and have the same depth, so a forest is stored as three flat arrays. The children of node i are
2i + 1 and 2i + 2, and scoring takes the same few array lookups for every row, in NumPy or in Spark SQL.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.llm.columns import bind, constant_array

# Sentinel threshold for a node that does not split: every row goes left.
_NO_SPLIT_THRESHOLD = 1e308


@dataclass(frozen=True)
class BoostingSettings:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled for each tree."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as arrays with one row per tree. A sample goes right if its feature exceeds the threshold."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix. Traversal is vectorised over all rows and trees."""
        tree_ids = np.arange(len(self.leaves))
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.bias + self.leaves[tree_ids, nodes - self.features.shape[1]].sum(
            axis=1
        )

    def margin_column(self, features: Column) -> Column:
        """Build the Spark SQL equivalent of ``margins`` for a column holding an array of doubles."""
        split_features = constant_array(self.features.ravel().tolist(), "int")
        thresholds = constant_array(self.thresholds.ravel().tolist(), "double")
        leaves = constant_array(self.leaves.ravel().tolist(), "double")
        n_trees, n_internal = self.features.shape

        def compute_margin(row: Column) -> Column:
            def add_leaf_value(acc: Column, tree_id: Column) -> Column:
                def descend(node: Column, _level: Column) -> Column:
                    index = tree_id * n_internal + node
                    return (
                        2 * node
                        + 1
                        + (row[split_features[index]] > thresholds[index]).cast("int")
                    )

                leaf_node = F.aggregate(
                    constant_array(range(self.depth), "int"), F.lit(0), descend
                )
                return acc + leaves[tree_id * (n_internal + 1) + leaf_node - n_internal]

            return F.aggregate(
                constant_array(range(n_trees), "int"), F.lit(self.bias), add_leaf_value
            )

        return bind(features, compute_margin)

    def to_json(self) -> str:
        return json.dumps(
            [
                self.bias,
                self.features.tolist(),
                self.thresholds.tolist(),
                self.leaves.tolist(),
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        bias, *arrays = json.loads(text)
        return cls(bias, *map(np.array, arrays))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a forest by minimising log loss with one Newton step per tree. For empty input, every margin is 0."""
    bin_edges = [_bin_edges(column, settings.n_bins) for column in rows.T]
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, rows.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal = (1 << settings.depth) - 1
    forest = Forest(
        bias,
        np.zeros((settings.n_trees, n_internal), np.intp),
        np.full((settings.n_trees, n_internal), _NO_SPLIT_THRESHOLD),
        np.zeros((settings.n_trees, n_internal + 1)),
    )
    rng = np.random.default_rng(settings.seed)
    margins = np.full(len(rows), bias)
    row_indices = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves, strict=True
    ):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled = rng.permutation(len(bins))[
            : max(1, round(settings.feature_share * len(bins)))
        ]
        nodes = np.zeros(len(rows), np.intp)
        for level in range(settings.depth):
            offset = (1 << level) - 1
            for node, index, split_bin in _best_splits(
                bins[sampled], nodes - offset, gradients, hessians, settings
            ):
                features[offset + node], thresholds[offset + node] = (
                    sampled[index],
                    bin_edges[sampled[index]][split_bin],
                )
            nodes = (
                2 * nodes + 1 + (rows[row_indices, features[nodes]] > thresholds[nodes])
            )
        grad_sum, hess_sum = (
            np.bincount(nodes - n_internal, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        leaves[:] = -settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        margins += leaves[nodes - n_internal]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` bin edges, each the midpoint of two adjacent distinct values.

    Half are placed at quantiles and half in the widest gaps, which separate classes most reliably.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts[:-2]), np.linspace(0, len(values), n_bins // 2 + 1)[1:-1]
    )
    return midpoints[
        np.union1d(
            quantile_indices,
            np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2],
        )
    ]


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> list[tuple[int, int, int]]:
    """Return the best split as (node, feature, last left bin) for each node in a level that has positive gain."""
    n_nodes = nodes.max(initial=0) + 1
    histogram_indices = nodes * settings.n_bins + bins
    histograms = [
        [
            np.bincount(indices, weights, n_nodes * settings.n_bins)
            for indices in histogram_indices
        ]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(bins), n_nodes, settings.n_bins))
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    total = left[..., -1:]

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.l2)

    is_valid = np.minimum(left[2], (total - left)[2]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid, score(left) + score(total - left) - score(total), 0
    ).reshape(n_nodes, -1)
    best = gains.argmax(axis=1)
    return [
        (node, *divmod(best[node], settings.n_bins))
        for node in range(n_nodes)
        if gains[node, best[node]] > 1e-9
    ]
