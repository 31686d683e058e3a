"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalies."""

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(num_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2 * sum(1 / k for k in range(2, num_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees stored as arrays with one row per tree, where node ``n`` has children ``2n`` and ``2n + 1``.

    A leaf has an infinite split threshold, so its rows follow left children down to the last level, where
    ``path_lengths`` stores their result. Every row therefore takes the same number of traversal steps.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    depth: int
    usual_length: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, num_trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of ``sample``."""
        rng = np.random.default_rng(seed)
        size = min(rows_per_tree, len(sample))
        depth = math.ceil(math.log2(max(size, 1)))
        shape = (num_trees, 2 << depth)
        forest = cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros(shape),
            depth,
            expected_path_length(size),
        )
        for tree in range(num_trees if size > 1 else 0):
            forest._split(
                tree, 1, sample[rng.choice(len(sample), size, replace=False)], rng
            )
        return forest

    def _split(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if level == self.depth or not len(varying_features):
            self.path_lengths[tree, node << (self.depth - level)] = (
                level + expected_path_length(len(rows))
            )
            return
        feature = self.features[tree, node] = varying_features[
            rng.integers(len(varying_features))
        ]
        values = rows[:, feature]
        threshold = self.cuts[tree, node] = rng.uniform(values.min(), values.max())
        self._split(tree, 2 * node, rows[values <= threshold], rng)
        self._split(tree, 2 * node + 1, rows[values > threshold], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from near 0 (normal) to near 1 (anomalous), or 0.5 if fitted on fewer than two rows."""
        if not self.usual_length:
            return np.full(len(rows), 0.5)
        total_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            total_length += path_lengths[node]
        return 2 ** (-total_length / len(self.cuts) / self.usual_length)
