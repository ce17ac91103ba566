"""Isolation forests (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

Split features are chosen with probability proportional to their range, as in Guha et al. (2016),
so rare but tiny deviations do not score as anomalies. Features must therefore be on comparable
scales.
"""

import math
from dataclasses import dataclass

import numpy as np


def expected_depth(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_points` points."""
    return 2 * sum(1 / count for count in range(2, n_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Stores each tree as an array row in heap order: node i has children 2i + 1 and 2i + 2.

    `path_length` is set for leaves and is NaN for internal nodes.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of `points`, which has one row per point."""
        rng = np.random.default_rng(seed)
        n_samples = min(points_per_tree, len(points))
        max_depth = math.ceil(math.log2(max(n_samples, 2)))
        shape = (n_trees, 2 ** (max_depth + 1) - 1)
        forest = cls(
            np.zeros(shape, np.int64),
            np.zeros(shape),
            np.full(shape, np.nan),
            n_samples,
        )
        for tree in range(n_trees):
            stack = [(0, 0, points[rng.choice(len(points), n_samples, replace=False)])]
            while stack:
                node, depth, node_points = stack.pop()
                if depth == max_depth or (node_points == node_points[:1]).all():
                    forest.path_length[tree, node] = depth + expected_depth(
                        len(node_points)
                    )
                    continue
                ranges = np.ptp(node_points, axis=0)
                feature = rng.choice(len(ranges), p=ranges / ranges.sum())
                values = node_points[:, feature]
                threshold = rng.uniform(values.min(), values.max())
                forest.feature[tree, node], forest.cut[tree, node] = feature, threshold
                stack.append(
                    (2 * node + 1, depth + 1, node_points[values <= threshold])
                )
                stack.append((2 * node + 2, depth + 1, node_points[values > threshold]))
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; above 0.5 means a shorter path than average."""
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self.feature, self.cut, self.path_length
        ):
            node = np.zeros(len(points), np.int64)
            while (is_internal := np.isnan(path_length[node])).any():
                goes_right = points[rows, feature[node]] > threshold[node]
                node = np.where(is_internal, 2 * node + 1 + goes_right, node)
            total_length += path_length[node]
        return 2 ** (
            -total_length / len(self.cut) / expected_depth(self.points_per_tree)
        )
