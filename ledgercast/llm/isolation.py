"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate than inliers."""

from dataclasses import dataclass

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_points`` points."""
    return 2 * float(np.sum(1 / np.arange(2, n_points + 1)))


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as arrays with one row per tree, where node ``i`` has children ``2 * i`` and ``2 * i + 1``.

    A leaf above the last level routes all points left. ``paths`` holds path lengths normalized by the average.
    """

    features: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, max_samples: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on up to ``max_samples`` random points. With fewer than two points, every score is 0.5."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = n_trees, 1 << max_depth
        forest = cls(np.zeros(shape, np.int32), np.full(shape, np.inf), np.ones(shape))

        def build_subtree(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            splittable_features = (
                np.flatnonzero(np.ptp(samples, axis=0))
                if len(samples) > 1 and depth < max_depth
                else []
            )
            if not len(splittable_features):
                leaf = (node << max_depth - depth) - shape[1]
                forest.paths[tree, leaf] = (
                    depth + average_path_length(len(samples))
                ) / average_path_length(sample_size)
                return
            feature = forest.features[tree, node] = splittable_features[
                rng.integers(len(splittable_features))
            ]
            threshold = forest.cuts[tree, node] = rng.uniform(
                samples[:, feature].min(), samples[:, feature].max()
            )
            build_subtree(tree, 2 * node, samples[samples[:, feature] <= threshold])
            build_subtree(tree, 2 * node + 1, samples[samples[:, feature] > threshold])

        for tree in range(n_trees if sample_size > 1 else 0):
            build_subtree(
                tree, 1, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score below about 0.5."""
        n_leaves = self.paths.shape[1]
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.paths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes - n_leaves]
        return 2 ** (-total_path_length / len(self.paths))
