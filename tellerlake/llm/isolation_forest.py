"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by fewer random splits are more anomalous.

The trees are trained on inliers only. A split drawn from their range would route a distant outlier down the same
path as the most extreme inlier. Scoring therefore uses the expected path length had the point been in the sample: at
each node, it is isolated with the probability that the split would have fallen between it and that range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

NUM_TREES = 100
SAMPLES_PER_TREE = 256

_NODE_DTYPE = np.dtype(
    [
        ("feature", np.intp),
        ("split", float),
        ("low", float),
        ("high", float),
        ("cost", float),
    ]
)


def average_path_length(sample_size: int) -> float:
    """Return the mean depth at which random splits isolate one of `sample_size` points."""
    return 2 * sum(1 / i for i in range(2, sample_size + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Stores one tree per row of `nodes`. Node `i` has children `2i` and `2i + 1`; path length is the sum of `cost`."""

    nodes: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int = NUM_TREES, seed: int = 0
    ) -> IsolationForest:
        """Fit the forest on a feature matrix of at least two inliers, one per row."""
        rng = np.random.default_rng(seed)
        sample_size = min(SAMPLES_PER_TREE, len(points))
        nodes = np.full(
            (num_trees, 2 << math.ceil(math.log2(sample_size))),
            np.array((0, np.inf, -np.inf, np.inf, 0), _NODE_DTYPE),
        )

        def build_subtree(tree: np.ndarray, node: int, samples: np.ndarray) -> None:
            if len(samples) < 2 or 2 * node >= len(tree):
                tree["cost"][node] = average_path_length(len(samples))
                return
            values = samples[:, feature := rng.integers(samples.shape[1])]
            split = rng.uniform(values.min(), values.max())
            tree[node] = feature, split, values.min(), values.max(), 1
            build_subtree(tree, 2 * node, samples[values <= split])
            build_subtree(tree, 2 * node + 1, samples[values > split])

        for tree in nodes:
            build_subtree(tree, 1, rng.choice(points, sample_size, replace=False))
        return cls(nodes, sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A point whose mean path length equals the average scores 0.5."""
        row_indices = np.arange(len(points))
        path_lengths = np.zeros(len(points))
        for tree in self.nodes:
            node = np.ones(len(points), np.intp)
            reach_probability = np.ones(len(points))
            for _ in range(int(math.log2(len(tree)))):
                values = points[row_indices, tree["feature"][node]]
                low = tree["low"][node]
                high = tree["high"][node]
                path_lengths += reach_probability * tree["cost"][node]
                distance_to_range = np.maximum(
                    np.maximum(low - values, values - high), 0
                )
                reach_probability *= 1 - distance_to_range / (
                    distance_to_range + high - low + 1e-12
                )
                node = 2 * node + (values > tree["split"][node])
        return 2 ** (
            -path_lengths / len(self.nodes) / average_path_length(self.points_per_tree)
        )
