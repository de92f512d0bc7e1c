"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate.

The trees are trained on inliers. A point far outside the training range would follow the same path
as the most extreme inlier, so its path length is estimated as if it had been in the training set.
At each node, it is isolated with the probability that a split over the range extended to include
it would fall between the point and the original range.
"""

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np

NUM_TREES = 200
SAMPLES_PER_TREE = 256

_NODE_DTYPE = np.dtype(
    [("feature", np.int16), ("low", float), ("high", float), ("cut", float)]
)


@dataclass(frozen=True)
class IsolationForest:
    """Perfect binary trees stored as rows of `nodes`, where node n has children 2n + 1 and 2n + 2.

    `splits_left` holds the expected remaining path length at each leaf. Differences smaller than
    `resolution` have little effect on the score, even for features with near-zero variance.
    """

    nodes: np.ndarray
    splits_left: np.ndarray
    usual_path_length: float
    resolution: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        resolution: float,
        num_trees: int = NUM_TREES,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample. Requires at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(len(points), SAMPLES_PER_TREE)
        num_leaves = 2 ** ceil(log2(sample_size))
        nodes = np.zeros((num_trees, num_leaves - 1), _NODE_DTYPE)
        splits_left = np.zeros((num_trees, num_leaves))
        for tree_idx in range(num_trees):
            sample = rng.choice(points, sample_size, replace=False)
            _grow_tree(nodes[tree_idx], splits_left[tree_idx], 0, sample, rng)
        return cls(nodes, splits_left, _mean_path_length(sample_size), resolution)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score in [0, 1] per point: below 0.5 for inliers, higher for outliers."""
        row_idx = np.arange(len(points))
        path_lengths = np.zeros(len(points))
        for nodes, splits_left in zip(self.nodes, self.splits_left, strict=True):
            feature, low, high, split_value = (
                nodes[field].copy() for field in _NODE_DTYPE.names
            )
            node_idx = np.zeros(len(points), np.int64)
            survival_prob = np.ones(len(points))
            for _ in range(len(nodes).bit_length()):
                path_lengths += survival_prob
                value = points[row_idx, feature[node_idx]]
                gap = np.maximum(
                    np.maximum(low[node_idx] - value, value - high[node_idx]), 0
                )
                survival_prob *= 1 - gap / (
                    high[node_idx] - low[node_idx] + gap + self.resolution
                )
                node_idx = 2 * node_idx + 1 + (value > split_value[node_idx])
            path_lengths += survival_prob * splits_left[node_idx - len(nodes)]
        return 2 ** (-path_lengths / len(self.nodes) / self.usual_path_length)


def _grow_tree(
    nodes: np.ndarray,
    splits_left: np.ndarray,
    node_idx: int,
    points: np.ndarray,
    rng: np.random.Generator,
) -> None:
    if node_idx >= len(nodes):
        splits_left[node_idx - len(nodes)] = _mean_path_length(len(points))
        return
    feature = rng.integers(points.shape[1])
    values = points[:, feature]
    low, high = values.min(), values.max()
    split_value = rng.uniform(low, high)
    nodes[node_idx] = feature, low, high, split_value
    for child_idx, subset in enumerate(
        (points[values <= split_value], points[values > split_value]), 2 * node_idx + 1
    ):
        if len(subset):
            _grow_tree(nodes, splits_left, child_idx, subset, rng)


def _mean_path_length(num_points: int) -> float:
    """Return the average number of splits needed to isolate one of `num_points` points."""
    if num_points <= 2:
        return num_points - 1.0
    return (
        2 * (log(num_points - 1) + np.euler_gamma) - 2 * (num_points - 1) / num_points
    )
