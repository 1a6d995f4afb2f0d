"""A random forest stored as flat arrays, so that tasks can score rows during a scan."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. Both child indices of a leaf point to the leaf itself."""

    roots: np.ndarray
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(samples, self.features[nodes], axis=1)
            nodes = self.children[nodes, (values > self.thresholds[nodes]).astype(int)]
        return self.shares[nodes].mean(axis=1)


def train_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 12,
    seed: int = 0,
) -> Forest:
    """Train each tree on a bootstrap sample, choosing each split from a random feature subset."""
    rng = np.random.default_rng(seed)
    nodes: list[tuple[int, float, tuple[int, int], float]] = []

    def grow_tree(indices: np.ndarray, depth: int) -> int:
        node = len(nodes)
        pos_rate = labels[indices].mean()
        nodes.append((0, 0.0, (node, node), pos_rate))
        split = (
            depth
            and 0 < pos_rate < 1
            and _find_best_split(samples[indices], labels[indices], rng)
        )
        if split:
            is_right = samples[indices, split[0]] > split[1]
            children = grow_tree(indices[~is_right], depth - 1), grow_tree(
                indices[is_right], depth - 1
            )
            nodes[node] = (*split, children, pos_rate)
        return node

    roots = [
        grow_tree(rng.integers(len(samples), size=len(samples)), max_depth)
        for _ in range(num_trees)
    ]
    return Forest(np.array(roots), max_depth, *map(np.array, zip(*nodes)))


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    """Return the feature and threshold minimising Gini impurity, or None if no feature varies."""
    varying_features = np.flatnonzero(np.ptp(samples, axis=0) > 0)
    if not len(varying_features):
        return None
    candidates = rng.permutation(varying_features)[: math.isqrt(samples.shape[1]) + 1]
    order = samples[:, candidates].argsort(axis=0)
    values = np.take_along_axis(samples[:, candidates], order, axis=0)
    n_left = np.arange(1, len(samples))[:, None]
    n_pos_left = labels[order].cumsum(axis=0)[:-1]
    purity = n_pos_left**2 / n_left + (labels.sum() - n_pos_left) ** 2 / (
        len(samples) - n_left
    )
    purity[values[1:] == values[:-1]] = -1
    split_idx, candidate_idx = np.unravel_index(purity.argmax(), purity.shape)
    low, high = values[split_idx : split_idx + 2, candidate_idx]
    return int(candidates[candidate_idx]), float(
        min((low + high) / 2, np.nextafter(high, low))
    )
