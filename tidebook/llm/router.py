"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The neighbour graph of a sample is cut into equal parts that few edges cross. A softmax classifier
then learns the cut, which extends it to all of space and ranks the parts for any query.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_DIFFUSION_STEPS, _REFINEMENT_STEPS = 12, 6
_TRAINING_STEPS = 300
_BATCH_ROWS = 512
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to parts."""

    weights: np.ndarray
    bias: np.ndarray

    @property
    def parts(self) -> int:
        """How many parts there are."""
        return len(self.bias)

    def best_part(self, vectors: np.ndarray) -> np.ndarray:
        """The most probable part of each vector."""
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector all parts, the most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def fit_router(sample: np.ndarray, parts: int, seed: int = 0) -> Router:
    """Learn ``parts`` parts from a sample that has at least two vectors for each."""
    if parts == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    centre = np.median(sample, axis=0)
    spreads = np.linalg.norm(sample - centre, axis=1) / np.sqrt(sample.shape[1])
    scale = np.quantile(spreads, 0.9) or 1.0
    # Far outliers are drawn in, or they alone would steer the gradient.
    points = ((sample - centre) / np.maximum(scale, spreads / 2)[:, None]).astype(
        np.float32
    )
    graph = build_knn_graph(points, min(_GRAPH_DEGREE, len(points) - 1))
    labels = partition_graph(points, graph, parts)
    weights, bias = _fit_softmax(
        points, np.column_stack([labels, labels[graph]]), parts, seed
    )
    return Router(weights / scale, bias - centre @ weights / scale)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other points of each point."""
    half_norms = (points**2).sum(axis=1) / 2
    graph = []
    for start in range(0, len(points), _BATCH_ROWS):
        farness = half_norms - points[start : start + _BATCH_ROWS] @ points.T
        np.fill_diagonal(farness[:, start:], np.inf)
        graph.append(np.argpartition(farness, degree - 1, axis=1)[:, :degree].copy())
    return np.concatenate(graph)


def partition_graph(points: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for each point, by recursive bisection of the graph into parts of equal size."""
    edges = np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    return _partition(points, np.hstack([edges, edges[::-1]]), parts)


def _partition(points: np.ndarray, edges: np.ndarray, parts: int) -> np.ndarray:
    labels = np.zeros(len(points), int)
    if parts > 1:
        half = parts // 2
        first = _bisect(points, edges, len(points) * half // parts)
        for side, lowest, own_parts in ((first, 0, half), (~first, half, parts - half)):
            inside = (np.cumsum(side) - 1)[edges[:, side[edges].all(axis=0)]]
            labels[side] = lowest + _partition(points[side], inside, own_parts)
    return labels


def _bisect(points: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Mark ``size`` points so that few edges lead from them to the rest.

    Diffusing the main axis along the edges tends to the graph's spectral cut. The points then
    move to the side that holds more of their neighbours, as far as the sizes allow.
    """
    degrees = np.bincount(edges[0], minlength=len(points)).clip(min=1)

    def pull(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], len(points)) / degrees

    def highest(values: np.ndarray) -> np.ndarray:
        return np.argsort(np.argsort(-values, kind="stable")) < size

    centred = points - points.mean(axis=0)
    leaning = centred[:, centred.var(axis=0).argmax()]
    for _ in range(_DIFFUSION_STEPS):
        leaning = centred @ (leaning @ centred)
        leaning /= np.linalg.norm(leaning) or 1
    for _ in range(_DIFFUSION_STEPS):
        leaning = (leaning + pull(leaning)) / 2
    leaning = highest(leaning).astype(float)
    for _ in range(_REFINEMENT_STEPS):
        leaning = (leaning + pull(highest(leaning))) / 2
    return highest(leaning)


def _fit_softmax(
    points: np.ndarray, labels: np.ndarray, parts: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Gradient descent towards soft targets: the parts of each point and of its neighbours."""
    random = np.random.default_rng(seed)
    inputs = np.column_stack([points, np.ones(len(points))])
    # The step must shrink with the variance along the main axis, or the descent would diverge.
    rate = _LEARNING_RATE / np.sqrt(
        np.linalg.eigvalsh(inputs.T @ inputs / len(inputs))[-1]
    )
    weights, velocity = np.zeros((2, inputs.shape[1], parts))
    for step in range(_TRAINING_STEPS):
        batch = random.integers(len(inputs), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors, (np.arange(len(batch))[:, None], labels[batch]), 1 / labels.shape[1]
        )
        velocity = _MOMENTUM * velocity + inputs[batch].T @ errors / len(batch)
        weights -= rate * (1 - step / _TRAINING_STEPS) * velocity
    return weights[:-1], weights[-1]
