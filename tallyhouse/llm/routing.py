"""Learn a partitioning of the unit sphere from a sample of vectors.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a lightweight
classifier generalizes those partitions to all vectors (Dong, Indyk, Razenshteyn and Wagner,
"Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
GRAPH_BLOCK_ROWS = 256
SMOOTHING_STEPS = 20
REFINEMENT_ROUNDS = 30
MAX_IMBALANCE = 0.05
TRAINING_STEPS = 400
TRAINING_BATCH = 512
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class Router:
    """A softmax classifier that assigns unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def n_partitions(self) -> int:
        return len(self.biases)

    def partition_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self.weights + self.biases).argmax(axis=1)

    def most_probable(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(unit_vectors @ self.weights + self.biases), axis=1, kind="stable"
        )


def learn_router(unit_vectors: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of the unit vectors and train a classifier on the result.

    Training uses soft labels: the distribution of partitions over a vector and its neighbours. The
    classifier therefore predicts where a query's neighbours are, which gives the probe order.
    """
    if n_partitions == 1:
        return Router(np.zeros((unit_vectors.shape[1], 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    points = unit_vectors.astype(np.float32)
    neighbours = neighbour_graph(points, min(GRAPH_DEGREE, len(points) - 1))
    labels = balanced_partition(neighbours, n_partitions, points, rng)
    return _train(
        points, np.column_stack([labels, labels[neighbours]]), n_partitions, rng
    )


def neighbour_graph(unit_vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's ``degree`` nearest neighbours, excluding itself."""
    blocks = []
    for start in range(0, len(unit_vectors), GRAPH_BLOCK_ROWS):
        similarities = unit_vectors[start : start + GRAPH_BLOCK_ROWS] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(similarities.argpartition(-degree, axis=1)[:, -degree:].copy())
    return np.vstack(blocks)


def balanced_partition(
    neighbours: np.ndarray,
    n_partitions: int,
    points: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each node to a partition, keeping sizes within ``MAX_IMBALANCE`` of the mean.

    The graph is recursively bisected along a smoothed random projection. Nodes then move to the
    partition that holds most of their neighbours, subject to the balance constraint.
    """
    nodes = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    edges = np.hstack([[nodes, neighbours.ravel()], [neighbours.ravel(), nodes]])
    labels = _bisect(edges, points, n_partitions, rng)
    for _ in range(REFINEMENT_ROUNDS):
        _refine(labels, edges, n_partitions, rng)
    return labels


def _bisect(
    edges: np.ndarray, points: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    n_nodes = len(points)
    labels = np.zeros(n_nodes, np.int64)
    if n_partitions == 1:
        return labels
    # Averaging over neighbours aligns a random projection with the graph's sparsest cut.
    coords = points @ rng.standard_normal(points.shape[1])
    degrees = np.bincount(edges[0], minlength=n_nodes)
    for _ in range(SMOOTHING_STEPS):
        coords = (coords + np.bincount(edges[0], coords[edges[1]], n_nodes)) / (
            1 + degrees
        )
    n_left = n_partitions // 2
    is_left = coords.argsort(kind="stable").argsort() < n_nodes * n_left // n_partitions
    for mask, first_label, n_labels in (
        (is_left, 0, n_left),
        (~is_left, n_left, n_partitions - n_left),
    ):
        subgraph_edges = (mask.cumsum() - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = first_label + _bisect(
            subgraph_edges, points[mask], n_labels, rng
        )
    return labels


def _refine(
    labels: np.ndarray, edges: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> None:
    n_nodes = len(labels)
    flat_index = edges[0] * n_partitions + labels[edges[1]]
    edge_counts = np.bincount(flat_index, minlength=n_nodes * n_partitions).reshape(
        n_nodes, n_partitions
    )
    current_index = np.arange(n_nodes), labels
    internal_degrees = edge_counts[current_index]
    edge_counts[current_index] = -1
    targets = edge_counts.argmax(axis=1)
    gains = edge_counts.max(axis=1) - internal_degrees
    # Only a random half may move per round. Otherwise two neighbours could swap indefinitely.
    candidates = np.flatnonzero((gains >= 0) & (rng.random(n_nodes) < 0.5))
    sizes = np.bincount(labels, minlength=n_partitions).tolist()
    min_size = math.floor((1 - MAX_IMBALANCE) * n_nodes / n_partitions)
    max_size = math.ceil((1 + MAX_IMBALANCE) * n_nodes / n_partitions)
    pending = candidates[np.argsort(-gains[candidates], kind="stable")].tolist()
    while pending:
        blocked = []
        for node in pending:
            source = labels.item(node)
            target = targets.item(node)
            if sizes[source] > min_size and sizes[target] < max_size:
                labels[node] = target
                sizes[source] -= 1
                sizes[target] += 1
            else:
                blocked.append(node)
        pending = blocked if len(blocked) < len(pending) else []


def _train(
    points: np.ndarray, labels: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> Router:
    """Fit softmax regression with Adam, using standardized inputs and multiple labels per row."""
    mean = points.mean(axis=0)
    scale = max(float((points - mean).std()), 1e-6)
    inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], n_partitions))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=TRAINING_BATCH)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        for label in labels[batch].T:
            errors[np.arange(TRAINING_BATCH), label] -= 1 / labels.shape[1]
        gradient = inputs[batch].T @ errors / TRAINING_BATCH
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        bias_correction = math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= (
            learning_rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return Router(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)
