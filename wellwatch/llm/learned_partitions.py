"""Learn a partitioning of a vector space from a sample.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (ICLR 2020): split the sample's k-NN graph into balanced partitions with a small edge cut,
then train a classifier to assign any vector to a partition.
"""

from dataclasses import dataclass

import numpy as np

from wellwatch.llm.optimize import minimize

GRAPH_DEGREE = 10

_ROW_BATCH_SIZE = 256
_SMOOTHING_PASSES = 60
_ROUNDING_PASSES = 20
_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that routes unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log probability of each partition for each vector."""
        # Unlike a BLAS product, einsum gives a vector bit-identical results regardless of its batch.
        return np.einsum("vd,dp->vp", unit_vectors, self.weights) + self.biases

    def ranking(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions for each vector by descending probability."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def fit_router(
    unit_vectors: np.ndarray, num_partitions: int, seed: int
) -> PartitionRouter:
    """Fit a router with at most `num_partitions` partitions on a sample of unit vectors."""
    unit_vectors = np.unique(unit_vectors, axis=0).astype(np.float32)
    num_partitions = min(num_partitions, len(unit_vectors) // (GRAPH_DEGREE + 1))
    if num_partitions < 2:
        return PartitionRouter(np.zeros((unit_vectors.shape[1], 1)), np.zeros(1))
    neighbours = build_knn_graph(unit_vectors)
    edges = np.stack(
        [np.arange(len(unit_vectors)).repeat(GRAPH_DEGREE), neighbours.ravel()]
    )
    partition_ids = partition_graph(
        edges, len(unit_vectors), num_partitions, np.random.default_rng(seed)
    )
    # Queries should be routed to their neighbours' partitions, so include those in each vector's soft label.
    return _fit_classifier(
        unit_vectors,
        np.column_stack([partition_ids, partition_ids[neighbours]]),
        num_partitions,
    )


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's `GRAPH_DEGREE` nearest neighbours, excluding itself."""
    neighbours = []
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        similarities = unit_vectors[start : start + _ROW_BATCH_SIZE] @ unit_vectors.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        neighbours.append(
            np.argpartition(similarities, -GRAPH_DEGREE, axis=1)[
                :, -GRAPH_DEGREE:
            ].copy()
        )
    return np.vstack(neighbours)


def partition_graph(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partition sizes differ by at most one."""
    if num_partitions == 1:
        return np.zeros(num_nodes, np.int64)
    num_lower = num_partitions // 2
    is_lower = _bisect(edges, num_nodes, num_nodes * num_lower // num_partitions, rng)
    partition_ids = np.zeros(num_nodes, np.int64)
    for mask, first_id, count in (
        (is_lower, 0, num_lower),
        (~is_lower, num_lower, num_partitions - num_lower),
    ):
        subgraph_edges = (mask.cumsum() - 1)[edges[:, mask[edges].all(axis=0)]]
        partition_ids[mask] = first_id + partition_graph(
            subgraph_edges, mask.sum(), count, rng
        )
    return partition_ids


def _bisect(
    edges: np.ndarray, num_nodes: int, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask selecting `size` nodes with a small edge cut to the rest of the graph.

    Repeatedly averaging random values over neighbours approximates a spectral bisection. The cut is then
    refined by moving nodes towards the side holding most of their neighbours, keeping both sizes fixed.
    """
    sources, targets = np.hstack([edges, edges[::-1]])
    degrees = np.maximum(np.bincount(sources, minlength=num_nodes), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(sources, values[targets], num_nodes) / degrees

    def select_smallest(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(np.argpartition(values, size)[:size], minlength=num_nodes) > 0
        )

    values = rng.standard_normal(num_nodes)
    for _ in range(_SMOOTHING_PASSES):
        values += average_neighbours(values)
        values = (values - values.mean()) / (values.std() or 1)
    for _ in range(_ROUNDING_PASSES):
        values = (
            values + average_neighbours(np.where(select_smallest(values), -1.0, 1.0))
        ) / 2
    return select_smallest(values)


def _fit_classifier(
    unit_vectors: np.ndarray, labels: np.ndarray, num_partitions: int
) -> PartitionRouter:
    """Fit a softmax regression in which each vector has several equally weighted labels."""
    features = np.column_stack([unit_vectors, np.ones(len(unit_vectors), np.float32)])
    target_moments = np.zeros((num_partitions, features.shape[1]))
    for column in labels.T:
        np.add.at(target_moments, column, features.astype(np.float64) / labels.size)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ parameters.reshape(num_partitions, -1).T.astype(np.float32)
        max_logits = logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits - max_logits)
        sum_exp = exp_logits.sum(axis=1, keepdims=True)
        loss = (np.log(sum_exp) + max_logits).mean(
            dtype=np.float64
        ) - target_moments.ravel() @ parameters
        gradient = exp_logits.T @ (features / sum_exp) / len(features) - target_moments
        return (
            loss + _L2_PENALTY * (parameters @ parameters) / 2,
            gradient.ravel() + _L2_PENALTY * parameters,
        )

    coefficients = minimize(
        objective, np.zeros(target_moments.size), iterations=60
    ).reshape(num_partitions, -1)
    return PartitionRouter(
        np.ascontiguousarray(coefficients[:, :-1].T), coefficients[:, -1]
    )
