"""The in-memory part of a vector index: balanced centroids and their neighbour graph."""

from typing import NamedTuple

import numpy as np

# Edges per centroid: to its nearest neighbours, and to random centroids to shorten search paths.
_NEAR_EDGES, _FAR_EDGES = 16, 4

# Iterations of each 2-means split, and of the final k-means refinement.
_PASSES = 5

# Number of elements in the largest intermediate matrix.
_BLOCK_VALUES = 1 << 22


class CentroidGraph(NamedTuple):
    """A matrix with one centroid per row, and each centroid's adjacency list of row indices."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Cluster the distinct points into up to ``num_clusters`` clusters of about equal size."""
        rng = np.random.default_rng(0)
        sample = np.unique(sample, axis=0)
        centroids = np.stack(
            _bisecting_kmeans(sample, min(num_clusters, len(sample)), rng)
        )
        for _ in range(_PASSES):
            labels = _find_nearest_centroids(sample, centroids, 1)[0][:, 0]
            np.add.at(centroids, labels, sample)
            centroids /= np.bincount(labels, minlength=len(centroids))[:, None] + 1

        knn_edges, _ = _find_nearest_centroids(centroids, centroids, _NEAR_EDGES + 1)
        random_edges = rng.integers(len(centroids), size=(len(centroids), _FAR_EDGES))
        ring_edges = np.roll(np.arange(len(centroids)), 1)
        return cls(centroids, np.column_stack([knn_edges, random_edges, ring_edges]))

    def assign(
        self, points: np.ndarray, replicas: int, closure: float
    ) -> tuple[np.ndarray, ...]:
        """Return each point's nearest posting lists and a mask of those it is assigned to.

        Besides its nearest list, a point is replicated to lists whose centroid is at most
        ``closure`` times as far away. A list is skipped if an already selected replica's centroid
        is less than half as far from its centroid as the point is, since a query that reads one of
        the two lists would also read the other.
        """
        list_ids, distances = _find_nearest_centroids(
            points, self.centroids, 2 * replicas
        )
        is_assigned = distances <= closure * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            is_assigned[:, rank] &= is_assigned[:, :rank].sum(axis=1) < replicas
            for prev_rank in range(1, rank):
                centroid_diff = (
                    self.centroids[list_ids[:, rank]]
                    - self.centroids[list_ids[:, prev_rank]]
                )
                is_redundant = (
                    np.linalg.norm(centroid_diff, axis=1) < distances[:, rank] / 2
                )
                is_assigned[:, rank] &= ~(is_assigned[:, prev_rank] & is_redundant)
        return list_ids, is_assigned

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, ...]:
        """Beam-search for the ``beam`` nearest centroids; return indices and distances, nearest first."""
        beam, block_size = min(beam, len(self.centroids)), max(
            1, _BLOCK_VALUES // self.centroids.size
        )
        results = [
            self._walk(points[start : start + block_size], beam)
            for start in range(0, len(points), block_size)
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Visit the neighbours of each point's beam until the beam converges."""
        distances = np.full((len(points), len(self.centroids)), np.inf, np.float32)
        frontier = np.zeros(distances.shape, bool)
        frontier[:, self.edges[0]] = True
        while frontier.any():
            rows, nodes = np.nonzero(frontier)
            distances[rows, nodes] = np.linalg.norm(
                points[rows] - self.centroids[nodes], axis=1
            )
            beam_nodes, beam_distances = _smallest_k_per_row(distances, beam)
            rows, ranks = np.nonzero(np.isfinite(beam_distances))
            frontier[rows[:, None], self.edges[beam_nodes[rows, ranks]]] = True
            frontier &= np.isinf(distances)
        return beam_nodes, beam_distances


def _bisecting_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Compute ``num_clusters`` centroids by recursive, size-constrained 2-means splits."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    num_left = num_clusters // 2
    split_index = len(points) * num_left // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_PASSES):
        points = points[
            np.argsort(points @ direction.astype(points.dtype), kind="stable")
        ]
        direction = points[split_index:].mean(axis=0) - points[:split_index].mean(
            axis=0
        )
    return _bisecting_kmeans(points[:split_index], num_left, rng) + _bisecting_kmeans(
        points[split_index:], num_clusters - num_left, rng
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find each point's ``k`` nearest centroids and their distances by brute force."""
    results = []
    block_size = max(1, _BLOCK_VALUES // len(centroids))
    for start in range(0, len(points), block_size):
        block = points[start : start + block_size]
        squared_norms = np.add.outer((block**2).sum(axis=1), (centroids**2).sum(axis=1))
        results.append(
            _smallest_k_per_row(
                np.sqrt(np.maximum(squared_norms - 2 * block @ centroids.T, 0)), k
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _smallest_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` smallest entries per row, in ascending order."""
    k = min(k, values.shape[1])
    rows = np.arange(len(values))[:, None]
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    indices = indices[rows, np.argsort(values[rows, indices], axis=1, kind="stable")]
    return indices, values[rows, indices]
