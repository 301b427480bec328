"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree stored in arrays indexed by node ID, root first. Siblings have consecutive IDs; leaves have no children.

    `reach` is the expected maximum offset of a node's vectors from its centroid along any single direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: int, branching: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively cluster a sample until each leaf holds at most `leaf_size` rows or only identical rows."""
        rng = np.random.default_rng(seed)
        node_rows = [np.arange(len(sample))]
        centroids = [sample.mean(axis=0)]
        reach = []
        children = []
        for node, rows in enumerate(node_rows):
            vectors = sample[rows]
            std_dev = math.sqrt(np.mean((vectors - centroids[node]) ** 2))
            reach.append(std_dev * math.sqrt(2 * math.log(len(rows))))
            first_child = len(node_rows)
            if len(rows) > leaf_size:
                child_centroids = _fit_kmeans(
                    vectors, min(branching, math.ceil(len(rows) / leaf_size)), rng
                )
                labels = _nearest_centroids(vectors, child_centroids)
                if len(unique_labels := np.unique(labels)) > 1:
                    node_rows += [rows[labels == label] for label in unique_labels]
                    centroids += list(child_centroids[unique_labels])
            children.append(range(first_child, len(node_rows)))
        return cls(np.array(centroids), np.array(reach), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                labels = _nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, prioritising unexplored branches by their estimated maximum inner product."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.reach[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding. Return fewer than `k` centroids if too few vectors are distinct."""
    seeds = [vectors[rng.integers(len(vectors))]]
    min_sq_distances = np.inf
    while len(seeds) < k:
        min_sq_distances = np.minimum(
            min_sq_distances, ((vectors - seeds[-1]) ** 2).sum(axis=1)
        )
        if not 0 < min_sq_distances.sum() < np.inf:
            break
        seeds.append(
            vectors[
                rng.choice(len(vectors), p=min_sq_distances / min_sq_distances.sum())
            ]
        )
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _nearest_centroids(vectors, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)].astype(float)
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids
