"""A forest of random-projection trees for maximum inner product search.

An extra coordinate gives all vectors the same norm, so the largest inner product corresponds to
the smallest angle (Bachrach et al., 2014). Each node projects its points onto the direction between
two of them and splits at the median.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple, Self

import numpy as np


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coord]).astype(np.float32)


class Forest(NamedTuple):
    """Perfect binary trees in heap layout: node ``n`` has children ``2n`` and ``2n + 1``.

    Leaves are numbered consecutively from 0 across all trees.
    """

    planes: np.ndarray
    cuts: np.ndarray
    longest: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, max_norm: float, trees: int, depth: int, seed: int
    ) -> Self:
        """Fit a forest on at least ``2 ** depth`` sample vectors with norms up to ``max_norm``."""
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(sample, max_norm)
        planes = np.zeros((trees, 1 << depth, points.shape[1]), np.float32)
        thresholds = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            indices = rng.permutation(len(points))[: len(points) >> depth << depth]
            for num_nodes in (1 << level for level in range(depth)):
                indices = rng.permuted(indices.reshape(num_nodes, -1), axis=1)
                normals = points[indices[:, 0]] - points[indices[:, 1]]
                normals += rng.normal(0, 1e-6, normals.shape).astype(np.float32)
                normals /= np.linalg.norm(normals, axis=1, keepdims=True)
                projections = np.einsum("nmd,nd->nm", points[indices], normals)
                planes[tree, num_nodes : 2 * num_nodes] = normals
                thresholds[tree, num_nodes : 2 * num_nodes] = np.median(
                    projections, axis=1
                )
                indices = np.take_along_axis(
                    indices, np.argsort(projections, axis=1), axis=1
                )
        return cls(planes, thresholds, max_norm)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's leaf id in every tree."""
        points = _project_to_unit_sphere(vectors, self.longest)
        leaves_per_tree = self.cuts.shape[1]
        leaves = np.empty((len(points), len(self.cuts)), np.int32)
        for tree, (planes, thresholds) in enumerate(zip(self.planes, self.cuts)):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("nd,nd->n", points, planes[nodes]) > thresholds[nodes]
                )
            leaves[:, tree] = nodes + (tree - 1) * leaves_per_tree
        return leaves

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's priority is the sum of the margins at the splits where the query falls on the
        opposite side, lowest first.
        """
        point = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        leaves_per_tree = self.cuts.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        while queue:
            total_margin, tree, node = heappop(queue)
            planes = self.planes[tree]
            thresholds = self.cuts[tree]
            while node < leaves_per_tree:
                margin = float(planes[node].dot(point)) - thresholds.item(node)
                node = 2 * node + (margin > 0)
                heappush(queue, (total_margin + abs(margin), tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree
