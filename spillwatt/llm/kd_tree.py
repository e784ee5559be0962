"""A KD-tree for best-first nearest-neighbour search over one shard of vectors."""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """A function scoring points against a query (higher is better), and its upper bound per box."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _negative_squared_norm(differences: np.ndarray) -> np.ndarray:
    return -(differences * differences).sum(axis=1)


# Scores and bounds sum their terms in the same order, so rounding cannot push a point's score
# above the upper bound of its bounding box.
METRICS = {
    "inner_product": Metric(
        scores=lambda points, query: (points * query).sum(axis=1),
        bounds=lambda low, high, query: np.maximum(low * query, high * query).sum(
            axis=1
        ),
    ),
    "euclidean": Metric(
        scores=lambda points, query: _negative_squared_norm(points - query),
        bounds=lambda low, high, query: _negative_squared_norm(
            np.clip(query, low, high) - query
        ),
    ),
}


class KdTree:
    """A KD-tree split at the median of the widest dimension, with a tight bounding box per node.

    Node ``n`` has the children ``2n`` and ``2n + 1``; the root is 1.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        max_nodes = 2 << (len(ids) // leaf_size).bit_length()
        self._low, self._high = np.zeros((2, max_nodes, points.shape[1]), points.dtype)
        self._leaves = {}
        stack = [(1, ids, points)]
        while stack:
            node, ids, points = stack.pop()
            self._low[node], self._high[node] = points.min(axis=0), points.max(axis=0)
            if len(ids) <= leaf_size:
                self._leaves[node] = ids, points
                continue
            split_dim = np.argmax(self._high[node] - self._low[node])
            median_index = len(ids) // 2
            order = np.argpartition(points[:, split_dim], median_index)
            for child, indices in enumerate(
                (order[:median_index], order[median_index:]), 2 * node
            ):
                stack.append((child, ids[indices], points[indices]))

    def search(
        self,
        query: np.ndarray,
        exclude_id: int,
        k: int,
        metric: Metric,
        floor: float = -np.inf,
    ) -> list[tuple[float, int]]:
        """Return the top ``k`` (score, id) pairs scoring at least ``floor``, except ``exclude_id``.

        Nodes are visited by highest upper bound, until none can reach the current k-th best score.
        Nodes whose bound equals that score are still visited, as ties go to the smaller id.
        """
        top_k, heap = [], [(-np.inf, 1)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if node not in self._leaves:
                children = slice(2 * node, 2 * node + 2)
                bounds = metric.bounds(self._low[children], self._high[children], query)
                for child, bound in enumerate(bounds.tolist(), 2 * node):
                    heapq.heappush(heap, (-bound, child))
                continue
            ids, points = self._leaves[node]
            scores = metric.scores(points, query)
            if len(
                candidates := np.flatnonzero((scores >= floor) & (ids != exclude_id))
            ):
                top_k = sorted(
                    [
                        *top_k,
                        *zip((-scores[candidates]).tolist(), ids[candidates].tolist()),
                    ]
                )[:k]
                if len(top_k) == k:
                    floor = -top_k[-1][0]
        return [(-negated_score, vec_id) for negated_score, vec_id in top_k]
