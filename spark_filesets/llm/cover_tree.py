"""Cover trees over a block of vectors, and dual-tree maximum inner product search.

Each node is a ball centred on one of its points. Its children form a greedy net of its points at a smaller scale:
the first child keeps the centre, centres are further apart than that scale, and each point is within that scale of
its child's centre. Points left unassigned when net construction stops share one leaf, where a matrix
product is cheaper than further traversal. The bound on a pair of balls is from Curtin and Ram (2014).
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, replace

import numpy as np

from spark_filesets.llm.vectors import l2_norms
from spark_filesets.llm.words import concat_ranges

# Widen bounds by this relative tolerance so that rounding errors never prune a true result or a tie.
TOLERANCE = 1e-9

_SCALE_STEP = 1.3
_LEAF_POINTS = 32
_MIN_CHILD_POINTS = 4
_MAX_MISFITS = 16
_MAX_CHILDREN = 256
_POINTS_PER_BATCH = 512
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node spans a contiguous range of points, centre first. Node 0 is the root."""

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        nodes = []
        while len(nodes) < len(spans):
            start, size = spans[len(nodes)]
            members = order[start : start + size]
            radius = l2_norms(points[members] - points[members[0]]).max()
            children = (
                _build_greedy_net(points[members], radius / _SCALE_STEP)
                if size > _LEAF_POINTS and radius > 0
                else []
            )
            nodes.append((start, size, radius, len(spans), len(children)))
            if children:
                members[:] = members[np.concatenate(children)]
            for child in children:
                spans.append((start, len(child)))
                start += len(child)
        return cls(ids[order], points[order], *map(np.array, zip(*nodes)))

    def to_bytes(self) -> bytes:
        """Serialise the tree, downcasting its points to the smallest lossless float dtype."""
        with np.errstate(over="ignore"):
            downcasts = (
                self.points.astype(dtype)
                for dtype in (np.float16, np.float32, np.float64)
            )
            return pickle.dumps(
                replace(
                    self,
                    points=next(arr for arr in downcasts if (arr == self.points).all()),
                )
            )

    @staticmethod
    def from_bytes(payload: bytes) -> CoverTree:
        tree = pickle.loads(payload)
        return replace(tree, points=tree.points.astype(np.float64))

    def centres(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.points[self.starts[nodes]]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_children[nodes], self.n_children[nodes])


def _build_greedy_net(points: np.ndarray, scale: float) -> list[np.ndarray]:
    """Return the point indices of each greedy net cluster, centre first, then one group of any remaining points."""
    children, outliers, remaining = [], [], np.arange(len(points))
    while (
        len(remaining)
        and len(outliers) < _MAX_MISFITS
        and len(children) < _MAX_CHILDREN
    ):
        covered = l2_norms(points[remaining] - points[remaining[0]]) <= scale
        (
            outliers if children and covered.sum() < _MIN_CHILD_POINTS else children
        ).append(remaining[covered])
        remaining = remaining[~covered]
    return [
        child
        for child in (*children, np.concatenate([*outliers, remaining]))
        if len(child)
    ]


def inner_product_upper_bound(
    centres_a: np.ndarray,
    radii_a: np.ndarray | float,
    centres_b: np.ndarray,
    radii_b: np.ndarray | float,
) -> np.ndarray:
    """Return pairwise inner product upper bounds between two sets of balls. The second may be a single ball."""
    norms_a = l2_norms(centres_a)
    norms_b = l2_norms(centres_b)
    outer = np.multiply.outer
    return (
        centres_a @ centres_b.T
        - outer(norms_a, norms_b)
        + outer(norms_a + radii_a, norms_b + radii_b) * (1 + TOLERANCE)
    )


class DualTreeSearch:
    """Finds the top ``k`` points in ``data`` for each point in ``queries``, breaking ties by smaller id.

    Each query skips the point with its own id and scores below its threshold, as it has better results elsewhere.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, thresholds: np.ndarray
    ):
        self._queries = queries
        self._data = data
        self._floors = thresholds.copy()
        self.scores = np.full((len(thresholds), k), -np.inf)
        self.ids = np.full((len(thresholds), k), _SENTINEL_ID)
        self.n_scored = 0
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            data_node, query_nodes = stack.pop()
            query_nodes = self._descend(query_nodes, data_node)
            if len(query_nodes) and data.n_children[data_node]:
                stack += self._visits(query_nodes, data_node)
            elif len(query_nodes):
                self._score(query_nodes, data_node)

    def _worst_floors(self, query_nodes: np.ndarray) -> np.ndarray:
        sizes = self._queries.sizes[query_nodes]
        return np.minimum.reduceat(
            self._floors[concat_ranges(self._queries.starts[query_nodes], sizes)],
            np.cumsum(sizes) - sizes,
        )

    def _descend(self, query_nodes: np.ndarray, data_node: int) -> np.ndarray:
        """Expand query nodes until they are no wider than the data node, pruning those it cannot improve."""
        queries = self._queries
        centre = self._data.centres(data_node)
        radius = self._data.radii[data_node]
        frontier = [query_nodes[:0]]
        while len(query_nodes):
            bounds = inner_product_upper_bound(
                queries.centres(query_nodes), queries.radii[query_nodes], centre, radius
            )
            query_nodes = query_nodes[bounds >= self._worst_floors(query_nodes)]
            should_expand = (queries.radii[query_nodes] >= radius / _SCALE_STEP) & (
                queries.n_children[query_nodes] > 0
            )
            frontier.append(query_nodes[~should_expand])
            query_nodes = queries.children(query_nodes[should_expand])
        return np.concatenate(frontier)

    def _visits(
        self, query_nodes: np.ndarray, data_node: int
    ) -> list[tuple[int, np.ndarray]]:
        """Pair a data node's children with query nodes. Those without a threshold visit their best child first."""
        children = self._data.children(np.array([data_node]))
        scores = self._queries.centres(query_nodes) @ self._data.centres(children).T
        best_child = np.where(
            np.isinf(self._worst_floors(query_nodes)),
            children[scores.argmax(axis=1)],
            -1,
        )
        visits = [
            (child, query_nodes[best_child != child])
            for child in children[np.argsort(scores.max(axis=0))]
        ]
        return visits + [
            (child, query_nodes[best_child == child])
            for child in np.unique(best_child[best_child >= 0])
        ]

    def _score(self, query_nodes: np.ndarray, leaf: int) -> None:
        queries, data = self._queries, self._data
        query_idx = concat_ranges(
            queries.starts[query_nodes], queries.sizes[query_nodes]
        )
        bounds = inner_product_upper_bound(
            queries.points[query_idx], 0, data.centres(leaf), data.radii[leaf]
        )
        query_idx = query_idx[bounds >= self._floors[query_idx]]
        data_idx = np.arange(data.starts[leaf], data.starts[leaf] + data.sizes[leaf])
        for row in range(0, len(query_idx), _POINTS_PER_BATCH):
            for column in range(0, len(data_idx), _POINTS_PER_BATCH):
                self._offer(
                    query_idx[row : row + _POINTS_PER_BATCH],
                    data_idx[column : column + _POINTS_PER_BATCH],
                )

    def _offer(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        scores = self._queries.points[query_idx] @ self._data.points[data_idx].T
        ids = self._data.ids[data_idx]
        self.n_scored += scores.size
        is_candidate = (scores >= self._floors[query_idx, None]) & (
            self._queries.ids[query_idx, None] != ids
        )
        is_candidate &= (scores > self.scores[query_idx, -1:]) | (
            ids < self.ids[query_idx, -1:]
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        query_idx = query_idx[row_mask]
        scores = np.where(is_candidate, scores, -np.inf)[row_mask][:, col_mask]
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids[col_mask], scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        self._floors[query_idx] = np.maximum(
            self._floors[query_idx], self.scores[query_idx, -1]
        )
