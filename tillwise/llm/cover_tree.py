"""Cover trees over integer vectors, and exact top-k inner products of two trees at once."""

from __future__ import annotations

import numpy as np

from tillwise.functions.shipping import ship_with_job

# Children of a node at most, and rows that a leaf holds unless they are all alike.
FANOUT = 16
LEAF_ROWS = 128
NONE = np.iinfo(np.int64).min


class Node:
    """A node stands at one of its own rows; all its rows lie within ``radius`` of it."""

    __slots__ = ("at", "length", "radius", "rows", "children")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, alike: int | None):
        """``rows`` index ``vectors`` and ascend by id. Of rows with one and the same vector, a
        leaf keeps the first ``alike`` only (None: all): no search needs more of them.

        Children are picked farthest first: each stands further from the others than any row
        stands from its nearest child, which is the covering and separation of a cover tree."""
        self.at = vectors[rows[0]].astype(np.float64)
        self.length = float(np.linalg.norm(self.at))
        nearest = np.linalg.norm(vectors[rows] - self.at, axis=1)
        self.radius = float(nearest.max()) * (1 + 1e-9)
        self.children: list[Node] = []
        self.rows = rows
        if self.radius == 0:
            self.rows = rows[:alike]
        elif len(rows) > LEAF_ROWS:
            child = np.zeros(len(rows), np.int64)
            for n in range(1, FANOUT):
                farthest = int(nearest.argmax())
                if nearest[farthest] == 0:
                    break
                distance = np.linalg.norm(vectors[rows] - vectors[rows[farthest]], axis=1)
                child[distance < nearest] = n
                nearest = np.minimum(nearest, distance)
            self.children = [Node(vectors, rows[child == n], alike) for n in range(child.max() + 1)]


class Search:
    """The ``k`` largest inner products of each query with the data, ties to the smaller id.

    Both sides are in ascending order of id. A query never meets data of its own id."""

    def __init__(self, query_ids, queries, data_ids, data, k: int):
        self.query_ids, self.queries, self.data_ids, self.data, self.k = query_ids, queries, data_ids, data, k
        # Doubles multiply faster, and are exact while no sum of products can reach 2**53.
        if len(queries) and len(data) and float(np.abs(queries).max(initial=0)) * float(
                np.abs(data).max(initial=0)) * queries.shape[1] < 2**53:
            self.queries, self.data = queries.astype(np.float64), data.astype(np.float64)
        self.scores = np.full((len(queries), k), NONE, np.int64)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
        if len(queries) and len(data):
            self._visit(Node(queries, np.arange(len(queries)), None), Node(data, np.arange(len(data)), k + 1))

    @staticmethod
    def _bound(q: Node, d: Node) -> float:
        """No row below ``q`` has a larger inner product with any row below ``d``."""
        bound = float(q.at @ d.at) + q.radius * d.length + d.radius * q.length + q.radius * d.radius
        return bound + 1e-9 * abs(bound) + 1e-6

    def _visit(self, q: Node, d: Node) -> None:
        """Compare two nodes, unless even the worst k-th score among these queries is above
        what the nodes can reach. The larger node is opened first, most promising child first."""
        if self._bound(q, d) < self.scores[q.rows, -1].min():
            return
        if not q.children and not d.children:
            self._compare(q.rows, d.rows)
        elif d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        else:
            for child in q.children:
                self._visit(child, d)

    def _compare(self, q: np.ndarray, d: np.ndarray) -> None:
        scores = (self.queries[q] @ self.data[d].T).astype(np.int64, copy=False)
        scores[self.query_ids[q][:, None] == self.data_ids[d]] = NONE
        useful = ((scores >= self.scores[q, -1:]) & (scores > NONE)).any(axis=0)
        if useful.any():
            ids = np.broadcast_to(self.data_ids[d[useful]], (len(q), int(useful.sum())))
            scores, ids = np.hstack((self.scores[q], scores[:, useful])), np.hstack((self.ids[q], ids))
            best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
            self.scores[q] = np.take_along_axis(scores, best, axis=1)
            self.ids[q] = np.take_along_axis(ids, best, axis=1)


ship_with_job(__name__)
