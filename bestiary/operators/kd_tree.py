"""A balanced k-d tree, used as both partitioner and per-task index in nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

POINTS_PER_LEAF = 256


class KdTree:
    """A k-d tree with ``depth`` levels of median splits, each on the axis of highest variance.

    Node 1 is the root, and node n has children 2n and 2n + 1. Ties are broken by id, so even
    identical points are distributed evenly across the leaves.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, depth: int):
        self.depth, self.leaves = depth, 2**depth
        self._axis = np.zeros(self.leaves, dtype=int)
        self._cut = np.zeros(self.leaves)
        self._cut_id = np.zeros(self.leaves, dtype=np.int64)
        self._low = np.full((2 * self.leaves, points.shape[1]), np.inf)
        self._high = -self._low
        node_rows = {1: np.argsort(ids)}
        for node in range(1, self.leaves):
            rows = node_rows.pop(node)
            axis = points[rows].std(axis=0).argmax()
            left, right = np.array_split(
                rows[np.lexsort((ids[rows], points[rows, axis]))], 2
            )
            self._axis[node] = axis
            self._cut[node], self._cut_id[node] = points[left[-1], axis], ids[left[-1]]
            node_rows[2 * node], node_rows[2 * node + 1] = left, right

    def leaf_of(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(ids), dtype=int)
        for _ in range(self.depth):
            values = points[np.arange(len(ids)), self._axis[nodes]]
            splits = self._cut[nodes]
            nodes = 2 * nodes + (
                (values > splits) | ((values == splits) & (ids > self._cut_id[nodes]))
            )
        return nodes - self.leaves

    def enclose(self, leaves: np.ndarray, mins: np.ndarray, maxes: np.ndarray) -> None:
        """Set the bounding boxes of the leaves and their ancestors for ``leaves_within``."""
        self._low[leaves + self.leaves], self._high[leaves + self.leaves] = mins, maxes
        for node in range(self.leaves - 1, 0, -1):
            self._low[node] = np.minimum(self._low[2 * node], self._low[2 * node + 1])
            self._high[node] = np.maximum(
                self._high[2 * node], self._high[2 * node + 1]
            )

    def leaves_within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each leaf with the row indices of the ``points`` that are in range of it.

        A point is in range if its squared distance to the leaf's bounding box is less than its
        entry in ``sq_radii``. The caller may reduce ``sq_radii`` in place while iterating.
        """
        # NumPy is much faster on a few long rows than on many short ones.
        by_axis = np.ascontiguousarray(points.T)
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            deltas = by_axis.take(rows, axis=1)
            deltas -= deltas.clip(self._low[node, :, None], self._high[node, :, None])
            rows = rows[np.einsum("ij,ij->j", deltas, deltas) < sq_radii[rows]]
            if len(rows) and node >= self.leaves:
                yield node - self.leaves, rows
            elif len(rows):
                stack += [(2 * node, rows), (2 * node + 1, rows)]


def search_knn(
    ids: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    sq_radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and squared distances of each query's ``k`` nearest points, nearest first.

    Only points with a squared distance less than the query's entry in ``sq_radii`` are included.
    Unfilled result slots have infinite distance.
    """
    id_order = np.argsort(ids)
    ids, points, sq_radii = ids[id_order], points[id_order], sq_radii.copy()
    tree = KdTree(ids, points, (len(ids) // POINTS_PER_LEAF).bit_length())
    rows_by_leaf = _group_rows_by_leaf(tree.leaf_of(ids, points), tree.leaves)
    mins, maxes = (
        [agg(points[rows], axis=0) for rows in rows_by_leaf] for agg in (np.min, np.max)
    )
    tree.enclose(np.arange(tree.leaves), np.array(mins), np.array(maxes))
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    best_sq_dists = np.full((len(queries), k), np.inf)

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        """Add the leaf's points to each query's top k, nearest first, while they improve it."""
        leaf_rows = rows_by_leaf[leaf]
        scores = _compute_ranking_scores(points[leaf_rows], queries[rows])
        for _ in range(min(k, len(leaf_rows))):
            nearest = scores.argmin(axis=1)
            scores[np.arange(len(rows)), nearest] = np.inf
            deltas = queries[rows] - points[leaf_rows[nearest]]
            sq_dists = np.einsum("ij,ij->i", deltas, deltas)
            is_closer = sq_dists < sq_radii[rows]
            rows, scores = rows[is_closer], scores[is_closer]
            worst = best_sq_dists[rows].argmax(axis=1)
            best_sq_dists[rows, worst], best_ids[rows, worst] = (
                sq_dists[is_closer],
                ids[leaf_rows[nearest[is_closer]]],
            )
            sq_radii[rows] = np.minimum(sq_radii[rows], best_sq_dists[rows].max(axis=1))

    # Search each query's own leaf first to get a distance bound that prunes most other leaves.
    query_leaves = tree.leaf_of(np.zeros(len(queries), dtype=np.int64), queries)
    for leaf, rows in enumerate(_group_rows_by_leaf(query_leaves, tree.leaves)):
        search_leaf(leaf, rows)
    for leaf, rows in tree.leaves_within(queries, sq_radii):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    order = np.argsort(best_sq_dists, axis=1)
    return np.take_along_axis(best_ids, order, axis=1), np.take_along_axis(
        best_sq_dists, order, axis=1
    )


def _compute_ranking_scores(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute scores that rank the points by distance from each query, using one matrix product."""
    median = np.median(points, axis=0)
    centred = points - median
    weights = np.vstack([-2 * centred.T, (centred**2).sum(axis=1)])
    return np.column_stack([queries - median, np.ones(len(queries))]) @ weights


def _group_rows_by_leaf(leaf_ids: np.ndarray, n_leaves: int) -> list[np.ndarray]:
    end_offsets = np.cumsum(np.bincount(leaf_ids, minlength=n_leaves))
    return np.split(np.argsort(leaf_ids, kind="stable"), end_offsets[:-1])
