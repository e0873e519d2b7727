"""Cover tree index and dual-tree maximum inner product search (MIPS).

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (ICML 2006), and Curtin
and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import concat_ranges, chunk_by_size

LEAF_SIZE = 64
# A child's covering radius is at most its parent's divided by this. In high dimensions a larger
# base would make nearly every point a child of the root.
_EXPANSION_BASE = 1.3
_QUERY_BATCH_SIZE = 32
_POINTS_PER_SCAN = 1024
# Relative tolerance added to upper bounds so that rounding error never prunes a tie.
_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """Array-backed cover tree. Each node is a contiguous slice of points, with its centre first.

    Node 0 is the root. The children of node n are `range(children[n], children[n + 1])`.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    def is_inner(self, nodes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the nodes that have children."""
        return self.children[nodes] < self.children[nodes + 1]

    def split(self, nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return `nodes` with those selected by `mask` replaced by their children."""
        child_nodes = concat_ranges(
            self.children[nodes[mask]], self.children[nodes[mask] + 1]
        )
        return np.append(nodes[~mask], child_nodes)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes."""
        return concat_ranges(self.start[nodes], self.stop[nodes])


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
) -> CoverTree:
    """Build a cover tree from a non-empty array of int64 or float64 points."""
    order = np.arange(len(ids))
    slices = [(0, len(ids))]
    radii = []
    children = []
    for start, stop in slices:
        members = order[start:stop].copy()
        offsets = points[members].astype(float) - points[members[0]]
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        radii.append(np.sqrt(sq_dists.max()))
        children.append(len(slices))
        if len(members) > leaf_size:
            for group in _partition_points(offsets, sq_dists):
                order[start : start + len(group)] = members[group]
                slices.append((start, start + len(group)))
                start += len(group)
    starts, stops = np.array(slices).T
    children.append(len(slices))
    return CoverTree(
        ids[order], points[order], starts, stops, np.array(radii), np.array(children)
    )


def _partition_points(
    offsets: np.ndarray, sq_dists: np.ndarray
) -> Iterator[np.ndarray]:
    """Partition a node's points into child groups, each with its centre first.

    Each group lies within the child radius of its centre, and centres are more than that radius
    apart. The first group keeps the parent's centre. Identical points are split in half.
    """
    remaining = np.arange(len(offsets))
    sq_radius = sq_dists.max() / _EXPANSION_BASE**2
    if not sq_radius < sq_dists.max():
        yield from np.array_split(remaining, 2)
        return
    while len(remaining):
        centre = remaining[0]
        covered = (
            sq_dists[remaining]
            - 2 * (offsets @ offsets[centre])[remaining]
            + sq_dists[centre]
            <= sq_radius
        )
        covered[0] = True
        yield remaining[covered]
        remaining = remaining[~covered]


def tree_to_bytes(tree: CoverTree) -> bytes:
    """Serialise a tree for a binary column, downcasting integer points to the smallest safe type."""
    if tree.points.dtype.kind == "i":
        min_dtype = np.min_scalar_type(-int(np.abs(tree.points).max()) - 1)
        tree = tree._replace(points=tree.points.astype(min_dtype))
    buffer = io.BytesIO()
    np.savez(buffer, **tree._asdict())
    return buffer.getvalue()


def tree_from_bytes(data: bytes) -> CoverTree:
    """Deserialise a tree written by `tree_to_bytes`."""
    tree = CoverTree(**np.load(io.BytesIO(data)))
    return tree._replace(
        points=tree.points.astype(np.result_type(tree.points, np.int64))
    )


def search_forest(
    queries: CoverTree, forest: Iterable[CoverTree], k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query ids, data ids, scores) for each query's top k matches across all trees.

    Trees are loaded one at a time. Scores from earlier trees prune the next, starting at its root.
    """
    top_k = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, queries.points.dtype),
    )
    floor = None
    for data in forest:
        search = DualTreeSearch(queries, data, k, exclude_self, floor)
        query_ids, ids, scores = map(np.concatenate, zip(top_k, *search.run()))
        order = np.lexsort((ids, -scores, query_ids))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_idx = order[ranks < k]
        top_k = (query_ids[top_idx], ids[top_idx], scores[top_idx])
        floor = search.floor
    return top_k


class DualTreeSearch:
    """Top-k inner product search between a query tree and a data tree.

    `floor` holds a lower bound on each query's k-th best score. A data node is pruned for a whole
    query node once their upper bound is below the smallest floor among those queries. If `floor`
    is seeded from a search of the same queries over other data, only scores at or above it are
    guaranteed to be found. `scored` counts the inner products computed.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        exclude_self: bool,
        floor: np.ndarray | None = None,
    ):
        self.queries = queries
        self.data = data
        self.k = k
        self.exclude_self = exclude_self
        self._query_norms = np.linalg.norm(queries.points, axis=1)
        self._data_norms = np.linalg.norm(data.points, axis=1)
        self._kind = queries.points.dtype
        self._lowest = -np.inf if self._kind == float else -np.iinfo(np.int64).max
        # Doubles multiply much faster than integers, and are exact below 2**53.
        fits_float64 = self._query_norms.max() * self._data_norms.max() < 2.0**52
        self._left, self._right = (
            tree.points.astype(float if fits_float64 else self._kind)
            for tree in (queries, data)
        )
        self.floor = np.full(
            len(queries.ids), self._lowest if floor is None else floor, self._kind
        )
        self.scored = 0

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query ids, data ids, scores) per query batch, breaking ties by smallest id."""
        queries = self.queries
        data = self.data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._within_reach(query_node, nodes)
            if not len(nodes):
                continue
            # Split the side with the larger radius first.
            split_mask = data.is_inner(nodes) & (
                data.radius[nodes] >= queries.radius[query_node]
            )
            if split_mask.any():
                stack.append((query_node, data.split(nodes, split_mask)))
                continue
            subtrees = queries.split(
                np.array([query_node]), queries.is_inner(np.array([query_node]))
            )
            stack.extend(
                (subtree, nodes) for subtree in subtrees[queries.is_inner(subtrees)]
            )
            leaves = subtrees[~queries.is_inner(subtrees)]
            # Batch small query leaves together to multiply matrices rather than vectors.
            for batch in chunk_by_size(
                (queries.stop[leaves] - queries.start[leaves]) ** 2, _QUERY_BATCH_SIZE
            ):
                yield self._finish(queries.members(leaves[batch]), nodes)

    def _within_reach(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Tighten the queries' lower bounds using the best centres, then prune the data nodes."""
        query_idx = self.queries.members(np.array([query_node]))
        centres = self.data.start[nodes]
        products = self._products(query_idx[:1], centres)
        top_centres = centres[np.argsort(-products[0])[: 4 * self.k]]
        self._raise_floor(
            query_idx,
            self._eligible(
                query_idx, top_centres, self._products(query_idx, top_centres)
            ),
        )
        bounds = self._bounds(
            query_idx[:1], self.queries.radius[query_node], nodes, products
        )
        return nodes[bounds[0] >= self.floor[query_idx].min()]

    def _finish(
        self, query_idx: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Descend to the data leaves and scan them, treating each query as a node of radius 0."""
        data = self.data
        query_ids = self.queries.ids[query_idx, None]
        while True:
            products = self._products(query_idx, data.start[nodes])
            self._raise_floor(
                query_idx, self._eligible(query_idx, data.start[nodes], products)
            )
            bounds = self._bounds(query_idx, 0, nodes, products)
            is_candidate = (bounds >= self.floor[query_idx, None]).any(axis=0)
            nodes = nodes[is_candidate]
            bounds = bounds[:, is_candidate]
            if not data.is_inner(nodes).any():
                break
            nodes = data.split(nodes, data.is_inner(nodes))

        ids = np.zeros((len(query_idx), self.k), np.int64)
        scores = np.full(ids.shape, self._lowest, self._kind)
        # Batch leaves by the query they could improve most, and scan only for queries needing them.
        order = np.argsort((bounds - self.floor[query_idx, None]).argmax(axis=0))
        for batch in chunk_by_size(
            data.stop[nodes[order]] - data.start[nodes[order]], _POINTS_PER_SCAN
        ):
            scan_mask = bounds[:, order[batch]] >= self.floor[query_idx, None]
            rows = scan_mask.any(axis=1)
            points = data.members(nodes[order[batch]][scan_mask.any(axis=0)])
            ids[rows], scores[rows] = self._scan(
                query_idx[rows], points, ids[rows], scores[rows]
            )
        is_valid = scores > self._lowest
        return (
            np.broadcast_to(query_ids, ids.shape)[is_valid],
            ids[is_valid],
            scores[is_valid],
        )

    def _scan(
        self,
        query_idx: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score `points` and merge them into each query's running top-k ids and scores."""
        new_scores = self._eligible(
            query_idx, points, self._products(query_idx, points)
        )
        self._raise_floor(query_idx, np.hstack([scores, new_scores]))
        is_candidate = (new_scores >= self.floor[query_idx, None]).any(axis=0)
        ids = np.hstack(
            [ids, np.tile(self.data.ids[points[is_candidate]], (len(query_idx), 1))]
        )
        scores = np.hstack([scores, new_scores[:, is_candidate]])
        top_idx = np.lexsort((ids, -scores))[:, : self.k]
        return np.take_along_axis(ids, top_idx, 1), np.take_along_axis(
            scores, top_idx, 1
        )

    def _bounds(
        self,
        query_idx: np.ndarray,
        radius: float,
        nodes: np.ndarray,
        products: np.ndarray,
    ) -> np.ndarray:
        """Return the upper bound p.q + r|q| + s|p| + rs for centres p, q and radii r, s."""
        query_norms = self._query_norms[query_idx, None]
        centre_norms = self._data_norms[self.data.start[nodes]]
        norm_bound = (
            (query_norms + radius)
            * (1 + _TOLERANCE)
            * (centre_norms + self.data.radius[nodes])
        )
        return products + (norm_bound - query_norms * centre_norms)

    def _products(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        self.scored += len(query_idx) * len(points)
        return (self._left[query_idx] @ self._right[points].T).astype(
            self._kind, copy=False
        )

    def _eligible(
        self, query_idx: np.ndarray, points: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        is_self_match = (
            self.exclude_self
            and self.queries.ids[query_idx, None] == self.data.ids[points]
        )
        return np.where(is_self_match, self._lowest, scores)

    def _raise_floor(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        if scores.shape[1] >= self.k:
            kth_score = np.partition(scores, -self.k, axis=1)[:, -self.k]
            self.floor[query_idx] = np.maximum(self.floor[query_idx], kth_score)
