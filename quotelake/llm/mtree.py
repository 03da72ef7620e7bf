"""An M-tree over integer vectors for best-first maximum inner product search.

The tree is a list of pages. Each entry of an internal page stores a routing vector, the covering
radius of its subtree, and its distance to the parent routing vector. For a query ``q``, a vector
within ``r`` of ``o`` scores at most ``dot(q, o) + |q| * r``. By the triangle inequality, the parent
distance plus the radius gives an upper bound before the entry's own inner product is computed.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE_INT = 2.0**53
# Relative margin added to upper bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


class Page(NamedTuple):
    """A tree node. `targets` holds vector ids in a leaf and child page indices otherwise."""

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued doubles, saturating on int64 overflow."""
    max_term = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
    if max_term * left.shape[1] < _MAX_EXACT_DOUBLE_INT:
        return (left @ right.T).astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    exact_products = to_python_ints(left) @ to_python_ints(right).T
    return np.clip(exact_products, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def build_pages(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Bulk-load a tree with at most `capacity` entries per page. The root is the first page."""
    pages = []
    queue = [(np.arange(len(ids)), 0)]
    for members, parent in queue:
        if is_leaf := len(members) <= capacity:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            clusters = _split_into_clusters(vectors, members, capacity)
            entries = np.array([_find_medoid(vectors, cluster) for cluster in clusters])
            targets = len(queue) + np.arange(len(clusters))
            children = list(zip(clusters, entries))
            radii = np.array(
                [_compute_distances(vectors[c], vectors[e]).max() for c, e in children]
            )
            queue += children
        parent_distances = _compute_distances(vectors[entries], vectors[parent])
        pages.append(Page(is_leaf, targets, vectors[entries], radii, parent_distances))
    return pages


class TopKSearch:
    """Search one tree for the top `k` vectors per query, excluding the query's own id.

    `scores` and `ids` have one row per query, sorted by descending score. Unfilled positions score
    `NO_SCORE`. `products` counts the inner products computed.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self._pages = pages
        self._query_ids = query_ids
        self._queries = queries
        self._norms = _compute_distances(queries, 0)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        # Queries with the same top-scoring root entry tend to visit the same pages first, so
        # traverse them as a batch with one matrix multiplication per page.
        best_root_entries = inner_products(queries, pages[0].vectors).argmax(axis=1)
        self.products = len(queries) * len(pages[0].targets)
        for root_entry in np.unique(best_root_entries):
            self._walk(np.flatnonzero(best_root_entries == root_entry))

    def _walk(self, batch: np.ndarray) -> None:
        """Traverse best-first for a batch of query indices, pruning by each query's upper bound."""
        queue = [(0.0, 0, batch, np.full(len(batch), _MAX_SCORE))]
        while queue:
            _, page_index, batch, parent_scores = heapq.heappop(queue)
            page = self._pages[page_index]
            max_distances = page.parent_distances + page.radii
            viable = self._may_improve(
                batch, self._bounds(batch, parent_scores[:, None], max_distances)
            )
            batch = batch[viable.any(axis=1)]
            entries = np.flatnonzero(viable.any(axis=0))
            if not len(batch):
                continue
            scores = inner_products(self._queries[batch], page.vectors[entries])
            self.products += scores.size
            if page.is_leaf:
                self._offer(batch, scores, page.targets[entries])
                continue
            bounds = self._bounds(batch, scores, page.radii[entries])
            viable = self._may_improve(batch, bounds)
            for entry in np.flatnonzero(viable.any(axis=0)):
                mask = viable[:, entry]
                child = page.targets[entries[entry]]
                priority = -bounds[mask, entry].max()
                heapq.heappush(
                    queue, (priority, child, batch[mask], scores[mask, entry])
                )

    def _bounds(
        self, batch: np.ndarray, scores: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        max_gain = self._norms[batch, None] * radii
        return scores + max_gain + _TOLERANCE * (np.abs(scores) + max_gain)

    def _may_improve(self, batch: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Flag bounds that may reach the top k, including ties (broken by id) and overflows."""
        return ~(np.maximum(bounds, -_MAX_SCORE) < self.scores[batch, -1:])

    def _offer(self, batch: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[self._query_ids[batch, None] == ids] = NO_SCORE
        has_candidate = (scores >= self.scores[batch, -1:]).any(axis=1)
        if not has_candidate.any():
            return
        batch = batch[has_candidate]
        scores = np.hstack([self.scores[batch], scores[has_candidate]])
        ids = np.hstack([self.ids[batch], np.broadcast_to(ids, (len(batch), len(ids)))])
        top_k = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[batch] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[batch] = np.take_along_axis(ids, top_k, axis=1)


def _compute_distances(vectors: np.ndarray, centre: np.ndarray | int) -> np.ndarray:
    return np.linalg.norm(vectors - centre, axis=1)


def _find_medoid(vectors: np.ndarray, members: np.ndarray) -> int:
    """Return the index of the member closest to the cluster centroid."""
    return members[
        _compute_distances(vectors[members], vectors[members].mean(axis=0)).argmin()
    ]


def _split_into_clusters(
    vectors: np.ndarray, members: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Cluster by nearest pivot, falling back to an even split on heavy skew (e.g. duplicates)."""
    num_pivots = min(capacity, -(-2 * len(members) // capacity))
    pivots = vectors[members[np.arange(num_pivots) * len(members) // num_pivots]]
    nearest_pivot = (
        vectors[members] @ pivots.T - (pivots**2).sum(axis=1) / 2
    ).argmax(axis=1)
    cluster_sizes = np.bincount(nearest_pivot)
    sorted_members = members[np.argsort(nearest_pivot, kind="stable")]
    if cluster_sizes.max() > 0.9 * len(members):
        return np.array_split(sorted_members, num_pivots)
    return np.split(sorted_members, np.cumsum(cluster_sizes[cluster_sizes > 0])[:-1])
