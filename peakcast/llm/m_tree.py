"""M-tree (Ciaccia, Patella and Zezula, 1997) for best-first maximum inner product search over integer vectors.

The inner product is not a metric, so each vector gets an extra coordinate that maps it onto the unit sphere, and each
query is normalized to unit length (Bachrach et al., 2014). A smaller distance then means a larger inner product.
Distances are used only for pruning, with a tolerance for rounding; remaining candidates are scored and ranked using
integer arithmetic.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Pages that a query dequeues per step, as a multiple of the number of leaves it has read so far.
_PACE = 3
# Below this fraction of a page's query-entry pairs, computing them individually is cheaper than a matrix product.
_SPARSE_THRESHOLD = 0.05


def project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors with a norm of at most ``max_norm`` onto the unit sphere by scaling and appending a coordinate."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class Page:
    """The entries of one tree node, each with its vector and its distance to the page's routing vector (``to_parent``).

    In a leaf, ``ids`` holds the vector ids. In an internal node, each entry points to one of ``children``: its radius
    covers all vectors in that subtree, and its id is the subtree's minimum id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class MTree(NamedTuple):
    """The routing point from which the root's entry distances are measured, and the tree's pages, root first."""

    parent: np.ndarray
    pages: list[Page]


def bulk_load(
    ids: np.ndarray,
    vectors: np.ndarray,
    max_norm: float,
    parent: np.ndarray,
    capacity: int,
) -> list[Page]:
    """Build the pages of a tree under the routing point ``parent``, root first. The result is independent of row order.

    Overfull pages are split by assigning each vector to the nearest sampled pivot, as in Ciaccia and Patella (1998).
    """
    points = project_to_unit_sphere(vectors, max_norm)
    rng = np.random.default_rng(0)
    pages = []
    queue = deque([(np.argsort(ids, kind="stable"), parent)])
    while queue:
        members, parent = queue.popleft()
        entries, min_ids, radii, children = members, ids[members], [], []
        if len(members) > capacity:
            groups = [
                members[group]
                for group in _partition_points(points[members], capacity, rng)
            ]
            entries = np.array(
                [
                    group[np.argmax(points[group] @ points[group].sum(axis=0))]
                    for group in groups
                ]
            )
            min_ids = np.array([ids[group].min() for group in groups])
            radii = [
                cosines_to_distances((points[group] @ points[entry]).min())
                for group, entry in zip(groups, entries)
            ]
            children = len(pages) + len(queue) + 1 + np.arange(len(groups))
            queue.extend(zip(groups, points[entries]))
        to_parent = cosines_to_distances(points[entries] @ parent)
        pages.append(
            Page(
                min_ids,
                vectors[entries],
                to_parent,
                np.array(radii, float),
                np.array(children, np.int32),
            )
        )
    return pages


def _partition_points(
    points: np.ndarray, capacity: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster points by nearest pivot. If one cluster dominates, split evenly instead to keep the tree shallow."""
    n_groups = min(2 * len(points) // capacity, capacity)
    cosines = points @ points[rng.choice(len(points), n_groups, replace=False)].T
    nearest = cosines.argmax(axis=1)
    sizes = np.bincount(nearest)
    if sizes.max() > 0.75 * len(points):
        return np.array_split(
            np.argsort(-cosines[:, sizes.argmax()].round(9), kind="stable"), n_groups
        )
    return np.split(
        np.argsort(nearest, kind="stable"), np.cumsum(sizes[sizes > 0])[:-1]
    )


class TopKSearch:
    """Top-k search state for a batch of queries, with one row of ``scores`` and ``ids`` per query, in rank order.

    Unfilled slots hold ``NO_SCORE`` and ``NO_ID``. ``n_distances`` counts the distances computed.
    """

    def __init__(
        self, query_ids: np.ndarray, vectors: np.ndarray, max_norm: float, k: int
    ) -> None:
        self.scores = np.full((len(vectors), k), NO_SCORE)
        self.ids = np.full((len(vectors), k), NO_ID)
        self.n_distances = 0
        self._own_ids = query_ids
        self._vectors = vectors.astype(np.int64)
        self._longest = max_norm
        # The zero vector is left unchanged, which makes it orthogonal to every point.
        norms = np.maximum(np.linalg.norm(vectors.astype(float), axis=1), 1)
        self._points = np.column_stack(
            [vectors / norms[:, None], np.zeros(len(vectors))]
        )
        self._scales = norms * max_norm
        # Near 0, a distance's error is the square root of the inner product's error. A bound sums up to four distances.
        self._slack = 4 * np.sqrt(2 * (vectors.shape[1] + 4) * np.finfo(float).eps)

    def may_gain_from(
        self, centres: np.ndarray, radii: np.ndarray, min_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each bounding ball could contain a vector that improves each query's top k."""
        queries = np.arange(len(self._points))
        return cosines_to_distances(self._points @ centres.T) - radii <= self._reach(
            queries[:, None], min_ids
        )

    def run(self, tree: MTree) -> None:
        """Search ``tree`` and update each query's top-k results.

        Each query has its own priority queue of pages, ordered by distance lower bound and then by minimum id. It reads
        pages until the rest are outside its search radius. Queries advance in lockstep, so each page is processed in
        one batch for all queries that requested it in that step.
        """
        parent, pages = tree
        min_ids = np.array([page.ids.min() for page in pages])
        all_queries = np.arange(len(self._points))[:, None]
        lower_bounds, routing_distances = np.full(
            (2, len(all_queries), len(pages)), np.inf
        )
        lower_bounds[:, :1], routing_distances[:, :1] = (
            0,
            cosines_to_distances(self._points @ parent)[:, None],
        )
        n_leaves_read = np.zeros(len(all_queries), int)
        id_order = np.argsort(min_ids)
        while True:
            lower_bounds[lower_bounds > self._reach(all_queries, min_ids)] = np.inf
            n_queued = np.isfinite(lower_bounds).sum(axis=1)
            if not n_queued.any():
                return
            n_dequeued = np.minimum(np.maximum(_PACE * n_leaves_read, 1), n_queued)
            is_dequeued = np.zeros(lower_bounds.shape, bool)
            order = id_order[
                np.argsort(lower_bounds[:, id_order].round(6), axis=1, kind="stable")
            ]
            np.put_along_axis(
                is_dequeued, order, np.arange(len(pages)) < n_dequeued[:, None], axis=1
            )
            for page_index in np.flatnonzero(is_dequeued.any(axis=0)):
                queries, page = (
                    np.flatnonzero(is_dequeued[:, page_index]),
                    pages[page_index],
                )
                queries = queries[
                    lower_bounds[queries, page_index]
                    <= self._reach(queries, min_ids[page_index])
                ]
                rows, entries, distances = self._measure(
                    page, queries, routing_distances[queries, page_index]
                )
                if len(page.children):
                    lower_bounds[rows, page.children[entries]] = (
                        distances - page.radii[entries]
                    )
                    routing_distances[rows, page.children[entries]] = distances
                else:
                    self._rank(rows, page.ids[entries], page.vectors[entries])
                    n_leaves_read[queries] += 1
            lower_bounds[is_dequeued] = np.inf

    def _reach(self, queries: np.ndarray, min_ids: np.ndarray) -> np.ndarray:
        """Return the maximum distance at which a vector can enter each query's top k. Ties require a smaller id."""
        min_scores = self.scores[queries, -1].astype(float) + (
            min_ids >= self.ids[queries, -1]
        )
        # Even a score saturated at the lower int64 limit can fill an empty slot.
        cosines = np.where(
            self.scores[queries, -1] <= NO_SCORE + 1,
            -1,
            min_scores / self._scales[queries],
        )
        return (
            cosines_to_distances(cosines)
            + self._slack
            - 2 * (cosines > 1 + self._slack)
        )

    def _measure(
        self, page: Page, queries: np.ndarray, routing_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query-entry pairs within the search radius, and their distances.

        The distances from both to the page's routing point are known. By the triangle inequality, their difference is a
        lower bound on the pair's distance. Pairs pruned by this bound are skipped, unless a matrix product computes
        them at no extra cost.
        """
        search_radii = self._reach(queries, page.ids.min())[:, None] + (
            page.radii if len(page.children) else 0
        )
        is_candidate = (
            np.abs(routing_distances[:, None] - page.to_parent) <= search_radii
        )
        search_radii = np.broadcast_to(search_radii, is_candidate.shape)
        points = project_to_unit_sphere(page.vectors, self._longest)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        entries = np.flatnonzero(is_candidate.any(axis=0))
        if np.count_nonzero(is_candidate) < _SPARSE_THRESHOLD * len(rows) * len(
            entries
        ):
            rows, entries = np.nonzero(is_candidate)
            distances = cosines_to_distances(
                np.einsum("ij,ij->i", self._points[queries[rows]], points[entries])
            )
        else:
            distances = cosines_to_distances(
                self._points[queries[rows]] @ points[entries].T
            )
            rows, entries = np.broadcast_arrays(rows[:, None], entries)
        self.n_distances += distances.size
        is_in_range = distances <= (
            search_radii
            if distances.shape == search_radii.shape
            else search_radii[rows, entries]
        )
        return queries[rows[is_in_range]], entries[is_in_range], distances[is_in_range]

    def _rank(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score each vector against its query and merge it into that query's top k, excluding self-matches."""
        is_not_self = ids != self._own_ids[queries]
        queries = queries[is_not_self]
        ids = ids[is_not_self]
        vectors = vectors[is_not_self]
        unique_queries = np.unique(queries)
        k = self.scores.shape[1]
        scores = np.concatenate(
            [
                self.scores[unique_queries].ravel(),
                inner_products(self._vectors[queries], vectors),
            ]
        )
        query_indices = np.concatenate([np.repeat(unique_queries, k), queries])
        ids = np.concatenate([self.ids[unique_queries].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products of integer vectors, saturating on int64 overflow."""
    int_products = np.einsum("ij,ij->i", left, right, dtype=np.int64)
    float_products = np.einsum("ij,ij->i", left, right, dtype=float)
    return np.where(
        np.abs(float_products) < 2.0**63,
        int_products,
        np.sign(float_products).astype(np.int64) * NO_ID,
    )
