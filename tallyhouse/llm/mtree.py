"""An M-tree over integer vectors, with best-first maximum inner product search.

See Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in Metric
Spaces" (1997). The inner product is not a metric, so each row is augmented with one coordinate that
raises its norm to the maximum row norm. On the resulting sphere, rows closer to a query's direction
have higher scores. Distances are used only for pruning; the scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from tallyhouse.llm.vectors import top_k_per_query

PAGE_ENTRIES = 128
FANOUT = 16
NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min
# Relax bounds by far more than their rounding error, so that ties are never pruned.
DISTANCE_TOLERANCE = 1e-6
# Ties can make every row a hit. Above this many buffered hits, keep only each query's top k.
MOST_HITS = 1 << 19


@dataclass(frozen=True)
class Sphere:
    """The metric space: rows divided by the max norm ``longest`` and lifted to the unit sphere."""

    longest: float

    def points(self, rows: np.ndarray) -> np.ndarray:
        scaled = rows / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def query_distances(
        self, scores: np.ndarray, query_norms: np.ndarray
    ) -> np.ndarray:
        """Convert scores to query-to-row distances. A zero query is equidistant from all rows."""
        return chord_distances(scores / (np.maximum(query_norms, 1) * self.longest))


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry is a row and its distance to the parent pivot (routing object).

    Leaf entries are the indexed rows. In an internal node, entry ``i`` is the pivot of page
    ``children[i]``, and every row in that subtree is within its covering radius ``radii[i]``.
    """

    ids: np.ndarray
    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def chord_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def row_norms(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows.astype(np.float64), axis=1)


def farthest_point_sample(points: np.ndarray, count: int) -> list[int]:
    """Return the indices of up to ``count`` distinct points, in farthest-first order."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < count and min_distances.max(initial=0) > DISTANCE_TOLERANCE:
        selected.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, chord_distances(points @ points[selected[-1]])
        )
    return selected


def bulk_load(
    ids: np.ndarray, rows: np.ndarray, root_pivot: np.ndarray, sphere: Sphere
) -> list[Page]:
    """Build a tree under ``root_pivot`` and return its pages. Page 0 is the root."""
    points = sphere.points(rows)
    pages: list[Page] = []
    queue = [(np.arange(len(ids)), sphere.points(root_pivot[None])[0])]
    for members, parent in queue:
        if len(members) <= PAGE_ENTRIES:
            entries, radii = members, np.zeros(len(members))
            children = np.full(len(members), NO_CHILD)
        else:
            groups = [members[group] for group in _split(points[members])]
            entries = np.array(
                [
                    group[(points[group] @ points[group].mean(axis=0)).argmax()]
                    for group in groups
                ]
            )
            subtrees = list(zip(groups, points[entries], strict=True))
            radii = np.array(
                [
                    chord_distances(points[group] @ pivot).max()
                    for group, pivot in subtrees
                ]
            )
            children = len(queue) + np.arange(len(groups))
            queue.extend(subtrees)
        pages.append(
            Page(
                ids[entries],
                rows[entries],
                chord_distances(points[entries] @ parent),
                radii,
                children,
            )
        )
    return pages


def _split(points: np.ndarray) -> list[np.ndarray]:
    """Group points around farthest-point seeds, falling back to an even split on heavy skew."""
    n_groups = min(FANOUT, math.ceil(1.25 * len(points) / PAGE_ENTRIES))
    cosines = points @ points[farthest_point_sample(points, n_groups)].T
    nearest_seed = cosines.argmax(axis=1)
    if np.bincount(nearest_seed).max() > 0.9 * len(points):
        return np.array_split(cosines[:, 0].argsort(kind="stable"), n_groups)
    return [np.flatnonzero(nearest_seed == seed) for seed in np.unique(nearest_seed)]


class BestFirstSearch:
    """Search one tree for a batch of queries, sharing a priority queue so each page is read once.

    ``min_scores`` holds a known lower bound on each query's ``k``-th best score, or ``NO_SCORE``.
    ``n_scored`` counts the inner products that were computed.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        sphere: Sphere,
    ) -> None:
        self.n_scored = 0
        self._ids = ids
        self._sphere = sphere
        self._lengths = row_norms(queries)
        # Use doubles when they can represent the scores exactly, as they multiply much faster.
        fits_double = self._lengths.max(initial=0) * sphere.longest < 2**52
        self._queries = queries.astype(np.float64 if fits_double else np.int64)
        # Each query's top k scores so far, minimum first, and the search radius for that minimum.
        self._best = np.repeat(min_scores[:, None], k, axis=1)
        self._reach = (
            sphere.query_distances(min_scores, self._lengths) + DISTANCE_TOLERANCE
        )
        # One column per hit: query index, row id and score.
        self._hits = np.empty((3, 0), np.int64)

    def run(
        self, pages: Sequence[Page], root_pivot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and scores of each query's top ``k`` at or above its minimum."""
        all_queries = np.arange(len(self._ids))
        root_dists = self._sphere.query_distances(
            self._scores(all_queries, root_pivot[None])[:, 0], self._lengths
        )
        queue = [(0.0, 0, all_queries, root_dists, np.zeros(len(all_queries)))]
        while queue:
            _, page_idx, query_idx, parent_dists, lower_bounds = heappop(queue)
            page = pages[page_idx]
            is_active = lower_bounds <= self._reach[query_idx]
            query_idx = query_idx[is_active]
            parent_dists = parent_dists[is_active]
            # Prune with the triangle inequality on stored distances before scoring any vectors.
            entry_bounds = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
            )
            is_candidate = entry_bounds <= self._reach[query_idx, None]
            query_idx = query_idx[is_candidate.any(axis=1)]
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(entries):
                continue
            scores = self._scores(query_idx, page.rows[entries])
            if page.children[0] == NO_CHILD:
                self._offer(query_idx, page.ids[entries], scores)
                continue
            distances = self._sphere.query_distances(
                scores, self._lengths[query_idx, None]
            )
            for entry, entry_dists in zip(entries, distances.T, strict=True):
                lower_bounds = entry_dists - page.radii[entry]
                if (in_range := lower_bounds <= self._reach[query_idx]).any():
                    query_state = (
                        query_idx[in_range],
                        entry_dists[in_range],
                        lower_bounds[in_range],
                    )
                    heappush(
                        queue,
                        (
                            lower_bounds[in_range].min(),
                            page.children[entry],
                            *query_state,
                        ),
                    )
        hit_query_idx, row_ids, scores = self._winners()
        return self._ids[hit_query_idx], row_ids, scores

    def _winners(self) -> np.ndarray:
        query_idx, _, scores = self._hits
        candidates = self._hits[:, scores >= self._best[query_idx, 0]]
        return candidates[:, top_k_per_query(*candidates, k=self._best.shape[1])]

    def _scores(self, query_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.n_scored += len(query_idx) * len(rows)
        return (self._queries[query_idx] @ rows.astype(self._queries.dtype).T).astype(
            np.int64
        )

    def _offer(
        self, query_idx: np.ndarray, row_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_hit = (scores >= self._best[query_idx, :1]) & (
            self._ids[query_idx, None] != row_ids
        )
        has_hits = is_hit.any(axis=1)
        query_idx = query_idx[has_hits]
        scores = scores[has_hits]
        is_hit = is_hit[has_hits]
        hit_queries, hit_rows = np.nonzero(is_hit)
        self._hits = np.hstack(
            [
                self._hits,
                [
                    query_idx[hit_queries],
                    row_ids[hit_rows],
                    scores[hit_queries, hit_rows],
                ],
            ]
        )
        merged = np.hstack([self._best[query_idx], np.where(is_hit, scores, NO_SCORE)])
        self._best[query_idx] = np.partition(merged, len(row_ids), axis=1)[
            :, len(row_ids) :
        ]
        min_scores = self._best[query_idx, 0]
        self._reach[query_idx] = (
            self._sphere.query_distances(min_scores, self._lengths[query_idx])
            + DISTANCE_TOLERANCE
        )
        if self._hits.shape[1] > MOST_HITS:
            self._hits = self._winners()
