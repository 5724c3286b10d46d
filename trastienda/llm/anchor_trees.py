"""Batched top-k inner-product search, pruned using spanning trees of the anchors.

For anchors ``a`` and ``p`` and a candidate ``x``, the scores ``dot(a, x)`` and ``dot(p, x)`` differ
by at most ``|a - p| |x|``. The anchors are therefore linked into minimum spanning trees, and each
root is scored against the candidates. A child inherits its parent's score bounds, widened by the
edge length times the candidate's norm, and only candidates whose bounds overlap the child's score
window are rescored. The window narrows as better hits are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trastienda.llm.ragged import RaggedArray

MAX_SCORE = 1 << 62
# Each dtype with the largest score it represents exactly; narrower dtypes multiply faster.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 1 << 24),
    (np.float64, 1 << 53),
    (np.int64, MAX_SCORE),
)
_ROUNDING_MARGIN = 1e-9


class LabeledVectors(NamedTuple):
    """Integer-valued vectors, each with an ID and a label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Forest(NamedTuple):
    """Each anchor's parent index (-1 for a root) and an upper bound on the distance to it."""

    parents: np.ndarray
    distances: np.ndarray


def build_spanning_forest(vectors: np.ndarray, tree_size: int) -> Forest:
    """Build minimum spanning trees over clusters of at most ``tree_size`` nearby vectors."""
    parents = np.full(len(vectors), -1)
    for cluster in _bisect_into_clusters(vectors, np.arange(len(vectors)), tree_size):
        parents[cluster[1:]] = cluster[_prim_mst_parents(vectors[cluster])[1:]]
    edge_lengths, norms = (
        np.linalg.norm(v, axis=1) for v in (vectors - vectors[parents], vectors)
    )
    return Forest(parents, edge_lengths + _ROUNDING_MARGIN * (norms + norms[parents]))


class TreeSearch:
    """Incremental search for the top ``count`` candidates in each score window of each anchor.

    ``windows`` holds rows of (min score, max score) per anchor. A candidate is eligible if its ID
    differs from the anchor's and its label matches the anchor's (or differs, if ``same_label`` is
    false). Hits are ranked by descending score, with ties broken by ascending ID.
    """

    def __init__(
        self,
        anchors: LabeledVectors,
        forest: Forest,
        windows: RaggedArray,
        count: int,
        same_label: bool,
    ) -> None:
        n_anchors = len(anchors.ids)
        self.n_scored = 0
        self._anchors = anchors
        self._forest = forest
        self._windows = windows
        self._count, self._same_label = count, same_label
        # List 0 holds the roots, and list n + 1 holds the children of anchor n.
        self._children = RaggedArray.from_owners(
            np.arange(n_anchors), forest.parents + 1, n_anchors + 1
        )
        self._largest_norm = np.linalg.norm(anchors.vectors, axis=1).max(initial=0)
        self._kept = [np.empty((2, 0), np.int64)] * n_anchors
        self._reach = [
            _bounding_range(*windows.at(anchor).T) for anchor in range(n_anchors)
        ]

    def offer(self, candidates: LabeledVectors) -> None:
        """Search a batch of candidates, propagating score bounds depth-first through each tree."""
        norms = np.linalg.norm(candidates.vectors, axis=1)
        dtype = _select_exact_dtype(max(self._largest_norm, 1) * norms.max(initial=1))
        vectors = candidates.vectors.astype(dtype)
        initial_bounds = np.zeros(len(norms)), np.full(len(norms), np.inf)
        stack = [(root, *initial_bounds) for root in self._children.at(0).tolist()]
        while stack:
            anchor, estimates, max_error = stack.pop()
            (low, high), max_error = (
                self._reach[anchor],
                max_error + self._forest.distances[anchor] * norms,
            )
            needs_scoring = (
                (estimates + max_error >= low)
                & (estimates - max_error <= high)
                & (low <= high)
            )
            needs_scoring &= (
                candidates.labels == self._anchors.labels[anchor]
            ) == self._same_label
            needs_scoring &= candidates.ids != self._anchors.ids[anchor]
            if len(rows := np.flatnonzero(needs_scoring)):
                scores = vectors.take(rows, axis=0) @ self._anchors.vectors[
                    anchor
                ].astype(dtype)
                self.n_scored += len(rows)
                self._keep(anchor, scores.astype(np.int64), candidates.ids, rows)
                estimates = estimates.copy()
                estimates[rows], max_error[rows] = scores, 0
            stack += [
                (child, estimates, max_error)
                for child in self._children.at(anchor + 1).tolist()
            ]

    def hits(self) -> np.ndarray:
        """Return all hits as an array with three rows: window index, candidate ID and score."""
        results = [np.empty((3, 0), np.int64)]
        for anchor, (scores, ids) in enumerate(self._kept):
            if len(scores):
                indices, is_hit = self._best_places(anchor, scores)
                window_indices = self._windows.offsets[anchor] + is_hit.nonzero()[0]
                results.append(
                    np.stack(
                        [window_indices, ids[indices[is_hit]], scores[indices[is_hit]]]
                    )
                )
        return np.hstack(results)

    def _keep(
        self, anchor: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray
    ) -> None:
        """Merge new scores into the anchor's hits and raise the lower bound of each full window."""
        low, high = self._reach[anchor]
        in_range = np.flatnonzero((scores >= low) & (scores <= high))
        if not len(in_range):
            return
        merged = np.hstack(
            [self._kept[anchor], [scores[in_range], ids[rows[in_range]]]]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[0]))]
        indices, is_hit = self._best_places(anchor, merged[0])
        lows, highs = self._windows.at(anchor).T
        self._reach[anchor] = _bounding_range(
            np.where(is_hit[:, -1], merged[0, indices[:, -1]], lows), highs
        )
        self._kept[anchor] = merged[:, np.unique(indices[is_hit])]

    def _best_places(
        self, anchor: int, scores_desc: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into the descending scores and a hit mask, both shaped (window, rank)."""
        lows, highs = self._windows.at(anchor).T
        indices = np.searchsorted(-scores_desc, -highs)[:, None] + np.arange(
            self._count
        )
        clipped = np.minimum(indices, len(scores_desc) - 1)
        return clipped, (indices == clipped) & (scores_desc[clipped] >= lows[:, None])


def _bounding_range(lows: np.ndarray, highs: np.ndarray) -> tuple[int, int]:
    """Return the smallest range that covers all non-empty windows."""
    is_nonempty = lows <= highs
    return int(lows[is_nonempty].min(initial=MAX_SCORE)), int(
        highs[is_nonempty].max(initial=-MAX_SCORE)
    )


def _select_exact_dtype(max_score: float) -> type:
    for dtype, limit in _EXACT_DTYPE_LIMITS:
        if max_score * (1 + _ROUNDING_MARGIN) < limit:
            return dtype
    raise OverflowError(
        "the vectors are too long for scores of 64 bits; lower their scale"
    )


def _bisect_into_clusters(
    vectors: np.ndarray, indices: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect along the axis between two distant vectors, down to ``max_size``."""
    if len(indices) <= max_size:
        yield indices
        return
    points = vectors[indices]
    pivots = [vectors[indices[0]]]
    for _ in range(2):
        pivots.append(points[np.square(points - pivots[-1]).sum(axis=1).argmax()])
    for half in np.array_split(
        indices[np.argsort(points @ (pivots[2] - pivots[1]))], 2
    ):
        yield from _bisect_into_clusters(vectors, half, max_size)


def _prim_mst_parents(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's parent in a minimum spanning tree, by Prim's algorithm from index 0."""
    sq_norms = np.square(vectors).sum(axis=1)
    sq_distances = sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T
    parents = np.zeros(len(vectors), int)
    min_sq_distances = np.full(len(vectors), np.inf)
    current = 0
    is_unvisited = np.ones(len(vectors), bool)
    for _ in range(len(vectors) - 1):
        is_unvisited[current], min_sq_distances[current] = False, np.inf
        is_closer = is_unvisited & (sq_distances[current] < min_sq_distances)
        parents[is_closer], min_sq_distances[is_closer] = (
            current,
            sq_distances[current, is_closer],
        )
        current = min_sq_distances.argmin()
    return parents
