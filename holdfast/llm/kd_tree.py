"""A KD-tree for exact maximum inner product search over one shard of integer vectors."""

import heapq
import itertools
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 128
NO_SCORE = -(2**63) + 1
NO_ID = 2**63 - 1


class Box(NamedTuple):
    """A tree node and its minimum bounding box. Leaves store point ``rows``; internal nodes have two ``children``."""

    low: np.ndarray
    high: np.ndarray
    smallest_id: int
    rows: np.ndarray | None
    children: tuple["Box", ...]


class KDTree:
    """A KD-tree that splits each node at the median of its widest dimension.

    Coordinates are integer-valued: floats as long as every product stays below 2^53, Python integers otherwise.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = self._build(np.argsort(ids))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's top ``k`` points that meet its minimum score, excluding self-matches.

        Returns query indices, point ids and scores. Nodes are visited best-first by score upper bound. A query only
        visits a node if that bound could displace its current k-th result; ties are broken by the smaller id.
        """
        scores = np.repeat(min_scores[:, None], k, axis=1)
        ids = np.full(scores.shape, NO_ID)
        positive_parts = np.maximum(queries, 0)
        negative_parts = np.minimum(queries, 0)
        heap, tie_breaker = [], itertools.count()

        def can_improve(box: Box, active: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            kth_scores = scores[active, -1]
            return (bounds > kth_scores) | (bounds == kth_scores) & (
                box.smallest_id <= ids[active, -1]
            )

        def enqueue(box: Box, active: np.ndarray) -> None:
            bounds = _to_int64(
                positive_parts[active] @ box.high + negative_parts[active] @ box.low
            )
            should_visit = can_improve(box, active, bounds)
            if should_visit.any():
                heapq.heappush(
                    heap,
                    (
                        -bounds[should_visit].max(),
                        next(tie_breaker),
                        box,
                        active[should_visit],
                        bounds[should_visit],
                    ),
                )

        is_padding = np.ones(scores.shape, dtype=bool)
        enqueue(self.root, np.arange(len(queries)))
        while heap:
            _, _, box, active, bounds = heapq.heappop(heap)
            active = active[can_improve(box, active, bounds)]
            for child in box.children:
                enqueue(child, active)
            if box.rows is not None:
                self._scan(
                    box.rows, active, query_ids, queries, (scores, ids, is_padding)
                )
        return np.nonzero(~is_padding)[0], ids[~is_padding], scores[~is_padding]

    def _scan(
        self,
        rows: np.ndarray,
        active: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: tuple,
    ) -> None:
        """Merge a leaf's points into the ``top_k`` scores, ids and padding mask of the active queries, in place."""
        scores, ids, is_padding = top_k
        leaf_scores = _to_int64(queries[active] @ self.points[rows].T)
        self.scored_pairs += leaf_scores.size
        is_excluded = (leaf_scores < scores[active, -1:]) | (
            self.ids[rows] == query_ids[active, None]
        )
        has_candidates = ~is_excluded.all(axis=1)
        active, leaf_scores, is_excluded = (
            active[has_candidates],
            leaf_scores[has_candidates],
            is_excluded[has_candidates],
        )
        candidates = (
            np.where(is_excluded, NO_SCORE, leaf_scores),
            np.where(is_excluded, NO_ID, self.ids[rows]),
            is_excluded,
        )
        merged = [
            np.hstack([current[active], new]) for current, new in zip(top_k, candidates)
        ]
        order = np.lexsort((merged[2], merged[1], -merged[0]))[:, : scores.shape[1]]
        scores[active], ids[active], is_padding[active] = (
            np.take_along_axis(column, order, axis=1) for column in merged
        )

    def _build(self, rows: np.ndarray) -> Box:
        points = self.points[rows]
        low = points.min(axis=0)
        high = points.max(axis=0)
        smallest_id = self.ids[rows].min()
        if len(rows) <= LEAF_POINTS:
            return Box(low, high, smallest_id, rows, ())
        sorted_rows = rows[np.argsort(points[:, np.argmax(high - low)], kind="stable")]
        return Box(
            low,
            high,
            smallest_id,
            None,
            tuple(map(self._build, np.array_split(sorted_rows, 2))),
        )


def _to_int64(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(NO_SCORE, -NO_SCORE) if values.dtype == object else values
    ).astype(np.int64)
