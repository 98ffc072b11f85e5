"""Exact maximum inner product search (MIPS) within score windows, over the vectors held by a single task.

Norm augmentation adds one coordinate that gives every candidate the maximum norm without changing its inner products
(Bachrach et al., 2014). A score then depends only on angular distance, which is a metric. In a cover tree over that
metric (Beygelzimer, Kakade and Langford, 2006), all descendants of a node lie within the covering radius of its level,
which gives lower and upper bounds on their scores.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import numpy as np

from shelfmark.models.arrays import slices

# In high dimensions most pairs are nearly equidistant, so halving the radius at each level would make every
# candidate a child of the root. Radii shrink in small steps instead, and a node skips levels that barely split it.
LEVELS_PER_RADIUS_HALVING = 32
MIN_CHILDREN = 4
LEAF_ROWS = 512

# Scores fit in 63 bits as long as vector norms stay below this limit.
MAX_LENGTH = 2.0**31

_ANGLE_TOLERANCE = 1e-6
_DUPLICATE_LEVEL = 20 * LEVELS_PER_RADIUS_HALVING
_PRIORITY_BANDS = 16
_NO_ROW = np.iinfo(np.int64).max


@dataclass
class Node:
    """A tree node whose candidate ``rows`` (ascending) lie within the radius of ``level`` around row ``center``."""

    center: int
    level: int
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


class SearchResult(NamedTuple):
    """Matches as parallel arrays, plus the number of query-candidate pairs scored during the search."""

    query: np.ndarray
    window: np.ndarray
    row: np.ndarray
    score: np.ndarray
    scored_pairs: int


def covering_radius(level: int | np.ndarray) -> float | np.ndarray:
    return np.pi * 2.0 ** (-level / LEVELS_PER_RADIUS_HALVING)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _covering_level(cosine: float) -> int:
    """Return the deepest level whose radius covers the angle with the given cosine."""
    level = np.floor(
        LEVELS_PER_RADIUS_HALVING * np.log2(np.pi / (_angle(cosine) + _ANGLE_TOLERANCE))
    )
    return min(int(level), _DUPLICATE_LEVEL)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    if norms.max(initial=0) >= MAX_LENGTH:
        raise ValueError(
            "a vector is so long that its scores could exceed 64 bits; lower the scale"
        )
    return norms


class CoverTree:
    """An index over one or more integer vectors. ``points`` holds their norm-augmented forms on the unit sphere."""

    def __init__(self, vectors: np.ndarray):
        norms = _lengths(vectors)
        self._vectors = vectors
        self._longest = max(norms.max(), 1.0)
        self.points = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        self.root = Node(
            0,
            _covering_level((self.points @ self.points[0]).min()),
            np.arange(len(vectors)),
        )
        stack = [self.root]
        while stack:
            node = stack.pop()
            if len(node.rows) > LEAF_ROWS and node.level < _DUPLICATE_LEVEL:
                node.children = self._split(node)
                stack += node.children

    def _split(self, node: Node) -> list[Node]:
        """Pick child centers by farthest-first traversal until they satisfy the covering and separation invariants."""
        points = self.points[node.rows]
        centers, cosines, nearest = (
            [node.center],
            points @ self.points[node.center],
            np.zeros(len(points), int),
        )
        last_level = node.level
        while (level := _covering_level(cosines.min())) < _DUPLICATE_LEVEL:
            if len(centers) >= MIN_CHILDREN and level > last_level:
                break
            farthest, last_level = cosines.argmin(), level
            new_cosines = points @ points[farthest]
            nearest[new_cosines > cosines] = len(centers)
            cosines = np.maximum(cosines, new_cosines)
            centers.append(node.rows[farthest])
        masks = (nearest == center_idx for center_idx in range(len(centers)))
        return [
            Node(row, _covering_level(cosines[mask].min()), node.rows[mask])
            for row, mask in zip(centers, masks)
        ]

    def search(
        self,
        queries: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> SearchResult:
        """Return the top ``k`` rows with ``low <= score <= high`` per query and window, breaking ties by lowest row.

        ``low`` and ``high`` have one row per query and one column per window. ``pair_filter(queries, rows)`` returns a
        mask of eligible pairs. Nodes are visited in descending order of upper bound, quantized into priority bands so
        that queries reaching a node in the same band are batched into one matrix multiplication.
        """
        norms = _lengths(queries)
        top_k = _TopKMatches(low, high, k)
        scored_pairs = 0
        unit_queries = queries / np.maximum(norms, 1)[:, None]
        max_scores = norms * self._longest
        # Matrix multiplication is much faster in float64 than in int64, and is exact up to 53 bits.
        dtype = np.float64 if max_scores.max(initial=0) < 2**52 else np.int64
        query_matrix = queries.astype(dtype)
        lifo_counter = count(0, -1)
        queue = [
            (
                0,
                next(lifo_counter),
                self.root,
                np.arange(len(queries)),
                -2 * max_scores,
                2 * max_scores,
            )
        ]
        while queue:
            *_, node, active, lower, upper = heapq.heappop(queue)
            active = active[top_k.could_improve(active, lower, upper)]
            if not len(active):
                continue
            if not node.children:
                scored_pairs += len(active) * len(node.rows)
                for rows in (
                    node.rows[batch] for batch in slices(len(node.rows), LEAF_ROWS)
                ):
                    top_k.offer(
                        active,
                        rows,
                        query_matrix[active] @ self._vectors[rows].astype(dtype).T,
                        pair_filter,
                    )
                continue
            centers = self.points[[child.center for child in node.children], :-1]
            for child, angles in zip(
                node.children, _angle(centers @ unit_queries[active].T)
            ):
                radius = covering_radius(child.level) + _ANGLE_TOLERANCE
                min_cos = np.cos(np.minimum(angles + radius, np.pi)) - _ANGLE_TOLERANCE
                max_cos = np.cos(np.maximum(angles - radius, 0)) + _ANGLE_TOLERANCE
                bands = ((1 - max_cos) * _PRIORITY_BANDS / 2).astype(int)
                for band in np.unique(bands).tolist():
                    band_queries = active[in_band := bands == band]
                    bounds = (
                        min_cos[in_band] * max_scores[band_queries],
                        max_cos[in_band] * max_scores[band_queries],
                    )
                    heapq.heappush(
                        queue, (band, next(lifo_counter), child, band_queries, *bounds)
                    )
        query, window, rank = np.nonzero(top_k.rows != _NO_ROW)
        return SearchResult(
            query,
            window,
            top_k.rows[query, window, rank],
            top_k.scores[query, window, rank],
            scored_pairs,
        )


class _TopKMatches:
    """Running top-k matches per query and window. Empty slots hold the window's lower bound and ``_NO_ROW``."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.high = high
        self.scores = np.repeat(
            np.where(low <= high, low, _NO_ROW)[..., None], k, axis=2
        )
        self.rows = np.full(self.scores.shape, _NO_ROW)

    def could_improve(
        self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        return (
            (upper[:, None] >= self.scores[queries, :, -1])
            & (lower[:, None] <= self.high[queries])
        ).any(axis=1)

    def offer(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        products: np.ndarray,
        pair_filter: Callable,
    ) -> None:
        lower = self.scores[queries, :, -1].min(axis=1)
        upper = self.high[queries].max(axis=1)
        query_idx, row_idx = np.nonzero(
            (products >= lower[:, None]) & (products <= upper[:, None])
        )
        eligible = pair_filter(queries[query_idx], rows[row_idx])
        query_idx = query_idx[eligible]
        row_idx = row_idx[eligible]
        query = queries[query_idx]
        row = rows[row_idx, None]
        score = products[query_idx, row_idx, None].astype(np.int64)
        kth_score = self.scores[query, :, -1]
        kth_row = self.rows[query, :, -1]
        is_better = (score > kth_score) | (score == kth_score) & (row < kth_row)
        pair, window = np.nonzero(is_better & (score <= self.high[query]))
        self._merge(
            query[pair] * self.high.shape[1] + window, row[pair, 0], score[pair, 0]
        )

    def _merge(
        self, group_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.rows.shape[2]
        updated_groups = np.unique(group_ids)
        top_rows = self.rows.reshape(-1, k)
        top_scores = self.scores.reshape(-1, k)
        group_ids = np.concatenate([np.repeat(updated_groups, k), group_ids])
        rows = np.append(top_rows[updated_groups], rows)
        scores = np.append(top_scores[updated_groups], scores)
        order = np.lexsort((rows, ~scores, group_ids))
        top_idx = order[
            np.searchsorted(group_ids[order], updated_groups)[:, None] + np.arange(k)
        ]
        top_rows[updated_groups], top_scores[updated_groups] = (
            rows[top_idx],
            scores[top_idx],
        )
