"""Top-k inner product search over one bucket of vectors for one block of queries.

Dividing a query's minimum score by its norm and the bucket's largest norm gives the minimum cosine
similarity a vector needs. When that threshold is high, few directions qualify and candidates are
pruned by individual coordinates. Otherwise they are pruned by norm alone. The remaining candidates
are scored with exact inner products.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

MIN_SCORE = -(2**63)

# Local cosine threshold at or above which coordinate pruning is worth its overhead.
_COORDINATE_PRUNING_THRESHOLD = 0.9
_FOCUS_COORDINATES = 4
_QUERY_BATCH_SIZE = 256
# Widen bounds by this tolerance so that rounding errors never prune a tie.
_TOLERANCE = 1e-7


class Hits(NamedTuple):
    """Search results as parallel arrays of query ids, vector ids and scores."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Bucket:
    """Integer vectors sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = _norms(vectors)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.norms = norms[order]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top ``k`` vectors meeting its minimum score, excluding its own id."""
        hits = [Hits(*np.empty((3, 0), np.int64))]
        for rows, candidates in self.candidates(queries, min_scores):
            if len(candidates):
                scores = _exact_inner_products(queries[rows], self.vectors[candidates])
                hits.append(
                    _select_top_k(
                        query_ids[rows],
                        self.ids[candidates],
                        scores,
                        min_scores[rows],
                        k,
                    )
                )
        return Hits(*map(np.concatenate, zip(*hits)))

    def candidates(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices, each with the vector indices that remain after pruning."""
        norms = _norms(queries)
        min_norms = min_scores / np.maximum(norms, 1) * (1 - _TOLERANCE)
        cutoffs = np.searchsorted(-self.norms, -min_norms, side="right")
        min_cosines = min_norms / max(self.norms[0], 1)

        for row in np.flatnonzero(
            (cutoffs > 0) & (min_cosines >= _COORDINATE_PRUNING_THRESHOLD)
        ):
            candidate_rows = self._near(
                queries[row] / max(norms[row], 1), min_cosines[row]
            )
            yield np.array([row]), candidate_rows[candidate_rows < cutoffs[row]]

        norm_only_rows = np.flatnonzero(
            (cutoffs > 0) & (min_cosines < _COORDINATE_PRUNING_THRESHOLD)
        )
        norm_only_rows = norm_only_rows[np.argsort(cutoffs[norm_only_rows])]
        for start in range(0, len(norm_only_rows), _QUERY_BATCH_SIZE):
            rows = norm_only_rows[start : start + _QUERY_BATCH_SIZE]
            yield rows, np.arange(cutoffs[rows[-1]])

    def _near(self, direction: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the indices of the vectors that pass coordinate pruning.

        Two directions' angles to an axis differ by at most the angle between the directions.
        """
        directions, order, sorted_coords = self._coordinate_index
        focus_dims = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        axis_angles = np.arccos(np.clip(direction[focus_dims], -1, 1))
        max_angle = np.arccos(min(min_cosine, 1))
        low = np.cos(np.minimum(axis_angles + max_angle, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angle, 0)) + _TOLERANCE
        start, end = np.searchsorted(sorted_coords[focus_dims[0]], [low[0], high[0]])
        rows = order[focus_dims[0], start:end]
        values = directions[np.ix_(focus_dims, rows)].T
        return rows[((values >= low) & (values <= high)).all(axis=1)]

    @cached_property
    def _coordinate_index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        directions = self.vectors.T / np.maximum(self.norms, 1)
        order = np.argsort(directions, axis=1)
        return directions, order, np.take_along_axis(directions, order, axis=1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clipped to the int64 range.

    Doubles are exact as long as no partial sum can exceed 2 ** 53. Otherwise, use Python integers.
    """
    if _norms(queries).max() * _norms(vectors).max() < 2**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, MIN_SCORE, -MIN_SCORE - 1).astype(np.int64)


def _select_top_k(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Hits:
    is_not_self = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        kth_scores = np.partition(np.where(is_not_self, scores, MIN_SCORE), -k, axis=1)[
            :, -k
        ]
        min_scores = np.maximum(min_scores, kth_scores)
    rows, columns = np.nonzero(is_not_self & (scores >= min_scores[:, None]))
    order = np.lexsort((vec_ids[columns], ~scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    rows, columns = rows[is_top_k], columns[is_top_k]
    return Hits(query_ids[rows], vec_ids[columns], scores[rows, columns])
