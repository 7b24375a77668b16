"""Exact top-k inner product search within one task, bucketed by norm (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. A query's score threshold, divided by its
norm and by the largest norm in a bucket, is therefore the minimum cosine needed in that bucket: the
local threshold. Above 1, the bucket and all buckets with smaller norms are skipped. Near 1, it
bounds the coordinates of any qualifying direction. Otherwise, only norm-based pruning applies.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max
# Bounds are widened by this factor so that rounding error never prunes a true result.
NORM_TOLERANCE = 1 + 1e-9

_BUCKET_ROWS = (128, 2048)
_SIMILAR_NORM_RATIO = 0.9
_CHUNK_ROWS = 256
_FOCUS_COORDINATES = 4
_ANGLE_TOLERANCE = 1e-6
# Approximate per-pair speedup of a matrix multiplication over scoring selected pairs.
_MATMUL_SPEEDUP = 32


@dataclass(frozen=True)
class Vectors:
    """Rows of an integer or floating-point matrix, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return np.clip(
            self.values / np.where(self.norms > 0, self.norms, 1)[:, None], -1, 1
        )


class TopKBuffer:
    """The running top ``k`` candidates per query, ranked by score and then by smaller id.

    Each list is initialized with a threshold, a score and id that new entries must outrank.
    """

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._bar)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k lists with scored (query row, candidate id) pairs."""
        kth_scores = self.scores[query_rows, -1]
        qualifies = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_rows, -1])
        )
        changed = np.unique(query_rows[qualifies])
        k = self.ids.shape[1]
        query_rows = np.concatenate([np.repeat(changed, k), query_rows[qualifies]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[qualifies]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[qualifies]])
        order = np.lexsort((ids, -scores, query_rows))
        top_indices = order[
            np.searchsorted(query_rows[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = scores[top_indices], ids[top_indices]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, id and score of each entry that outranks the initial threshold."""
        is_result = (self.scores != self._bar[0]) | (self.ids != self._bar[1])
        return np.nonzero(is_result)[0], self.ids[is_result], self.scores[is_result]


def search(
    queries: Vectors, candidates: Vectors, top_k: TopKBuffer, skip_own: bool
) -> int:
    """Update ``top_k`` with all qualifying candidates and return the number of pairs verified."""
    directions = queries.directions()
    focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(directions, focus_dims, axis=1))
    # Above this cosine, the dominant coordinate's range excludes 0, pruning half of all vectors.
    pruning_cutoffs = np.sin(angles[:, 0])

    num_verified = 0
    for bucket in _bucket_by_norm(candidates):
        thresholds = top_k.scores[:, -1]
        max_scores = queries.norms * bucket.norms[0] * NORM_TOLERANCE
        active = thresholds <= max_scores
        if not active.any():
            break
        min_cosines = np.divide(
            thresholds,
            max_scores,
            np.full(len(max_scores), -1.0),
            where=active & (thresholds > 0),
        )
        prune_by_angle = min_cosines > pruning_cutoffs
        for rows in (
            *_chunk_row_indices(prune_by_angle),
            *_chunk_row_indices(active & ~prune_by_angle),
        ):
            pair_mask = (
                np.outer(queries.norms[rows] * NORM_TOLERANCE, bucket.norms)
                >= thresholds[rows, None]
            )
            if prune_by_angle[rows[0]]:
                pair_mask &= _within_angle_bounds(
                    bucket, focus_dims[rows], angles[rows], min_cosines[rows]
                )
            if skip_own:
                pair_mask &= queries.ids[rows, None] != bucket.ids
            num_verified += np.count_nonzero(pair_mask)
            _verify(queries[rows], rows, bucket, pair_mask, top_k)
    return num_verified


def _bucket_by_norm(candidates: Vectors) -> Iterator[Vectors]:
    ordered = candidates[np.lexsort((candidates.ids, -candidates.norms))]
    neg_norms, start = -ordered.norms, 0
    while start < len(ordered):
        num_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _SIMILAR_NORM_RATIO, "right")
            - start
        )
        stop = start + np.clip(num_similar, *_BUCKET_ROWS)
        yield ordered[start:stop]
        start = stop


def _chunk_row_indices(mask: np.ndarray) -> list[np.ndarray]:
    rows = np.flatnonzero(mask)
    return [rows[i : i + _CHUNK_ROWS] for i in range(0, len(rows), _CHUNK_ROWS)]


def _within_angle_bounds(
    bucket: Vectors, focus_dims: np.ndarray, angles: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that are within the angle bounds on every focus dimension.

    Two directions' angles to any axis differ by at most the angle between them.
    """
    max_angles = np.arccos(min_cosines)[:, None] + _ANGLE_TOLERANCE
    lower = np.cos(np.minimum(angles + max_angles, np.pi))
    upper = np.cos(np.maximum(angles - max_angles, 0))
    coordinates = bucket.directions().T[focus_dims]
    return ((coordinates >= lower[..., None]) & (coordinates <= upper[..., None])).all(
        axis=1
    )


def _verify(
    queries: Vectors,
    rows: np.ndarray,
    bucket: Vectors,
    pair_mask: np.ndarray,
    top_k: TopKBuffer,
) -> None:
    active_cols = np.flatnonzero(pair_mask.any(axis=0))
    if len(active_cols) < len(bucket):
        bucket = bucket[active_cols]
        pair_mask = pair_mask[:, active_cols]
    if np.count_nonzero(pair_mask) * _MATMUL_SPEEDUP <= pair_mask.size:
        query_indices, bucket_indices = np.nonzero(pair_mask)
        scores = np.einsum(
            "ij,ij->i", queries.values[query_indices], bucket.values[bucket_indices]
        )
    else:
        products = _inner_products(queries, bucket)
        k = top_k.ids.shape[1]
        thresholds = top_k.scores[rows, -1:]
        pair_mask = pair_mask & (products >= thresholds)
        if np.count_nonzero(pair_mask) > 4 * k * len(rows):
            kth_scores = np.partition(
                np.where(pair_mask, products, thresholds), -k, axis=1
            )[:, -k, None]
            pair_mask &= products >= kth_scores
        query_indices, bucket_indices = np.nonzero(pair_mask)
        scores = products[query_indices, bucket_indices]
    top_k.offer(rows[query_indices], bucket.ids[bucket_indices], scores)


def _inner_products(queries: Vectors, bucket: Vectors) -> np.ndarray:
    """Compute all inner products, using much faster float64 math when integer sums stay exact."""
    left, right = queries.values, bucket.values.T
    if queries.norms.max() * bucket.norms.max() * NORM_TOLERANCE < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(left.dtype)
    return left @ right
