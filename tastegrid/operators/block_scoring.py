"""Per-task top-k scoring for ``vector_search``, over a bounded set of queries and candidates.

Only a candidate far from the centroid can score far above a query's mean score. Candidates are
therefore scored in blocks, by descending distance from the centroid, and a query terminates early
once no remaining block can contribute to its top k.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Columns that control the search. All others are passed through to the results.
CONTROL_COLUMNS = ("features", "pool", "place", "floor", "excluded", "shell", "lane")

_FIRST_BLOCK_ROWS = 256
_SCORES_PER_BATCH = 1 << 18
_VECTORS_PER_BATCH = 1 << 12
# Relative error bounds: per sum in double precision, and per term of a sum in single precision.
_DOUBLE_ROUNDING, _SINGLE_ROUNDING = 1e-10, 4e-7
_NO_FLOOR = -np.finfo(float).max


@dataclass(frozen=True)
class Scoring:
    """Options for scoring and comparing candidates.

    Attributes:
        decimals: scores that are equal when rounded to this many decimals are tied.
        max_angle: maximum angle, in radians, between a candidate's ``place`` and the query's.
        slack: fraction, below 1, by which to shrink the bound on how far a candidate can outscore
            the centroid. Values above 0 stop the search earlier but may reduce recall.
    """

    decimals: int | None = None
    max_angle: float | None = None
    slack: float = 0.0

    @property
    def tolerance(self) -> float:
        """Upper bound on the difference between two tied scores."""
        return 0.0 if self.decimals is None else 2 * 10.0**-self.decimals


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    return _to_native_matrix(column).astype(np.float64)


def _to_native_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix of the same dtype; zero-copy for a single chunk."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _batch_slices(num_rows: int) -> Iterator[slice]:
    """Yield at least one slice, each small enough to bound the size of temporary copies."""
    return (
        slice(i, i + _VECTORS_PER_BATCH)
        for i in range(0, num_rows or 1, _VECTORS_PER_BATCH)
    )


def _ensure_sorted(table: pa.Table, sort_key: str) -> pa.Table:
    """Return the table sorted and in a single chunk, without copying if it already is."""
    is_ascending = pc.less_equal(table[sort_key][:-1], table[sort_key][1:])
    if pc.all(is_ascending, skip_nulls=False).as_py():
        return table.combine_chunks()
    return table.sort_by(sort_key)


def _second_moment(vectors: np.ndarray, centre: np.ndarray | float = 0.0) -> np.ndarray:
    """Return the trace-normalised second moment matrix, regularised more for smaller samples."""
    centred = (vectors[batch] - centre for batch in _batch_slices(len(vectors)))
    moment = sum(chunk.T @ chunk for chunk in centred)
    return moment / (moment.trace() or 1) + np.eye(len(moment)) * max(
        0.1 / len(vectors), 1e-5
    )


class ScoreBound:
    """Upper bound on a score: ``base(query) + reach(query) * radius(candidate)``.

    This is the Cauchy-Schwarz inequality around the candidate centroid, so it holds for any
    vectors. The constructor's vectors only determine a basis that makes it tight for similar data.
    """

    def __init__(self, candidates: np.ndarray, queries: np.ndarray) -> None:
        self._centre = candidates.mean(axis=0, dtype=np.float64)
        cholesky_factor = np.linalg.cholesky(_second_moment(candidates, self._centre))
        eigenvalues, eigenvectors = np.linalg.eigh(
            _second_moment(queries @ cholesky_factor)
        )
        self._basis = cholesky_factor @ eigenvectors / eigenvalues**0.25

    def base(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's score against the centroid."""
        return queries @ self._centre + _DOUBLE_ROUNDING * (
            abs(queries) @ abs(self._centre)
        )

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum score gain per unit of radius."""
        return np.linalg.norm(queries @ self._basis, axis=1) * (1 + _DOUBLE_ROUNDING)

    def radius(self, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's distance from the centroid in the fitted basis."""
        inverse = np.linalg.inv(self._basis).T
        centred = (
            candidates[batch] - self._centre for batch in _batch_slices(len(candidates))
        )
        return np.concatenate(
            [np.linalg.norm(chunk @ inverse, axis=1) for chunk in centred]
        )


class Candidates:
    """Index of a task's candidates from one pool, sorted by id and tuned to ``query_sample``.

    Every task holds its own index, so to save memory the vectors stay in the Arrow table and are
    upcast one batch at a time.
    """

    def __init__(
        self, table: pa.Table, id_column: str, scoring: Scoring, query_sample: pa.Table
    ):
        self._table = _ensure_sorted(table, id_column)
        self.scoring = scoring
        self.ids = self._table[id_column]
        self.vectors = _to_native_matrix(self._table["features"])
        self.places = (
            None if scoring.max_angle is None else to_matrix(self._table["place"])
        )
        self.scale = max(float(self.vectors.max()), -float(self.vectors.min())) or 1.0
        self.coarse = np.empty(self.vectors.shape, np.float32)
        np.divide(self.vectors, self.scale, out=self.coarse, dtype=np.float64)
        self.bound = ScoreBound(self.vectors, to_matrix(query_sample["features"]))
        self.radius = self.bound.radius(self.vectors)
        self.farthest_first = np.argsort(-self.radius, kind="stable")
        self.earlier_copies = self._count_earlier_copies()

    def answer(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the hits for all queries, computed in memory-bounded batches of similar depth."""
        effective_k = queries["depth"].to_numpy().astype(np.int64)
        excluded_by = excluded_idx = np.empty(0, np.int64)
        if "excluded" in queries.column_names:
            excluded = queries["excluded"].combine_chunks()
            matches = pc.index_in(excluded.flatten(), self.ids)
            excluded_by = (
                pc.list_parent_indices(excluded).filter(matches.is_valid()).to_numpy()
            )
            excluded_idx = matches.drop_null().to_numpy()
            effective_k += np.bincount(excluded_by, minlength=len(queries))

        by_depth = np.argsort(effective_k, kind="stable")
        offsets = (
            np.minimum(effective_k, len(self.ids))
            .clip(_FIRST_BLOCK_ROWS)[by_depth]
            .cumsum()
        )
        for rows in np.split(
            by_depth, np.flatnonzero(np.diff(offsets // _SCORES_PER_BATCH)) + 1
        ):
            rows.sort()
            batch = queries.take(rows)
            in_batch = np.isin(excluded_by, rows)
            excluded_pairs = (
                np.searchsorted(rows, excluded_by[in_batch]) * len(self.ids)
                + excluded_idx[in_batch]
            )
            query_idx, candidate_idx, hits = _TopKBuffer(
                batch, self, effective_k[rows], excluded_pairs
            ).fill()
            for table, indices in (batch, query_idx), (self._table, candidate_idx):
                passthrough = (
                    name for name in table.column_names if name not in CONTROL_COLUMNS
                )
                hits |= {name: table[name].take(indices) for name in passthrough}
            yield from pa.table(hits).to_batches()

    def _count_earlier_copies(self) -> np.ndarray:
        """Count the directly preceding duplicates with smaller ids, in ``farthest_first`` order."""
        order = self.farthest_first
        prev, curr = order[:-1], order[1:]
        is_duplicate = prev < curr
        for values in (
            [self.vectors] if self.places is None else [self.vectors, self.places]
        ):
            for batch in _batch_slices(len(is_duplicate)):
                is_duplicate[batch] &= (values[prev[batch]] == values[curr[batch]]).all(
                    axis=1
                )
        indices = np.arange(len(order))
        return indices - np.maximum.accumulate(
            np.where(np.append(False, is_duplicate), 0, indices)
        )


class _TopKBuffer:
    """Running top-k candidates and minimum score thresholds for a batch of queries.

    Single-precision matrix products are only used to shortlist pairs. These are rescored in double
    precision and in a fixed order, so that identical vectors tie exactly regardless of position.

    Args:
        effective_k: each query's depth plus its number of excluded candidates.
        excluded_pairs: pairs to skip, encoded as query * number of candidates + candidate.
    """

    def __init__(
        self,
        queries: pa.Table,
        candidates: Candidates,
        effective_k: np.ndarray,
        excluded_pairs: np.ndarray,
    ) -> None:
        self._candidates = candidates
        self._needed = effective_k
        self._barred = excluded_pairs
        self._vectors = to_matrix(queries["features"])
        self._places = (
            None if candidates.places is None else to_matrix(queries["place"])
        )
        self._depth = queries["depth"].to_numpy()
        l1_norm = abs(self._vectors).sum(axis=1)
        self._coarse = (self._vectors / np.where(l1_norm, l1_norm, 1)[:, None]).astype(
            np.float32
        )
        self._scale = l1_norm * candidates.scale
        rounding_error = _SINGLE_ROUNDING * self._vectors.shape[1] * self._scale
        self._slack = rounding_error + candidates.scoring.tolerance
        self._floor = queries["floor"].fill_null(_NO_FLOOR).to_numpy() - self._slack
        self._nominees = [np.empty(0, np.int64)]
        self._room = 2 * effective_k.sum()

    def fill(self) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Run the search and return the query indices, candidate indices and result columns."""
        candidates = self._candidates
        is_zero = ~self._vectors.any(axis=1)
        eligible = candidates.farthest_first[
            candidates.earlier_copies < self._needed.max()
        ]
        # All candidates tie for a zero vector, so scan in id order and stop once its top k is full.
        base = np.where(is_zero, -1.0, candidates.bound.base(self._vectors))
        self._floor[is_zero & (self._floor <= 0)] = _NO_FLOOR
        reach = candidates.bound.reach(self._vectors) * (1 - candidates.scoring.slack)
        for query_mask, order in (~is_zero, eligible), (
            is_zero,
            np.arange(len(candidates.ids)),
        ):
            rows, start = np.flatnonzero(query_mask), 0
            while rows.size and start < len(order):
                stop = start + max(
                    min(start, _SCORES_PER_BATCH // len(rows)), _FIRST_BLOCK_ROWS
                )
                upper_bound = base[rows] + reach[rows] * candidates.radius[order[start]]
                rows = rows[upper_bound >= self._floor[rows]]
                self._nominate(rows, order[start:stop])
                start = stop
        return self._settle()

    def _nominate(self, rows: np.ndarray, block: np.ndarray) -> None:
        candidates = self._candidates
        approx_scores = self._coarse[rows] @ candidates.coarse[block].T
        meets_threshold = (
            approx_scores.max(axis=1) * self._scale[rows] >= self._floor[rows]
        )
        rows = rows[meets_threshold]
        scores = approx_scores[meets_threshold] * self._scale[rows, None]
        if self._places is not None:
            cosines = self._places[rows] @ candidates.places[block].T
            scores[cosines < np.cos(candidates.scoring.max_angle)] = -np.inf
        is_unset = (self._floor[rows] == _NO_FLOOR) & (self._needed[rows] <= len(block))
        if is_unset.any():
            kth = -self._needed[rows[is_unset]].max()
            self._raise_floor(
                rows[is_unset], np.partition(scores[is_unset], kth, axis=1)[:, kth]
            )

        row, column = np.divmod(
            np.flatnonzero(scores >= self._floor[rows, None]), len(block)
        )
        self._nominees.append(rows[row] * len(candidates.ids) + block[column])
        self._room -= len(row)
        if self._room < 0:
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """Rescore the shortlist, keep each query's top k and raise its threshold if it has k."""
        candidates = self._candidates
        decimals = self._candidates.scoring.decimals
        pairs = np.sort(np.concatenate(self._nominees))
        pairs = pairs[~np.isin(pairs, self._barred)]
        query_idx, candidate_idx = np.divmod(pairs, len(candidates.ids))
        score = np.empty(len(pairs))
        for batch in _batch_slices(len(pairs)):
            terms = (
                self._vectors[query_idx[batch]]
                * candidates.vectors[candidate_idx[batch]]
            )
            score[batch] = terms.sum(axis=1)
        ranking_score = score if decimals is None else score.round(decimals)
        order = np.lexsort((-ranking_score, query_idx))
        rank = (
            np.arange(len(pairs)) - np.searchsorted(query_idx, query_idx) + 1
        ).astype(np.int32)
        is_kth = rank == self._depth[query_idx]
        in_top_k = rank <= self._depth[query_idx]
        self._raise_floor(query_idx[is_kth], ranking_score[order[is_kth]])

        top_idx = order[in_top_k]
        self._nominees, self._room = [pairs[top_idx]], 2 * self._needed.sum()
        hits = {
            "score": score[top_idx],
            "merit": ranking_score[top_idx],
            "rank": rank[in_top_k],
        }
        return query_idx[top_idx], candidate_idx[top_idx], hits

    def _raise_floor(self, rows: np.ndarray, scores: np.ndarray) -> None:
        self._floor[rows] = np.maximum(self._floor[rows], scores - self._slack[rows])
