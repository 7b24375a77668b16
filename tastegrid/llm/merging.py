"""The byte-pair encoding (BPE) merge loop, vectorized over many pieces of text.

Pieces of similar length form the rows of a padded matrix. In each step, every row merges its
leftmost lowest-rank pair and shifts later tokens left. Finished rows are removed from the matrix.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from tastegrid.llm.words import HASH_MULTIPLIER

# Sentinel used as row padding and as the rank of any pair that cannot be merged.
NO_RANK = np.iinfo(np.int32).max

# Matrix widths for length bucketing. Each holds the pieces too long for the previous width.
WIDTHS = (1, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024, 4096)
_MATRIX_CELLS = 1 << 18


class PairTable:
    """Open-addressing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        splits = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left_ids, right_ids, merged = np.array(splits, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(splits) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int32)

        keys, slots = self._locate(left_ids, right_ids)
        while len(keys):
            is_free = self._ranks[slots] == NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            left_ids.astype(np.uint64) << np.uint64(32) | right_ids.astype(np.uint64)
        ).ravel()
        return keys, (keys * HASH_MULTIPLIER >> np.uint64(64 - self._bits)).astype(
            np.intp
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_RANK`` if it cannot be merged."""
        keys, slots = self._locate(left_ids, right_ids)
        result = self._ranks[slots]
        collisions = np.flatnonzero((result != NO_RANK) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._keys)
            result[collisions] = self._ranks[next_slots]
            collisions = collisions[
                (result[collisions] != NO_RANK)
                & (self._keys[next_slots] != keys[collisions])
            ]
        return result.reshape(left_ids.shape)


def merge_pieces(
    tokens: np.ndarray, bounds: np.ndarray, pair_table: PairTable
) -> np.ndarray:
    """Apply all merges within each piece delimited by ``bounds`` and return the merged tokens."""
    merged, lengths = tokens.copy(), np.diff(bounds)
    for prev_width, width in pairwise(WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        batch_size = _MATRIX_CELLS // width
        for pieces in (
            bucket[i : i + batch_size] for i in range(0, len(bucket), batch_size)
        ):
            columns = np.arange(-1, width + 1)
            is_token = (columns >= 0) & (columns < lengths[pieces, None])
            positions = (bounds[pieces, None] + columns)[is_token]
            matrix = np.full(is_token.shape, NO_RANK, np.int32)
            matrix[is_token] = tokens[positions]
            merged[positions] = _merge_rows(matrix, pair_table)[is_token]
    for piece in np.flatnonzero(lengths > WIDTHS[-1]):
        positions = slice(bounds[piece], bounds[piece + 1])
        merged[positions] = _merge_long(tokens[positions], pair_table)
    return merged[merged != NO_RANK]


def _merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge each row. Rows must be padded at both ends so that every token has two neighbours."""
    result = np.full_like(tokens, NO_RANK)
    active_rows = np.arange(len(tokens))
    ranks = pair_table.ranks(tokens[:, :-1], tokens[:, 1:])
    while len(active_rows):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(pos)), pos]
        if (done := min_ranks == NO_RANK).any():
            result[active_rows[done], : tokens.shape[1]] = tokens[done]
            active_rows, tokens, ranks, pos, min_ranks = (
                values[~done] for values in (active_rows, tokens, ranks, pos, min_ranks)
            )
        rows = np.arange(len(pos))
        shift_mask = np.arange(ranks.shape[1]) > pos[:, None]
        tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
        tokens[rows, pos] = min_ranks
        ranks[rows, pos - 1] = pair_table.ranks(tokens[rows, pos - 1], min_ranks)
        ranks[rows, pos] = pair_table.ranks(min_ranks, tokens[rows, pos + 1])
    return result


def _merge_long(piece: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Merge in the same order as ``_merge_rows``, using a heap to avoid its quadratic cost."""
    tokens = np.pad(piece, 1, constant_values=NO_RANK)
    ranks = pair_table.ranks(tokens[:-1], tokens[1:]).tolist()
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        tokens[pos], tokens[removed_pos], ranks[removed_pos] = rank, NO_RANK, NO_RANK
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        window = tokens[[prev_pos[pos], pos, next_pos[pos]]]
        for pair_pos, new_rank in zip(
            (prev_pos[pos], pos), pair_table.ranks(window[:2], window[1:]).tolist()
        ):
            ranks[pair_pos] = new_rank
            if new_rank != NO_RANK:
                heapq.heappush(heap, (new_rank, pair_pos))
    return tokens[1:-1]
