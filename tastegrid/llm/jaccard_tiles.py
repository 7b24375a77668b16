"""Verify the candidate pairs in a tile against their full n-gram sets."""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tastegrid.llm.batches import lengths_to_offsets
from tastegrid.llm.words import ngram_hashes

# Sentinel for a band in which a text is the only one in its bucket.
NO_BLOCK = -1

_NGRAMS_PER_CHUNK = 1024

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class TileVerifier:
    """Finds the links in a tile, which holds one or two blocks of a leader's followers.

    Each row has ``node``, ``copies``, ``text``, ``block``, nullable ``home`` and ``ceiling``, and
    ``leaders``, its bucket's leader in each band. A tile is keyed by ``leader``, ``low`` and
    ``high``. Links already implied by the upper bounds (``ceiling``) are omitted.
    """

    width: int
    threshold: Fraction

    def excess(self, distance: Counts, total_size: Counts) -> Counts:
        """Return a value that is at most 0 if two texts meet the similarity threshold.

        ``distance`` is the number of differing n-grams and ``total_size`` the sum of the set sizes.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return distance * (denominator + numerator) - total_size * (
            denominator - numerator
        )

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return one row per link, with nodes ``a`` and ``b`` and their ``similarity``."""
        a, b, similarity = self._links(tile)
        nodes = tile["node"].to_numpy()
        return pa.table({"a": nodes[a], "b": nodes[b], "similarity": similarity})

    def summary(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node``, its component ``root`` and ``links`` counting duplicates."""
        a, b, _ = self._links(tile)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        src = np.concatenate([a, b])
        dst = np.concatenate([b, a])
        links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        roots = np.arange(len(tile))
        while (roots[a] != roots[b]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        rows = np.flatnonzero(links)
        return pa.table(
            {"node": nodes[rows], "root": nodes[roots[rows]], "links": links[rows]}
        )

    def majority(self, texts: pa.Array) -> pa.Array:
        """Return a single list of the n-gram hashes found in most texts, and in at least two."""
        _, ngrams, hashes = _build_ngram_incidence(texts, self.width)
        majority_hashes = hashes[np.bincount(ngrams) > max(len(texts) // 2, 1)]
        return pa.ListArray.from_arrays([0, len(majority_hashes)], majority_hashes)

    def differences(self, texts: pa.Array, centre: pa.Array) -> list[pa.Array]:
        """Return each text's n-gram count, distance to ``centre`` and n-grams not in ``centre``.

        The distance is the size of the symmetric difference.
        """
        text_ids, ngrams, hashes = _build_ngram_incidence(texts, self.width)
        is_added = ~pc.is_in(hashes, centre).to_numpy(zero_copy_only=False)[ngrams]
        sizes = np.bincount(text_ids)
        added = np.bincount(text_ids[is_added], minlength=len(texts))
        missing = len(centre) - (sizes - added)
        added_hashes = hashes[ngrams[is_added]][
            np.argsort(text_ids[is_added], kind="stable")
        ]
        added_lists = pa.ListArray.from_arrays(lengths_to_offsets(added), added_hashes)
        return [pa.array(sizes), pa.array(missing + added), added_lists]

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = _pairs_to_verify(tile)
        if not len(a):
            return a, b, np.zeros(0)
        rows, (a, b) = _reindex_endpoints(len(tile), a, b)
        text_ids, ngrams, _ = _build_ngram_incidence(
            tile["text"].take(rows).combine_chunks(), self.width
        )
        sizes = np.bincount(text_ids)

        # A text can meet the threshold only if that fraction of its n-grams occurs in other texts.
        is_shared = np.bincount(ngrams)[ngrams] > 1
        num_unique = np.bincount(text_ids[~is_shared], minlength=len(rows))
        mask = (
            is_shared & (self.excess(num_unique, 2 * sizes - num_unique) <= 0)[text_ids]
        )
        overlap = _count_intersections(text_ids[mask], ngrams[mask], len(rows))[a, b]
        total_size = sizes[a] + sizes[b]
        is_linked = self.excess(total_size - 2 * overlap, total_size) <= 0
        return (
            rows[a[is_linked]],
            rows[b[is_linked]],
            (overlap / (total_size - overlap))[is_linked],
        )


def _reindex_endpoints(
    num_rows: int, *endpoints: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the rows used by any pair, and the endpoints remapped to indices into those rows."""
    present = np.zeros(num_rows, bool)
    for side in endpoints:
        present[side] = True
    new_indices = np.cumsum(present) - 1
    return np.flatnonzero(present), [new_indices[side] for side in endpoints]


def _build_ngram_incidence(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram id) pairs as two arrays, sorted by n-gram.

    Ids are assigned in order of first appearance, so the n-grams of similar texts are adjacent.
    The third array maps each id to its hash.
    """
    hashes, offsets = ngram_hashes(texts, width)
    encoded = pa.array(hashes).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    pairs = np.sort(
        ngram_ids * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    ngrams, text_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
    return text_ids, ngrams, encoded.dictionary.to_numpy().view(np.int64)


def _count_intersections(
    text_ids: np.ndarray, ngrams: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the n-grams shared by each pair of texts, using chunked incidence matrix products."""
    counts = np.zeros((num_texts, num_texts), np.int32)
    columns = np.cumsum(np.diff(ngrams, prepend=ngrams[:1]) > 0)
    splits = np.flatnonzero(np.diff(columns // _NGRAMS_PER_CHUNK)) + 1
    for chunk_text_ids, chunk_columns in zip(
        np.split(text_ids, splits), np.split(columns, splits)
    ):
        present, (chunk_rows,) = _reindex_endpoints(num_texts, chunk_text_ids)
        chunk = np.zeros((len(present), _NGRAMS_PER_CHUNK), np.float32)
        chunk[chunk_rows, chunk_columns % _NGRAMS_PER_CHUNK] = 1
        chunk = chunk[:, : np.max(chunk_columns % _NGRAMS_PER_CHUNK, initial=0) + 1]
        cells = np.ix_(present, present) if len(present) < num_texts else ...
        counts[cells] += (chunk @ chunk.T).astype(np.int32)
    return counts


def _pairs_to_verify(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the undecided row pairs whose first shared bucket has this tile's leader."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )

    def pairwise_equal(ids: np.ndarray) -> np.ndarray:
        # Narrow integer codes compare several times faster than the original ids.
        codes = np.unique(ids, return_inverse=True)[1].astype(
            np.min_scalar_type(len(tile))
        )
        return np.where(ids == NO_BLOCK, len(tile), codes)[left, None] == codes[right]

    group_ids, upper_bounds = (
        tile[name].fill_null(NO_BLOCK).to_numpy() for name in ("home", "ceiling")
    )
    undecided = ~(
        pairwise_equal(group_ids) & (upper_bounds[left, None] <= -upper_bounds[right])
    )
    if low == high:
        undecided = np.triu(undecided, 1)
    bands = (
        tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    )
    has_tile_leader = bands[:, left] == leader
    selected = np.zeros_like(undecided)
    for band_index, band in enumerate(bands):
        if not (has_tile_leader[band_index:].any() and undecided.any()):
            break
        collisions = undecided & pairwise_equal(band)
        selected[has_tile_leader[band_index]] |= collisions[has_tile_leader[band_index]]
        undecided ^= collisions
    a, b = np.nonzero(selected)
    return left[a], right[b]
