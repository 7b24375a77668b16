"""MinHash signatures of word n-grams, split into bands for locality-sensitive hashing (LSH).

Two texts match on a given signature value with probability equal to their Jaccard similarity
``s``. They share at least one of ``b`` bands of ``r`` values with probability 1 - (1 - s^r)^b.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tastegrid.llm.batches import map_values
from tastegrid.llm.words import HASH_MULTIPLIER, ngram_hashes


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of ``bands`` bands with ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> "Banding":
        """Return a banding that finds pairs at ``threshold`` with at least the given ``recall``.

        Chooses the longest bands possible within ``max_hashes`` to minimize false positives.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                miss_prob = 1 - threshold**rows
                return cls(
                    math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, text: Column, ngram_size: int) -> Column:
        """Return a 64-bit hash of each band and its index, for n-grams of ``ngram_size`` words."""
        return map_values(
            lambda texts: self.buckets_of(texts, ngram_size), text, "array<long>"
        )

    def buckets_of(self, texts: pa.Array, ngram_size: int) -> pa.Array:
        """Compute ``buckets`` for an Arrow array of texts."""
        hashes, bounds = ngram_hashes(texts, ngram_size)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64)[:, None], len(texts))
        for hash_index in range(self.bands * self.rows):
            # Multiplying by an odd number permutes the 32-bit values.
            np.multiply(
                values,
                np.uint32(xxhash.xxh32_intdigest(b"", hash_index) | 1),
                out=permuted,
            )
            bucket = buckets[hash_index // self.rows]
            bucket *= HASH_MULTIPLIER
            bucket += np.minimum.reduceat(permuted, bounds[:-1])
        return pa.FixedSizeListArray.from_arrays(
            buckets.T.ravel().view(np.int64), self.bands
        )
