"""Exact set membership without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third holds the second's false positives from the members, and so on until a level has
none. The cascade is exact for every key in that universe, and its size grows only with the member
count and the logarithm of the universe size. Building and probing use only built-in functions.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.sources.scratch import materialize

# False positive rate after the first level. Lower rates need more bits, but fewer levels and jobs.
_ERROR_RATE = 1 / 256
_MIN_WORDS = 4


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level of ``words`` 64-bit words, in which each key sets ``hashes`` bits."""

    seed: int
    hashes: int
    words: int
    bits: bytes = b""

    @classmethod
    def sized(cls, capacity: int, error_rate: float, seed: int = 0) -> "BloomFilter":
        """Create an empty filter sized for ``capacity`` keys at the given false positive rate."""
        hashes = math.ceil(-math.log2(error_rate))
        return cls(
            seed,
            hashes,
            max(math.ceil(capacity * hashes / math.log(2) / 64), _MIN_WORDS),
        )

    def filled(self, keys: DataFrame) -> "BloomFilter":
        """Return a copy populated from the ``key`` column. Only the bitmap words are collected."""
        position = self._position(F.col("key"), F.col("draw"))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (position % 64).cast("int")
        )
        probes = keys.select("key", F.explode(self._draws()).alias("draw"))
        bits = bytearray(8 * self.words)
        for word, value in (
            probes.groupBy(F.shiftright(position, 6)).agg(F.bit_or(mask)).collect()
        ):
            bits[8 * word : 8 * word + 8] = value.to_bytes(8, "little", signed=True)
        return replace(self, bits=bytes(bits))

    def accepts(self, key: Column) -> Column:
        """Return whether all of the key's bits are set, short-circuiting on the first unset bit."""

        def is_set(hash_index: Column) -> Column:
            position = self._position(key, hash_index)
            byte = F.substr(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, F.lit(1)
            )
            return (
                F.getbit(
                    F.ascii(F.decode(byte, "ISO-8859-1")), (position % 8).cast("int")
                )
                == 1
            )

        return F.forall(self._draws(), is_set)

    def _draws(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _position(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), hash_index, key), 64 * self.words)


def build_first_level(num_members: int, universe_size: int) -> BloomFilter:
    """Create the largest level, sized to give fewer false positives than there are members."""
    return BloomFilter.sized(
        num_members, min(_ERROR_RATE, max(num_members, 1) / max(universe_size, 1) / 2)
    )


@dataclass(frozen=True)
class FilterCascade:
    """Bloom filter levels that alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "FilterCascade":
        """Build a cascade in one pass over the universe.

        Args:
            members, universe: DataFrames with one non-null column, ``key``. Duplicates are allowed.
            universe_size: approximate universe row count. Affects filter size, not correctness.
        """
        levels = [build_first_level(members.count(), universe_size).filled(members)]
        accepted = universe.filter(levels[0].accepts(F.col("key")))
        tagged = accepted.select("key", F.lit(False)).union(
            members.select("key", F.lit(True))
        )
        flags = (
            tagged.toDF("key", "listed")
            .groupBy("key")
            .agg(F.bool_or("listed").alias("listed"))
        )
        false_positives = materialize(
            flags.filter(~F.col("listed")).select("key"), "level"
        )
        probe_keys = members
        while num_keys := false_positives.count():
            levels.append(
                BloomFilter.sized(num_keys, _ERROR_RATE, len(levels)).filled(
                    false_positives
                )
            )
            accepted = probe_keys.filter(levels[-1].accepts(F.col("key")))
            false_positives, probe_keys = (
                materialize(accepted, "level"),
                false_positives,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member
