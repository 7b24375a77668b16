"""Pre-filter a large table by a set of keys without shuffling the table.

The keys are hashed into a Bloom filter, each setting a few bits of one 64-bit word. The filter has
one word per key, capped at ``Limit.SIEVE_WORDS`` so that it can always be broadcast. There are no
false negatives, but the false positive rate grows as the filter fills up, so it must be followed
by an exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.limits import Limit
from tastegrid.operators.skew_join import align_key_types

# Offsets of the 6-bit hash fields that select a key's bit positions. The low bits select the word.
_HASH_SHIFTS = (46, 52, 58)
# Words packed into each broadcast row, since per-row overhead is several times the size of a word.
_WORDS_PER_ROW = 16


def _word_and_bits(key_cols: Sequence[str], num_words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_SHIFTS
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.pmod(key_hash, num_words), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def flag_possible_matches(
    df: DataFrame, keys: DataFrame, flag_col: str, num_keys: int | None = None
) -> DataFrame:
    """Add ``flag_col``, false only for rows that match no row of ``keys`` on all its columns.

    Args:
        num_keys: the row count of ``keys``, if known. Otherwise an extra scan computes it.
    """
    keys = align_key_types(keys, df, keys.columns)
    num_keys = keys.count() if num_keys is None else num_keys
    num_words = min(max(num_keys, 1), Limit.SIEVE_WORDS.of(df.sparkSession))
    word_idx, mask = _word_and_bits(keys.columns, num_words)
    row_idx = (word_idx / _WORDS_PER_ROW).cast("long")
    slot = (word_idx % _WORDS_PER_ROW).cast("int")

    row_col = unique_column_name(df, "row")
    words_col = unique_column_name(df, "bits")
    key_masks = keys.select(row_idx, slot, mask).toDF(row_col, "slot", "bits")
    words = (
        F.bit_or(F.when(F.col("slot") == n, F.col("bits")))
        for n in range(_WORDS_PER_ROW)
    )
    bloom_filter = key_masks.groupBy(row_col).agg(F.array(*words).alias(words_col))
    return (
        df.join(F.broadcast(bloom_filter), row_idx == F.col(row_col), "left")
        .withColumn(
            flag_col, F.zeroifnull(F.col(words_col)[slot]).bitwiseAND(mask) == mask
        )
        .drop(row_col, words_col)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of ``keys`` and rows that definitely do not."""
    flag_col = unique_column_name(df, "possible")
    flagged = flag_possible_matches(df, keys, flag_col, num_keys)
    return flagged.filter(F.col(flag_col)).drop(flag_col), flagged.filter(
        ~F.col(flag_col)
    ).drop(flag_col)
