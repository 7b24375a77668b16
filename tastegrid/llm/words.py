"""Tokenize batches of texts into word id arrays and hash their n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tastegrid.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    isin_bytes,
)

WHITE_SPACE = b" \t\n\v\f\r"

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: the distinct words, as a binary array.
        ids: each word's index in the vocabulary.
        bounds: word offsets; text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]``, exclusive.
        starts, ends: each word's byte offsets in the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts on runs of ASCII ``separators``. A null text has no words."""
        data, byte_offsets = flatten_bytes(texts)
        is_word_byte = ~isin_bytes(data, separators)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        words = to_binary_array(
            data[is_word_byte], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, byte_offsets)
        return cls(words.dictionary, words.indices.to_numpy(), bounds, starts, ends)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each sliding window of ``width`` words within a text."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + num_windows]
        combined *= HASH_MULTIPLIER
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:num_windows]
    window_starts = np.flatnonzero(np.arange(width, num_windows + width) <= text_ends)
    return combined[window_starts], window_starts


def ngram_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes, including duplicates, and each text's offsets into them.

    A text with fewer than ``width`` words, even an empty one, is padded to exactly one n-gram.
    """
    words = Words.of(texts)
    pad_counts = np.maximum(width - words.counts(), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_counts), HASH_MULTIPLIER
    )
    lengths = words.counts() + pad_counts
    return window_hashes(padded, lengths_to_offsets(lengths), width)[
        0
    ], lengths_to_offsets(lengths - width + 1)
