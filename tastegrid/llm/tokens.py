"""Packed token id columns and a per-word cache for byte-level tokenizers.

Ids are stored in a binary column, four little-endian bytes each. Training loaders memory-map this
layout, and Spark can slice, concatenate and hash it without decoding individual ids.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    isin_bytes,
    map_values,
)
from tastegrid.llm.columns import int_div
from tastegrid.llm.words import WHITE_SPACE

ID_TYPE = np.dtype("<u4")

# ASCII control characters and space, plus the UTF-8 lead bytes of all other whitespace.
_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORDS_PER_LINE = 1_000
_CACHED_WORDS = 200_000


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file; the directory defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def token_count(ids: str | Column) -> Column:
    """Return the number of tokens per row in a column of packed ids."""
    return int_div(F.octet_length(ids), ID_TYPE.itemsize)


def unpack_ids(ids: str) -> Column:
    """Convert packed ids to an array of integers; null gives an empty array."""

    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = flatten_ids(packed)
        return pa.LargeListArray.from_arrays(offsets, values)

    return map_values(unpack, F.col(ids), "array<long>")


def flatten_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of all rows as one flat array, along with the row offsets."""
    data, offsets = flatten_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError(f"packed ids must have {ID_TYPE.itemsize} bytes each")
    return data.copy().view(ID_TYPE), offsets // ID_TYPE.itemsize


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark whitespace directly before a word in the same text, which always starts a pre-token."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = isin_bytes(data[:-1], WHITE_SPACE) & ~isin_bytes(
        data[1:], _SPACE_LEAD_BYTES
    )
    is_start[offsets - 1] = False
    return is_start


class WordCache:
    """Encodes texts word by word, tokenizing each distinct word only once.

    This is exact for the standard split pattern of byte-level tokenizers, where the last whitespace
    character before a word always starts a pre-token. The first words seen are cached across
    batches, up to a fixed limit; in practice these include the most frequent words.

    Args:
        encode: returns the concatenated token ids of a list of texts.
        token_sizes: the byte length of each token, indexed by id.
    """

    def __init__(
        self, encode: Callable[[list[str]], np.ndarray], token_sizes: np.ndarray
    ) -> None:
        self._encode = encode
        self._token_sizes = token_sizes
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, treating null as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_start = _word_starts(data, text_offsets)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)

        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._words, self._ids = words.dictionary[:_CACHED_WORDS], ids[:_CACHED_WORDS]

        packed, id_offsets = flatten_bytes(ids.take(words.indices[n_cached:]))
        return to_binary_array(
            packed, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Join words into lines to reduce tokenizer calls, then split the ids by byte length."""
        data, offsets = flatten_bytes(words)
        is_line_start = ~_word_starts(data, offsets)[offsets]
        is_line_start[::_WORDS_PER_LINE] = True
        ids = self._encode(
            to_binary_array(data, offsets[is_line_start])
            .cast(pa.large_string())
            .to_pylist()
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
        )
