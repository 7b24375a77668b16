"""Byte-level BPE encoding and decoding using a rank table, without special tokens."""

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tastegrid.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_values,
    broadcast_with_code,
)
from tastegrid.llm.columns import with_struct_fields
from tastegrid.llm.merging import NO_RANK, PairTable, merge_pieces
from tastegrid.llm.tokens import ID_TYPE, WordCache, flatten_ids

# Pre-tokenization regex that splits text into independently encoded pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        byte_tokens = [bytes([value]) for value in range(256)]
        if missing := [token for token in byte_tokens if token not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every byte, but lacks {missing[0]!r}"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[token] for token in byte_tokens], np.int32)
        self._pairs = PairTable(ranks)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._words.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to bytes."""
        ids, row_offsets = flatten_ids(packed_ids)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= len(self._tokens)))
        data, token_offsets = flatten_bytes(tokens.fill_null(_REPLACEMENT))
        return to_binary_array(data, token_offsets[row_offsets])

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_lines, np.diff(flatten_bytes(self._tokens)[1]))

    def _encode_lines(self, lines: list[str]) -> np.ndarray:
        # This engine matches the same Unicode letters as tiktoken; the regex module adds newer ones.
        split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        pieces = pa.array(
            [piece for line in lines for piece, _ in split(line)], pa.large_binary()
        )
        data, offsets = flatten_bytes(pieces)
        token_ids = self._byte_ids[data]

        # A piece already in the vocabulary maps directly to its id, even if merges cannot reach it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(NO_RANK).to_numpy()
        in_vocab = piece_ids != NO_RANK
        token_ids[np.repeat(in_vocab, np.diff(offsets))] = NO_RANK
        token_ids[offsets[:-1][in_vocab]] = piece_ids[in_vocab]
        return merge_pieces(token_ids, offsets, self._pairs).astype(ID_TYPE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add or replace ``output_col`` with the packed token ids of each full text, without a shuffle.

    Null and empty texts produce no ids, special tokens are treated as plain text, and invalid UTF-8
    is replaced with U+FFFD. Duplicate rows are preserved. The fixed-size vocabulary is broadcast.
    """
    vocab_bc = broadcast_with_code(docs.sparkSession, vocabulary)
    ids = map_values(
        lambda texts: vocab_bc.value.encode(texts),
        F.make_valid_utf8(text_col),
        "binary",
    )
    return docs.withColumn(output_col, ids)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with the bytes decoded from packed token ids.

    Cast the result to string to get text. Null decodes to empty bytes, and an out-of-vocabulary id
    decodes to U+FFFD.
    """
    vocab_bc = broadcast_with_code(df.sparkSession, vocabulary)
    decoded = map_values(
        lambda packed_ids: vocab_bc.value.decode(packed_ids), F.col(ids_col), "binary"
    )
    return df.withColumn(output_col, decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, adding or replacing ``ids`` and ``decoded``."""
    vocab_bc = broadcast_with_code(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocab_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocab_bc.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_values(
        encode_and_decode, F.make_valid_utf8(text_col), "ids binary, decoded binary"
    )
    return with_struct_fields(docs, result)
