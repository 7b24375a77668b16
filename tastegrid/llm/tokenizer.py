"""Tokenization using a ``tokenizers`` JSON file."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegrid.llm.batches import map_values, broadcast_with_code
from tastegrid.llm.tokens import ID_TYPE, WordCache


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, for which ``WordCache`` is exact."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in config["added_tokens"])
    )


class Encoder:
    """Holds the tokenizer's JSON for serialization and builds it lazily, once per worker."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _is_plain_byte_bpe(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if self._by_words:
            return self._words.encode(texts)
        packed = (
            self._encode_lines([text or ""]).tobytes() for text in texts.to_pylist()
        )
        return pa.array(packed, pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        vocab = self._tokenizer.get_vocab()
        token_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        token_sizes[list(vocab.values())] = [len(token) for token in vocab]
        return WordCache(self._encode_lines, token_sizes)

    def _encode_lines(self, lines: list[str]) -> np.ndarray:
        # One line per call, as the library would parallelize a batch on cores used by other tasks.
        encode = self._tokenizer.encode_batch_fast
        encoded = (encode([line], add_special_tokens=False)[0].ids for line in lines)
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE)


def tokenize(
    docs: DataFrame, path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add or replace ``output_col`` with packed token ids, without truncation or special tokens.

    Null and empty texts get no ids, special token strings are treated as ordinary text, and invalid
    UTF-8 is read as U+FFFD. The file is read on the driver and broadcast, so executors do not need
    access to it.
    """
    encoder_bc = broadcast_with_code(docs.sparkSession, Encoder(path))
    ids = map_values(
        lambda texts: encoder_bc.value.encode(texts),
        F.make_valid_utf8(text_col),
        "binary",
    )
    return docs.withColumn(output_col, ids)
