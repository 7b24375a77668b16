"""Tests that byte-level BPE matches tiktoken's token ids and decodes them to the original text."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm import bpe, tokens
from tastegrid.llm.merging import WIDTHS
from tastegrid.llm.queries import RANK_FILE, bpe_round_trip
from tastegrid.llm.tokens import resolve_tokenizer_path, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\xa0\u2003\x85\x1c'sltaZ09.é日🙂", max_size=30
)


def load_ranks(name):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def encode_texts(vocabulary, texts):
    return vocabulary.encode(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def expected():
    return make_reference_encoder(load_ranks(RANK_FILE))


@settings(max_examples=200, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), max_size=6))
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected, texts):
    assert encode_texts(vocabulary, texts) == list(map(expected, texts))


def test_pretokenization_matches_tiktoken_across_unicode_characters(expected):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"\n\n{character}'s" for character in characters]
    actual = encode_texts(bpe.Vocabulary(load_ranks(RANK_FILE)), texts)
    assert [text for text, ids in zip(texts, actual) if ids != expected(text)] == []


def test_encodes_pieces_at_and_above_each_matrix_width(vocabulary, expected):
    rng = random.Random(3)
    sizes = [width + offset for width in WIDTHS for offset in (0, 1)] + [20_000]
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in sizes
        for letters in ("a", "ethna", "=-")
    ]
    assert encode_texts(vocabulary, texts) == list(map(expected, texts))


def test_encoding_matches_tiktoken_with_random_merge_ranks():
    rng = random.Random(4)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)}
    )
    ranked_tokens = [bytes([value]) for value in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    ranks = {token: 2 * index for index, token in enumerate(ranked_tokens)}
    texts = ["".join(rng.choices("abc", k=n)) for n in [*range(30)] * 20 + [5_000]]
    assert encode_texts(bpe.Vocabulary(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    ranks = load_ranks("byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.Vocabulary(ranks)
    expected = make_reference_encoder(ranks)
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS, generate_text(3_000, seed)]
        assert encode_texts(vocabulary, texts) == list(map(expected, texts))


def test_round_trip_preserves_edge_case_long_and_duplicate_texts(
    spark, vocabulary, expected
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(900_000, 1)]
    docs = with_extra_columns(documents(spark, texts), "ids", "decoded", "_fields_0")
    rows = collect_sorted(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [row["ids"] for row in rows] == list(map(expected, texts))
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert collect_sorted(bpe.round_trip(docs, vocabulary)) == rows
    assert bpe.round_trip(docs.limit(0), vocabulary).isEmpty()


def test_handles_invalid_utf8_unknown_ids_and_null_ids(spark, vocabulary):
    # Deliberately invalid input: non-UTF-8 text and an out-of-vocabulary token id.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert bpe.round_trip(invalid_df, vocabulary).first().decoded == "a\ufffd".encode()
    ids = np.array([64, 4_000_000_000], "<u4").tobytes()
    rows = create_df(spark, "doc_id long, ids binary", [(0, ids), (1, None)])
    rows = collect_sorted(
        bpe.decode(rows, vocabulary).withColumn("ids", unpack_ids("ids"))
    )
    assert [row["decoded"] for row in rows] == ["a\ufffd".encode(), b""]
    assert [row["ids"] for row in rows] == [[64, 4_000_000_000], []]


def test_round_trip_matches_reference_on_sample_data(spark, sample, expected):
    docs = read_rows(sample, "documents")
    for row, doc in zip(
        collect_sorted(bpe_round_trip(spark, sample)), docs, strict=True
    ):
        ids = expected(doc["text"])
        assert row["n_tokens"] == len(ids) // 4
        assert row["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
