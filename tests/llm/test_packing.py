"""Sequence packing assigns every token exactly one position and fills each bin optimally."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm.bin_slack import find_best_fill, plan_bins
from tastegrid.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tastegrid.llm.queries import TOKENIZER_FILE, packed_sequences
from tastegrid.llm.tokenizer import Encoder, tokenize
from tastegrid.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df

LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 20), st.integers(0, 4), max_size=5
)


def make_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_chunks(ids, capacity):
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def assemble_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((row["length"] for row in chunks), initial=0)
        assert [row["offset"] for row in chunks] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 40))
def test_best_fill_matches_brute_force(length_counts, capacity):
    choices = product(*(range(count + 1) for count in length_counts.values()))
    totals = (
        sum(n * length for n, length in zip(choice, length_counts))
        for choice in choices
    )
    fill = find_best_fill(length_counts, capacity)
    assert fill <= Counter(length_counts)
    assert sum(fill.elements()) == max(total for total in totals if total <= capacity)


@given(LENGTH_COUNTS_STRATEGY, st.sampled_from([1, 10**9]))
def test_bin_plan_assigns_each_item_exactly_once(length_counts, scale):
    counts = {length: count * scale for length, count in length_counts.items()}
    assigned = Counter()
    for items, num_bins in plan_bins(counts, 20):
        assert sum(length * count for length, count in items.items()) <= 20
        assigned.update({length: count * num_bins for length, count in items.items()})
    assert assigned == +Counter(counts)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert sum(num_bins for _, num_bins in plan_bins({3: 2, 2: 4}, 7)) == 2


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizers(request):
    return Encoder(resolve_tokenizer_path(request.param)), make_reference_tokenizer(
        request.param
    )


@settings(deadline=None)
@given(
    st.lists(st.text(" \n\t\xa0\u2003\x85\x1c'sltaZ09.é日🙂", max_size=30), max_size=6)
)
def test_token_ids_match_reference_tokenizer(tokenizers, texts):
    encoder, reference_encode = tokenizers
    texts = [*texts, *EDGE_CASE_TEXTS]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        packed(reference_encode(t)) for t in texts
    ]


def test_sequences_preserve_all_document_tokens(either_session):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (14, 15, 16, 31, 32)),
        generate_text(3_000, 1),
        *["hot"] * 50,
    ]
    docs = with_extra_columns(
        documents(either_session, texts), "length", "offset", "_place_0"
    )
    chunks = chunk_documents(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILE)).drop("text"), 16, 2
    )
    packed_df = pack_chunks(chunks, 16)
    rows = collect_sorted(packed_df)
    reference_encode = make_reference_tokenizer(TOKENIZER_FILE)
    assert sorted(
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows
    ) == [
        (doc_id, chunk_index, start, packed(ids))
        for doc_id, text in enumerate(texts)
        for chunk_index, (start, ids) in enumerate(
            reference_chunks([*reference_encode(text), 2], 16)
        )
    ]
    assert {row["_place_0"] for row in rows} == {"extra"}
    sequences = assemble_contiguous_sequences(rows, 16)
    assert [
        row["ids"]
        for row in collect_sorted(assemble_sequences(packed_df), "sequence_id")
    ] == [
        b"".join(row["ids"] for row in sequences[sequence_id])
        for sequence_id in sorted(sequences)
    ]


def test_packing_handles_nulls_duplicates_empty_input_and_oversized_chunks(spark):
    rows = [(1, 0, 3), (1, 0, 3), (None, 0, 2), (2, 0, None), (3, 0, 0)]
    chunks = create_df(spark, "doc_id long, piece int, length long", rows)
    packed_rows = collect_sorted(pack_chunks(chunks, 8))
    assert [row["doc_id"] for row in packed_rows if row["sequence_id"] is None] == [
        2,
        3,
    ]
    assert (
        len(
            assemble_contiguous_sequences(
                [row for row in packed_rows if row["length"]], 8
            )[0]
        )
        == 3
    )
    assert pack_chunks(chunks.limit(0), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks, 2)


def test_packing_is_independent_of_partitioning(spark):
    chunks = create_df(
        spark, "doc_id long, piece int, length int", [(n, 0, n % 7) for n in range(99)]
    )
    assert collect_sorted(pack_chunks(chunks.coalesce(1), 10)) == collect_sorted(
        pack_chunks(chunks.repartition(7), 10)
    )


def test_sample_sequence_count_is_near_lower_bound(spark, sample):
    rows = collect_sorted(packed_sequences(spark, sample))
    reference_encode = make_reference_tokenizer(TOKENIZER_FILE)
    assert sorted(tuple(row.values())[:5] for row in rows) == [
        (doc["doc_id"], chunk_index, start, len(ids), zlib.crc32(packed(ids)))
        for doc in read_rows(sample, "documents")
        for chunk_index, (start, ids) in enumerate(
            reference_chunks([*reference_encode(doc["text"]), 2], 1024)
        )
    ]
    lengths = [row["length"] for row in rows]
    lower_bound = max(
        math.ceil(sum(lengths) / 1024), sum(length > 512 for length in lengths)
    )
    assert len(assemble_contiguous_sequences(rows, 1024)) <= 1.002 * lower_bound
