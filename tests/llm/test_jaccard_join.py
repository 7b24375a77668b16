"""Tests that the Jaccard join matches an all-pairs comparison, regardless of bucket tiling."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import jaccard_join
from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.minhash import Banding
from tastegrid.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, rows_of


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {
        hash(tuple(words[start : start + 5])) for start in range(max(len(words) - 4, 1))
    }


def brute_force_edges(texts, threshold=0.8):
    edges = []
    for (a, left), (b, right) in combinations(enumerate(map(shingles, texts)), 2):
        overlap = len(left & right)
        if (similarity := overlap / (len(left) + len(right) - overlap)) >= threshold:
            edges.append((a, b, similarity))
    return edges


def reference_clusters(texts, threshold=0.8):
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b, _ in brute_force_edges(texts, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
        degrees[a] += 1
        degrees[b] += 1
    return list(zip(range(len(texts)), labels, degrees))


@pytest.fixture(scope="module")
def texts():
    variants = [
        replace_random_words(generate_text(150, 1), 1 + n % 4, n) for n in range(60)
    ]
    variants += [
        replace_random_words(generate_text(500, 5), 1 + n % 7, n) for n in range(60)
    ]
    unique_words = [f"w{n}" for n in range(400)]
    chain = [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 8)]
    threshold_cases = [" ".join(unique_words[350 : 350 + n]) for n in (44, 36, 35)]
    long_text = generate_text(60_000, 2)
    shared_prefix_texts = [
        f"{generate_text(60, 3)} {generate_text(20, seed)}" for seed in range(100, 130)
    ]
    duplicates = [variants[0]] * 40 + [generate_text(30, 4)] * 3 + ["two words"]
    others = [long_text, replace_random_words(long_text, 500, 1), *threshold_cases]
    return [
        *chain[::-1],
        *variants,
        *EDGE_CASE_TEXTS,
        *shared_prefix_texts,
        *duplicates,
        *others,
    ]


@pytest.fixture
def seated(monkeypatch):
    """Capture the rows assigned to tiles, as one DataFrame per verification pass."""
    captured, original = [], jaccard_join.seats
    monkeypatch.setattr(
        jaccard_join,
        "seats",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9, max_hashes=64)
    assert (
        banding.recall(0.8)
        >= 0.9
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )

    def compute_buckets(word_ids):
        texts = [" ".join(f"{pair}-{n}" for n in word_ids) for pair in range(4_000)]
        return np.array(banding.buckets_of(pa.array(texts), 1).to_pylist())

    observed_recall = (
        (compute_buckets(range(45)) == compute_buckets(range(5, 50))).any(axis=1).mean()
    )
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.99, max_hashes=8)


@pytest.mark.parametrize(("session", "block_texts"), [("spark", 1_000), ("huge", 7)])
def test_pairs_clusters_and_representatives_match_brute_force(
    request, texts, session, block_texts
):
    join = JaccardJoin(
        documents(request.getfixturevalue(session), texts), block_texts=block_texts
    )
    expected = reference_clusters(texts)
    assert_same_rows(join.classes(), expected)
    assert_same_rows(
        join.representatives(), {(label, texts[label]) for _, label, _ in expected}
    )

    filled = [text or "" for text in texts]
    first_ids = {filled.index(text) for text in filled}
    assert_same_rows(
        join.pairs(),
        [edge for edge in brute_force_edges(texts) if {*edge[:2]} <= first_ids],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, seated):
    template = generate_text(400, 1)
    texts = [f"{template} page {n}" for n in range(500)] * 2
    texts += [
        replace_random_words(template, edits, seed)
        for seed, edits in enumerate([*range(1, 12)] * 2)
    ]
    join = JaccardJoin(documents(spark, texts), block_texts=20)
    assert_same_rows(join.classes(), reference_clusters(texts))
    assert seated[0].count() < 500 * (500 / 20) / 4


def test_texts_that_only_share_a_template_are_not_compared(spark, seated):
    texts = [
        f"{generate_text(150, 1)} {generate_text(50, seed)}" for seed in range(2, 402)
    ]
    texts += [
        replace_random_words(text, 1 + n % 6, n) for n, text in enumerate(texts[:12])
    ]
    expected = reference_clusters(texts)
    assert_same_rows(
        JaccardJoin(documents(spark, texts), block_texts=20).classes(), expected
    )
    assert any(degree for *_, degree in expected)
    assert seated[0].count() < len(texts)


@pytest.mark.parametrize(("own_words", "classes"), [(15, 1), (30, 400)])
def test_templated_texts_with_short_suffixes_skip_comparison(
    spark, seated, own_words, classes
):
    texts = [
        f"{generate_text(170, 1)} {generate_text(own_words, seed)}"
        for seed in range(2, 402)
    ]
    expected = reference_clusters(texts)
    assert_same_rows(
        JaccardJoin(documents(spark, texts), block_texts=5).classes(), expected
    )
    assert len({label for _, label, _ in expected}) == classes
    assert seated[0].count() < len(texts)


@pytest.mark.parametrize("threshold", [0.8, 2 / 3])
def test_templated_texts_above_and_below_threshold(spark, threshold):
    texts = [
        f"{generate_text(100, 1)} {generate_text(seed % 45, seed)}"
        for seed in range(2, 302)
    ]
    texts += [replace_random_words(text, n % 3, n) for n, text in enumerate(texts[:45])]
    join = JaccardJoin(documents(spark, texts), threshold, block_texts=10)
    expected = reference_clusters(texts, threshold)
    assert_same_rows(join.classes(), expected)
    assert_same_rows(
        join.representatives(), {(label, texts[label]) for _, label, _ in expected}
    )


def test_deduplicating_sparse_cluster_needs_only_edges_to_its_centre(spark, seated):
    texts = [
        replace_random_words(generate_text(300, 2), 5, seed) for seed in range(800)
    ]
    texts += [
        replace_random_words(generate_text(300, 2), edits, edits)
        for edits in (0, 8, 9, 10)
    ]
    deduplicated = JaccardJoin(documents(spark, texts), block_texts=5).representatives()
    assert_same_rows(
        deduplicated,
        {(label, texts[label]) for _, label, _ in reference_clusters(texts)},
    )
    assert seated[0].count() < len(texts) * 15


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    a, b, c = (generate_text(40, seed) for seed in range(3))
    rows = [(None, a), (7, a), (7, a), (7, b), (None, c)]
    extra_columns = (
        "id",
        "row",
        "first",
        "fingerprint",
        "_fingerprint_0",
        "_word",
        "_possible",
    )
    join = JaccardJoin(
        with_extra_columns(
            create_df(spark, "doc_id long, text string", rows), *extra_columns
        )
    )
    expected_clusters = [(None, 7, 2), (7, 7, 2), (7, 7, 2), (7, 7, 0), (None, None, 0)]
    assert_same_rows(join.classes(), expected_clusters)
    expected_representatives = [
        (*row, *["extra"] * len(extra_columns)) for row in rows[2:]
    ]
    assert_same_rows(join.representatives(), expected_representatives)


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        rows_of(join.classes())
        == rows_of(join.pairs())
        == collect_sorted(join.representatives())
        == []
    )


def test_near_duplicates_match_reference_on_sample_data(spark, sample):
    texts = [doc["text"] for doc in read_rows(sample, "documents")]
    assert_same_rows(near_duplicates(spark, sample), reference_clusters(texts))
