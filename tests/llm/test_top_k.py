"""Top-k search matches brute force and prunes candidates by norm and by coordinates."""

import math

import numpy as np
import pytest

from tastegrid.catalog import get_reference_sql
from tastegrid.llm.norm_buckets import NO_ID, TopKBuffer, Vectors, search
from tastegrid.llm.queries import best_matches
from tastegrid.llm.top_k import top_inner_products
from tests.llm.corpus import run_sql, with_extra_columns
from tests.support import assert_same_rows, create_df, rows_of


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scored = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda hit: (-hit[0], hit[1]))[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def make_integer_vectors(kind, count):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(count, 6))
    values = {
        "varied lengths": 30 * normal * rng.lognormal(0, 1.5, (count, 1)),
        "equal lengths": 1000 * normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "ties": rng.integers(-1, 2, (count, 3)),
        "a third copies": np.where(np.arange(count)[:, None] % 3, 9 * normal, 20),
        "beyond doubles": 3e8 + 3 * normal,
    }[kind]
    return values.astype(np.int64)


KINDS = {
    "varied lengths": 0.1,
    "equal lengths": 0.3,
    "ties": 1,
    "a third copies": 1,
    "beyond doubles": 1,
}


@pytest.mark.parametrize(("kind", "most_verified"), KINDS.items())
def test_single_task_search_is_exact_and_prunes_candidates(kind, most_verified):
    values = make_integer_vectors(kind, 12_000)
    candidates = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    queries = candidates[::40]
    top_k = TopKBuffer(5, np.full(len(queries), -NO_ID), np.full(len(queries), NO_ID))
    num_verified = search(queries, candidates, top_k, skip_own=False)
    scores = queries.values @ values.T
    assert (top_k.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert (top_k.scores == np.take_along_axis(scores, top_k.ids, axis=1)).all()
    assert num_verified <= most_verified * scores.size


@pytest.mark.parametrize("kind", KINDS)
@pytest.mark.parametrize("shard_rows", [5, 70])
def test_sharded_search_matches_brute_force(spark, kind, shard_rows):
    rows = list(enumerate(make_integer_vectors(kind, 200).tolist(), -20))
    vectors = create_df(spark, "vec_id long, embedding array<long>", rows)
    result = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, 7, shard_rows=shard_rows
    )
    assert_same_rows(result, brute_force_top_k(rows[::10], rows, 7))


def test_handles_edge_case_vectors_duplicates_and_empty_input(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-1.5]), (3, [0.0, 0.0]), (4, [0.5, 0.5, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [*valid_rows, *valid_rows, (1, [0.0, 7.0]), *invalid_rows]
    vectors = with_extra_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows), "id", "norm"
    )
    assert_same_rows(
        top_inner_products(vectors, vectors, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )
    assert top_inner_products(vectors.limit(0), vectors, 3).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0), 3).isEmpty()


def test_sample_results_match_reference_sql(spark, sample):
    assert_same_rows(
        best_matches(spark, sample),
        rows_of(run_sql(get_reference_sql(best_matches), sample)),
    )
