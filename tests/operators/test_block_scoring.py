import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.operators.block_scoring import Candidates, ScoreBound, Scoring
from tests import brute_force
from tests.support import rows_of

# Vector distributions: standard normal, large mean, widely varying norms, many ties, constant.
DISTRIBUTIONS = [
    lambda rng, size: rng.normal(size=size),
    lambda rng, size: rng.normal(100, 0.01, size),
    lambda rng, size: rng.normal(size=size) * 10.0 ** rng.integers(-9, 9, (size[0], 1)),
    lambda rng, size: rng.integers(-1, 2, size),
    lambda rng, size: np.ones(size),
]


@st.composite
def searches(draw):
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    rank = draw(st.integers(1, 12))
    num_candidates = draw(st.sampled_from([1, 7, 300, 1500]))
    queries, candidates = (
        draw(st.sampled_from(DISTRIBUTIONS))(rng, (num_rows, rank))
        .astype(np.float32)
        .astype(float)
        for num_rows in (12, num_candidates)
    )
    queries[0] = 0
    return rng, queries, candidates


@settings(max_examples=150, deadline=None, derandomize=True)
@given(searches())
def test_scores_do_not_exceed_upper_bound(search):
    _, queries, candidates = search
    bound = ScoreBound(candidates[:5], queries[-2:])
    margins = np.outer(bound.reach(queries), bound.radius(candidates))
    assert (queries @ candidates.T <= bound.base(queries)[:, None] + margins).all()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(searches())
def test_block_pruning_matches_brute_force(search):
    rng, queries, candidates = search
    ids = rng.permutation(len(candidates)).tolist()
    k_values = rng.choice([1, 5, 400, 2**31 - 1], len(queries)).tolist()
    excluded, expected = [], []
    for query_id, (vector, k) in enumerate(zip(queries, k_values)):
        scores = dict(zip(ids, (vector * candidates).sum(axis=1)))
        top_ids = [
            key for _, key, _ in brute_force.rank_top_k(scores, rng.choice([0, 3, 600]))
        ]
        excluded.append([*top_ids[::2], -1])
        eligible_scores = {key: scores[key] for key in scores.keys() - excluded[-1]}
        expected += [
            (query_id, *hit) for hit in brute_force.rank_top_k(eligible_scores, k)
        ]

    query_table = pa.table(
        {
            "query": range(len(queries)),
            "features": list(queries),
            "depth": k_values,
            "floor": pa.nulls(len(queries), pa.float64()),
            "excluded": excluded,
        }
    )
    candidate_table = pa.table({"id": ids, "features": list(candidates)})
    hits = pa.Table.from_batches(
        Candidates(candidate_table, "id", Scoring(), query_table).answer(query_table)
    )
    assert sorted(rows_of(hits.select(["query", "rank", "id", "score"]))) == expected


def test_large_top_k_search_has_bounded_peak_memory():
    vectors = np.random.default_rng(7).normal(size=(200_000, 32)).astype(np.float32)
    features = pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * 32, vectors.ravel()
    )
    candidate_table = pa.table({"id": np.arange(len(vectors)), "features": features})
    null_min_score = pa.nulls(1, pa.float64())
    query_table = pa.table(
        {"features": features[:1], "depth": [50_000], "floor": null_min_score}
    )

    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        candidates = Candidates(candidate_table, "id", Scoring(), query_table)
        hits = pa.Table.from_batches(candidates.answer(query_table))
        peak_bytes = (
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()

    scores = (vectors[0].astype(float) * vectors).sum(axis=1)
    assert hits["id"].to_pylist() == np.argsort(-scores)[:50_000].tolist()
    assert peak_bytes < 2 * vectors.nbytes
