import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.limits import Limit
from tastegrid.operators import vector_search
from tastegrid.operators.vector_search import VectorSearch
from tests import brute_force
from tests.support import assert_same_rows, create_df, session_with


@pytest.fixture(params=["broadcast", "shells"])
def session(spark, request):
    """Return a session configured for either broadcast or shell-based search.

    The latter uses small tiles so that searching a pool takes several rounds of shells.
    """
    conf = {Limit.SEARCH_BROADCAST_BYTES.setting: 1, Limit.SEARCH_TILE_ROWS.setting: 10}
    return session_with(spark, conf if request.param == "shells" else {})


def make_vectors_with_ties(rng, num_rows):
    """Generate vectors with frequent score ties. A third are identical, and the last is zero."""
    vectors = rng.integers(-4, 5, (num_rows, 4)) / 4
    vectors[::3], vectors[-1] = vectors[0], 0
    return vectors.tolist()


def test_top_k_matches_brute_force(session):
    rng = np.random.default_rng(3)
    pools = ["large"] * 8 + ["small", None]
    candidates = [
        (n, pools[n % 10], v) for n, v in enumerate(make_vectors_with_ties(rng, 150))
    ]
    queries = [
        (
            n,
            ["large", "large", "small", "unknown", None][n % 5],
            v,
            [1, 4, 25, 999, 0, 7][n % 6],
        )
        for n, v in enumerate(make_vectors_with_ties(rng, 62))
    ]
    exclusions = [(0, n) for n in range(140)]
    exclusions += [
        (query_id, n) for query_id in range(1, 62, 4) for n in (0, 3, 3, 999)
    ]

    candidates_df = create_df(
        session, "id int, pool string, features array<float>", candidates
    )
    queries_df = create_df(
        session, "query int, pool string, features array<float>, count int", queries
    )
    exclusions_df = create_df(
        session, "query int, id int", [*exclusions, (None, 1), (1, None)]
    )
    hits_df = VectorSearch(candidates_df, "id").top(
        queries_df, "query", F.col("count"), exclusions_df
    )

    expected = []
    for query_id, query_pool, vector, count in queries:
        scores = {
            key: np.dot(vector, features)
            for key, pool, features in candidates
            if query_pool is not None
            and pool == query_pool
            and (query_id, key) not in exclusions
        }
        expected += [(query_id, *hit) for hit in brute_force.rank_top_k(scores, count)]
    assert_same_rows(hits_df.select("query", "rank", "id", "score"), expected)


@pytest.mark.parametrize(("queries", "count"), [(300, 50_000), (4_000, 1)])
def test_tiles_respect_hit_limit_and_use_all_tasks(spark, monkeypatch, queries, count):
    conf = {
        Limit.SEARCH_BROADCAST_BYTES.setting: 1,
        Limit.SEARCH_TILE_HITS.setting: 5_000,
    }
    session = session_with(spark, conf)
    rng = np.random.default_rng(5)
    candidates_df = create_df(
        session, "id int, features array<float>", enumerate(rng.random((200, 3)))
    )
    queries_df = create_df(
        session, "q int, features array<float>", enumerate(rng.random((queries, 3)))
    )
    tile_inputs = []
    original_tiles = vector_search._tiles
    monkeypatch.setattr(
        vector_search, "_tiles", lambda df: tile_inputs.append(df) or original_tiles(df)
    )

    assert VectorSearch(candidates_df, "id").top(
        queries_df, "q", count
    ).count() == queries * min(count, 200)
    queries_per_tile = [
        row["count"] for row in original_tiles(tile_inputs[0]).count().collect()
    ]
    assert (
        len(queries_per_tile) >= 8
        and max(queries_per_tile) * min(count, 200) < 2 * 5_000
    )


def test_empty_candidates_return_no_hits(session):
    candidates_df = create_df(session, "id int, features array<float>", [])
    queries_df = create_df(session, "query int, features array<float>", [(1, [1.0])])
    assert VectorSearch(candidates_df, "id").top(queries_df, "query", 3).isEmpty()


def test_rejects_conflicting_column_names(spark):
    vectors_df = create_df(spark, "id int, features array<float>", [(1, [1.0])])
    with pytest.raises(ValueError, match="two columns named id"):
        VectorSearch(vectors_df, "id").top(vectors_df, "id", 3)


@pytest.fixture
def listed_pairs(monkeypatch):
    """Record how many excluded pairs each call to `_id_lists` aggregates."""
    counts = []
    original_id_lists = vector_search._id_lists

    def spy_id_lists(pairs_df, id_column):
        counts.append(pairs_df.count())
        return original_id_lists(pairs_df, id_column)

    monkeypatch.setattr(vector_search, "_id_lists", spy_id_lists)
    return counts


def test_exclusions_for_pruned_shells_are_not_shuffled(spark, listed_pairs):
    conf = {Limit.SEARCH_BROADCAST_BYTES.setting: 1, Limit.SEARCH_TILE_ROWS.setting: 40}
    session = session_with(spark, conf)
    ids = range(-200, 200)
    candidates_df = create_df(
        session, "id int, features array<float>", [(n, [float(n)]) for n in ids]
    )
    queries_df = create_df(
        session, "q int, features array<float>", [(q, [1.0]) for q in range(10)]
    )
    exclusions = [(q, n) for q in range(10) for n in ids if n % 2]

    hits_df = VectorSearch(candidates_df, "id").top(
        queries_df, "q", 2, create_df(session, "q int, id int", exclusions)
    )
    assert_same_rows(
        hits_df.select("q", "id"), [(q, n) for q in range(10) for n in (198, 196)]
    )
    assert sum(listed_pairs) < len(exclusions) / 5


def test_large_shell_replication_is_bounded_for_few_queries(spark, monkeypatch):
    session = session_with(spark, {Limit.SEARCH_BROADCAST_BYTES.setting: 1})
    vectors = np.random.default_rng(8).random((16_000, 3))
    candidates_df = create_df(
        session, "id int, features array<float>", enumerate(vectors)
    )
    queries_df = create_df(
        session, "q int, features array<float>", enumerate(vectors[:4_000])
    )
    tile_inputs = []
    original_tiles = vector_search._tiles
    monkeypatch.setattr(
        vector_search, "_tiles", lambda df: tile_inputs.append(df) or original_tiles(df)
    )

    assert VectorSearch(candidates_df, "id").top(queries_df, "q", 1).count() == 4_000
    assert tile_inputs[1].count() <= 2 * len(vectors)


def test_exclusions_are_aggregated_only_for_queried_pool(spark, listed_pairs):
    session = session_with(spark, {Limit.SEARCH_BROADCAST_BYTES.setting: 1})
    shared_schema = "pool int, features array<float>"
    candidates = [(n, pool, [float(n)]) for n in range(20) for pool in range(6)]
    candidates_df = create_df(session, f"id int, {shared_schema}", candidates)
    queries_df = create_df(
        session, f"q int, {shared_schema}", [(q, q % 6, [1.0]) for q in range(30)]
    )
    exclusions = [(q, n) for q in range(30) for n in range(10, 20)]

    hits_df = VectorSearch(candidates_df, "id").top(
        queries_df, "q", 1, create_df(session, "q int, id int", exclusions)
    )
    assert_same_rows(hits_df.select("q", "id"), [(q, 9) for q in range(30)])
    assert sum(listed_pairs) < 1.2 * len(exclusions)
