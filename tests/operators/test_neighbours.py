import numpy as np
import pytest

from tastegrid.limits import Limit
from tastegrid.operators.neighbours import nearest_neighbours
from tests import brute_force
from tests.support import assert_same_rows, create_df, session_with


@pytest.mark.parametrize("cell_rows", [10_000, 8], ids=["one cell", "many cells"])
def test_nearest_neighbours_match_brute_force(spark, cell_rows):
    vectors = (
        np.random.default_rng(5).normal(size=(400, 3)).astype(np.float32).astype(float)
    )
    vectors[:120] = vectors[0] * 2.0 ** (np.arange(120) % 5)[:, None]
    vectors[200] = 0
    pools = ["a", "a", "b"] * 132 + ["pair", "pair", "alone", None]
    rows = [
        (f"v{n}", pool, vector) for n, (pool, vector) in enumerate(zip(pools, vectors))
    ]

    normalized_rows = [
        (key, pool, v / np.linalg.norm(v)) for key, pool, v in rows if pool and v.any()
    ]
    expected = []
    for key, pool, unit_vector in normalized_rows:
        similarities = {
            other_key: round(unit_vector @ other_vector, 9)
            for other_key, other_pool, other_vector in normalized_rows
            if other_pool == pool and other_key != key
        }
        expected += [(key, *hit) for hit in brute_force.rank_top_k(similarities, 4)]

    session = session_with(spark, {Limit.NEIGHBOUR_CELL_ROWS.setting: cell_rows})
    vectors_df = create_df(
        session, "id string, pool string, features array<float>", rows
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, rank=3, count=4, decimals=9), expected
    )
