import math
from collections import Counter

import pytest

from tastegrid.catalog import get_reference_sql
from tastegrid.plans.profiling import queries
from tests import brute_force
from tests.support import assert_same_rows, read_ratings, rows_of, sql_rows

EXACT_REACH_SQL = """
    SELECT state, year(date::TIMESTAMP), count(*), count(DISTINCT user_id)
    FROM reviews JOIN businesses USING (business_id)
    WHERE user_id NOTNULL AND strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
    GROUP BY state, ROLLUP (year(date::TIMESTAMP))
"""


def test_approx_quantiles_are_within_one_rank_of_exact(spark, either_folder):
    users, businesses, _ = zip(*read_ratings(either_folder))
    counts_by_side = {"user": Counter(users), "business": Counter(businesses)}
    quantiles = rows_of(queries.activity_quantiles(spark, either_folder))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 12
    for side, percentile, n_ids, max_count, estimate in quantiles:
        counts = sorted(counts_by_side[side].values())
        index = math.ceil(len(counts) * percentile / 100) - 1
        assert (n_ids, max_count) == (len(counts), counts[-1])
        assert estimate in counts[max(index - 1, 0) : index + 2]


def test_reach_approximates_distinct_user_count(spark, either_folder):
    exact = {row[:2]: row[2:] for row in sql_rows(EXACT_REACH_SQL, either_folder)}
    for state, year, n_rows, estimate in rows_of(
        queries.state_reviewer_reach(spark, either_folder)
    ):
        expected_n_rows, n_users = exact.pop((state, year))
        assert (n_rows, estimate) == (expected_n_rows, pytest.approx(n_users, rel=0.03))
    assert not exact


def test_components_distinguish_users_and_businesses_with_same_id(either_session, odd):
    edges = [
        (("user", user), ("business", business))
        for user, business, _ in read_ratings(odd)
    ]
    components = brute_force.find_connected_components(edges)
    expected = []
    for members in components:
        sizes = Counter(side for side, _ in members)
        component_id = min(key for side, key in members if side == "business")
        expected += [
            (*member, component_id, sizes["user"], sizes["business"])
            for member in members
        ]
    assert len(components) > 1
    assert_same_rows(queries.rating_components(either_session, odd), expected)


@pytest.mark.parametrize("query", [queries.user_lookup, queries.user_state_counts])
@pytest.mark.parametrize("user_id", ["u1", "nobody"])
def test_single_user_query_matches_filtered_full_result(spark, odd, query, user_id):
    expected = [
        row for row in sql_rows(get_reference_sql(query), odd) if row[0] == user_id
    ]
    assert bool(expected) == (user_id == "u1")
    assert_same_rows(query(spark, odd, user_id), expected)
