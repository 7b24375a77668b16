import numpy as np
import pytest

from tastegrid.model.factors import FactorModel
from tastegrid.plans.serving.queries import recommend_all_users, recommend_approx
from tastegrid.plans.serving.requests import Recommender
from tastegrid.sources.site import Site
from tests.brute_force import rank_top_k
from tests.support import (
    assert_same_rows,
    create_df,
    rows_of,
    sql_rows,
    read_stored_vectors,
    write_site,
)


def test_published_model_overrides_factor_tables(spark, tmp_path):
    folder = write_site(tmp_path, {"businesses": [{"business_id": "b"}]})
    users = create_df(
        spark, "user_id string, features array<float>", [("u", [1.0, 2.0])]
    )
    businesses = create_df(
        spark, "business_id string, features array<float>", [("b", [3.0, 0.5])]
    )
    FactorModel(users, businesses).save(f"{folder}/model")
    assert_same_rows(recommend_all_users(spark, folder), [("u", 1, "b", 4.0)])


def test_seen_businesses_are_excluded_before_top_k_is_filtered_by_state(spark, odd):
    users = read_stored_vectors(odd, "user")
    businesses = read_stored_vectors(odd, "business")
    states = dict(sql_rows("SELECT business_id, state FROM businesses", odd))
    seen = set(sql_rows("SELECT user_id, business_id FROM reviews", odd))
    requests_sql = (
        "SELECT request_id, user_id, count, state FROM rec_requests WHERE count > 0"
    )
    expected = []
    for request, user, count, state in sql_rows(requests_sql, odd):
        unseen = [
            key for key in businesses if user in users and (user, key) not in seen
        ]
        for rank, key, _ in rank_top_k(
            {key: users[user] @ businesses[key] for key in unseen}, count
        ):
            if key in states and (not state or states[key] == state):
                expected.append((request, rank, key))

    site = Site(spark, odd)
    recommender = Recommender(
        FactorModel.stored(site), site.businesses, filter_first=False
    )
    recommendations = recommender.answer_unseen(site.requests, site.reviews)
    assert_same_rows(
        recommendations.select("request_id", "rec_rank", "business_id"), expected
    )


def test_approx_recommendations_are_exact_with_zero_slack(spark, odd):
    businesses = read_stored_vectors(odd, "business")
    listed_ids = businesses.keys() & dict(
        sql_rows("SELECT business_id, name FROM businesses", odd)
    )
    expected = [
        (user, *hit)
        for user, vector in read_stored_vectors(odd, "user").items()
        for hit in rank_top_k({key: vector @ businesses[key] for key in listed_ids}, 10)
    ]
    assert_same_rows(recommend_approx(spark, odd, slack=0), expected)


@pytest.mark.parametrize("n_users", [100, 6000])
def test_slack_controls_recall_regardless_of_user_count(spark, tmp_path, n_users):
    rng = np.random.default_rng(8)
    users, businesses = (
        rng.normal(0.5, 0.4, (n, 10)).astype("f4") for n in (n_users, 3000)
    )
    users[0] = 0
    tables = {
        f"{side}_factors": [
            {f"{side}_id": str(n), "features": v} for n, v in enumerate(vectors)
        ]
        for side, vectors in (("user", users), ("business", businesses))
    }
    folder = write_site(tmp_path, tables | {"businesses": tables["business_factors"]})
    scores = users.astype(float) @ businesses.T

    def compute_recall(**options):
        user, rank, key, score = zip(
            *rows_of(recommend_approx(spark, folder, **options))
        )
        assert (
            len(set(zip(user, rank)))
            == len(set(zip(user, key)))
            == len(user)
            == 10 * n_users
        )
        user = np.array(user, int)
        assert np.allclose(score, scores[user, np.array(key, int)])
        return np.mean(score >= np.sort(scores)[user, -10] - 1e-9)

    assert compute_recall(slack=0.8) < 0.97 <= compute_recall()
