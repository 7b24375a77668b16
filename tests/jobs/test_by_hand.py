"""Job tests on a synthetic dataset small enough to compute every expected result by hand.

The predicted scores are gone=5, b=3, a=1, c=0 for Ann, and gone=5, b=4, c=2, a=0 for Bo.
"""

import json
import math

import pytest

from tastegrid.catalog import discover_queries
from tastegrid.session import in_parallel
from tests.support import assert_same_rows, rows_of, write_site


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def vectors(id_column, **leading_features):
    return [
        {id_column: entity_id, "features": [*prefix, *[0] * 8]}
        for entity_id, prefix in leading_features.items()
    ]


REVIEW_COLUMNS = "review_id user_id business_id stars date"
OLDER, NEWER = table(
    REVIEW_COLUMNS,
    ("r2", "ann", "a", 1, "2019-01-01 00:00:00"),
    ("r3", "bo", "a", 2, "2021-01-01 00:00:00"),
)
SITE_TABLES = {
    "businesses": table(
        "business_id state stars review_count latitude longitude",
        ("a", "X", 4.0, 10, 0.0, 0.0),
        ("b", "X", 4.0, 20, 2.0, 3.0),
        ("c", "Y", 5.0, 1, 5.0, 5.0),
        ("d", None, None, None, None, 7.0),
    ),
    "reviewers": table(
        "user_id friends",
        *[("ann", "bo, cy,ann,zed"), ("bo", "ann"), ("cy", "ann,bo"), ("di", "None")],
    ),
    "reviews": table(
        REVIEW_COLUMNS,
        *[("r1", "ann", "a", 5.0, "2020-01-01 00:00:00")] * 2,
        ("r2", "ann", "a", 3.0, "2020-02-01 00:00:00"),
        ("r3", "bo", "a", 4.0, "2020-02-02 00:00:00"),
        ("r4", "bo", "c", 5.0, "2020-02-30 00:00:00"),
        ("r5", "cy", "d", None, "2020-03-01 00:00:00"),
        ("r6", "zed", "b", 0.0, "2020-03-01 00:00:00"),
        ("r7", "ann", "nowhere", 2.0, None),
    ),
    "business_factors": vectors(
        "business_id", a=(1, 0), b=(3, 4), c=(0, 2), gone=(5, 5)
    ),
    "user_factors": vectors("user_id", ann=(1, 0), bo=(0, 1)),
    "rec_requests": table(
        "request_id user_id count state",
        (1, "ann", 2, None),
        (2, "ann", 2, "Y"),
        (3, "cy", 2, "X"),
        (4, "di", 1, ""),
        (5, "bo", 0, "Q"),
    ),
    "export_lines": table(
        "line_id entity line",
        (1, "user", '{"user_id": "zed"}'),
        (2, "review", json.dumps(OLDER)),
        (3, "review", json.dumps(NEWER)),
        (4, "review", " "),
        (5, "review", "{"),
    ),
}

# For each job: the columns to compare, followed by the expected rows.
EXPECTED = {
    "star_histogram": ["stars n", (5.0, 3), (4.0, 1), (3.0, 1), (None, 1)],
    "top_reviewers": [
        "place user_id n",
        (1, "ann", 4),
        (2, "bo", 2),
        (3, "cy", 1),
        (4, "zed", 1),
    ],
    "user_lookup": [
        "user_id user_id_numeric",
        ("ann", 1),
        ("bo", 2),
        ("cy", 3),
        ("di", 4),
    ],
    "user_state_counts": [
        "user_id state n_businesses",
        *[
            ("ann", "X", 1),
            ("bo", "X", 1),
            ("bo", "Y", 1),
            ("cy", None, 1),
            ("zed", "X", 1),
        ],
    ],
    "state_geo_profile": [
        "state avg_lon median_lat area label",
        ("X", 1.5, 0.0, 6.0, "2 businesses"),
        ("Y", 5.0, 5.0, 0.1, "1 businesses"),
        (None, 7.0, None, None, "0 businesses"),
    ],
    "businesses_ranked": [
        "business_id overall_rank state_rank",
        *[("c", 1, 1), ("b", 2, 1), ("a", 3, 2), ("d", 4, 1)],
    ],
    "business_activity": [
        "business_id n_reviews n_reviewers stars_gap",
        *[("a", 3, 2, 0.0), ("b", 1, 1, 4.0), ("c", 1, 1, 0.0), ("d", 1, 1, None)],
    ],
    "rating_matrix_profile": [
        "state n_ratings n_pairs density single_users top_business_share mean_stars",
        ("X", 4, 2, 1.0, 1, 1.0, 4.25),
        ("Y", 1, 1, 1.0, 1, 1.0, 5.0),
        (None, 5, 3, 0.75, 0, 0.8, 4.4),
    ],
    "ratings_build": [
        "review_id review_id_numeric user_id_numeric business_id_numeric",
        *[("r1", 1, 1, 1), ("r1", 2, 1, 1), ("r2", 3, 1, 1)],
        *[("r3", 4, 2, 1), ("r4", 5, 2, 3), ("r5", 6, 3, 4)],
    ],
    "ratings_join_audit": [
        "user_status business_status n_rows n_reviews null_stars odd_stars",
        ("known", "known", 6, 5, 1, 0),
        ("unknown", "known", 1, 1, 0, 1),
        ("known", "unknown", 1, 1, 0, 0),
    ],
    "ingest_counts": [
        "entity n_lines n_blank n_records n_corrupt",
        *[("user", 1, 0, 1, 0), ("review", 4, 1, 3, 1)],
    ],
    "ingest_reviews": [
        "review_id_numeric review_id stars corrupt_record",
        *[(1, "r2", 1.0, None), (2, "r3", 2.0, None), (3, None, None, "{")],
    ],
    "export_key_audit": ["entity n_records new_keys", ("user", 1, 1), ("review", 2, 0)],
    "ratings_refresh": [
        "review_id outcome stars",
        ("r3", "changed", 2.0),
        ("r6", "added", 0.0),
    ],
    "model_rmse": [
        "n_ratings n_scored rmse",
        (5, 5, math.sqrt((16 + 16 + 4 + 16 + 9) / 5)),
    ],
    "model_coverage": [
        "side listed rated in_model rated_not_in_model in_model_not_listed",
        *[("user", 4, 2, 2, 0, 0), ("business", 4, 2, 4, 0, 1)],
    ],
    "request_status": [
        "request_id status n_candidates",
        *[(1, "ok", 3), (2, "ok", 1), (3, "cold_user", 2)],
        *[(4, "unknown_user", 3), (5, "bad_request", 0)],
    ],
    "recommend_requests": ["request_id rec_rank business_id score", (1, 2, "b", 3.0)],
    "recommend_in_state": [
        "request_id rec_rank business_id",
        *[(1, 1, "b"), (1, 2, "a"), (2, 1, "c")],
    ],
    "recommend_requests_unseen": [
        "request_id business_id",
        (1, "b"),
        (1, "c"),
        (2, "c"),
    ],
    "recommend_cold_fallback": [
        "request_id rec_rank business_id",
        *[(3, 1, "b"), (3, 2, "a"), (4, 1, "c")],
    ],
    "recommend_home_state": [
        "user_id home_state business_id",
        ("ann", "X", "b"),
        ("bo", "X", "b"),
    ],
    "recommend_from_friends": [
        "user_id rec_rank business_id n_friends",
        *[("ann", 1, "c", 1), ("cy", 1, "a", 2), ("cy", 2, "c", 1)],
    ],
    "explain_recommendations": [
        "user_id rec_rank business_id because_id similarity",
        *[
            ("ann", 1, "b", "a", 0.6),
            ("ann", 2, "c", "a", 0.0),
            ("bo", 1, "b", "c", 0.8),
        ],
    ],
    "business_audience": [
        "business_id rec_rank user_id",
        *[("b", 1, "bo"), ("b", 2, "ann"), ("c", 1, "ann")],
    ],
    "similar_businesses": [
        "business_id other_id similarity",
        ("a", "b", 0.6),
        ("b", "a", 0.6),
    ],
    "state_filter_shortfall": [
        "state n_requests wanted delivered_before delivered_after empty_after",
        ("Y", 1, 2, 1, 0, 1),
    ],
    "recommendation_exposure": [
        "business_id n_lists n_first mean_rank",
        *[("a", 2, 0, 2.5), ("b", 2, 2, 1.0), ("c", 2, 0, 2.5), ("d", 0, 0, None)],
    ],
    "stream_business_ratings": [
        "business_id n_raters mean_stars",
        ("a", 2, 3.5),
        ("b", 1, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_site(tmp_path_factory.mktemp("by_hand"), SITE_TABLES)
    queries = discover_queries()

    def run_query(name):
        return rows_of(queries[name](spark, data_dir).select(EXPECTED[name][0].split()))

    return dict(zip(EXPECTED, in_parallel(spark, run_query, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name], EXPECTED[name][1:])
