"""Test that query plans avoid unnecessary reads and shuffles, including with salted joins."""

import re

import pytest

from tastegrid.catalog import discover_queries
from tastegrid.plans.dataset.ratings import load_ratings
from tastegrid.sources.site import Site
from tests.support import LARGE_INPUT_SETTINGS, physical_plan, session_with

QUERIES = discover_queries()
FULL_METADATA_SETTINGS = {"spark.sql.maxMetadataStringLength": 10_000}


@pytest.fixture(scope="module")
def small(spark):
    return session_with(spark, FULL_METADATA_SETTINGS)


@pytest.fixture(scope="module")
def salting(spark):
    return session_with(
        spark,
        LARGE_INPUT_SETTINGS
        | FULL_METADATA_SETTINGS
        | {"spark.sql.shuffle.partitions": 40},
    )


def get_review_scans(df):
    """Return the pushed filters and columns read for each scan of the reviews table."""
    scan_pattern = (
        r"reviews\.parquet\].*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"
    )
    scans = re.findall(scan_pattern, physical_plan(df))
    return [
        (filters, re.findall(r"(\w+):", read_schema)) for filters, read_schema in scans
    ]


def test_salting_preserves_column_pruning_and_predicate_pushdown(salting, sample):
    stars_df = load_ratings(Site(salting, sample)).select("stars")
    assert "_salt" in physical_plan(stars_df)
    ((filters, columns),) = get_review_scans(stars_df)
    assert "IsNotNull(stars)" in filters
    assert columns == ["user_id", "business_id", "stars"]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_reviewers", "user_id"),
        ("user_state_counts", "user_id business_id"),
        ("star_histogram", "user_id business_id stars"),
        ("rating_matrix_profile", "user_id business_id stars"),
        ("model_rmse", "user_id business_id stars"),
        ("model_error_by_segment", "user_id business_id stars date"),
        ("baseline_rmse", "review_id user_id business_id stars"),
        ("fold_in_users", "user_id business_id stars"),
    ],
)
def test_reviews_are_scanned_once_with_only_required_columns(
    salting, sample, name, columns
):
    assert [cols for _, cols in get_review_scans(QUERIES[name](salting, sample))] == [
        columns.split()
    ]


def test_user_id_filter_is_pushed_down(small, sample):
    ((filters, _),) = get_review_scans(
        QUERIES["user_state_counts"](small, sample, user_id="someone")
    )
    assert "EqualTo(user_id,someone)" in filters


@pytest.mark.parametrize(
    "name", ["parse_timestamps", "train_test_split", "predict_ratings"]
)
def test_reviews_are_not_shuffled_for_small_dimensions(small, sample, name):
    assert " Exchange" not in physical_plan(QUERIES[name](small, sample))


def test_recommend_unseen_shuffles_users_and_reviews_once_each(small, sample):
    plan = physical_plan(QUERIES["recommend_unseen"](small, sample))
    assert plan.count("ENSURE_REQUIREMENTS") == 2


def test_dimension_and_factor_joins_share_one_review_shuffle_per_key(salting, sample):
    dimension_shuffles, review_shuffles = 4, 2
    plan = physical_plan(QUERIES["predict_ratings"](salting, sample))
    assert plan.count(" Exchange") == dimension_shuffles + review_shuffles
