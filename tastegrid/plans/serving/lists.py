"""Batch recommendations, precomputed for the users in the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.factors import FactorModel
from tastegrid.operators.block_scoring import Scoring
from tastegrid.operators.skew_join import skew_join
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.plans.profiling.users import get_top_reviewers, count_visits_per_state
from tastegrid.plans.serving.catalogue import (
    has_state,
    recommendation_columns,
    get_candidates,
    get_candidates_by_state,
)
from tastegrid.sources.scratch import materialize


def recommend_top_k(
    users: DataFrame, candidates: DataFrame, count: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return the top ``count`` candidates per user, including any extra candidate columns.

    Args:
        seen: (``user_id``, ``business_id``) pairs to exclude, such as existing reviews.
    """
    detail_cols = candidates.drop("business_id", "features").columns
    hits = VectorSearch(candidates, "business_id").top(users, "user_id", count, seen)
    return hits.select("user_id", *recommendation_columns(), *detail_cols)


def recommend_top_k_approx(
    model: FactorModel, businesses: DataFrame, count: int, slack: float
) -> DataFrame:
    """Return the approximate top businesses per user, with exact scores, using early termination.

    The exact search continues while any business's score upper bound could reach the top k.
    That bound is rarely tight, so this search ignores the last ``slack`` fraction of the margin.
    A ``slack`` of 0 gives exact results.
    """
    if not 0 <= slack < 1:
        raise ValueError(f"the slack must be at least 0 and below 1, not {slack}")
    search = VectorSearch(
        get_candidates(model, businesses), "business_id", Scoring(slack=slack)
    )
    return search.top(model.user_vectors, "user_id", count).select(
        "user_id", *recommendation_columns()
    )


def recommend_in_home_state(
    model: FactorModel, businesses: DataFrame, reviews: DataFrame, count: int
) -> DataFrame:
    """Return each user's top unreviewed businesses in their most-reviewed state."""
    most_visited_state = F.min(F.struct(-F.col("n_businesses"), "state"))["state"]
    home_states = (
        count_visits_per_state(reviews, businesses.filter(has_state()))
        .groupBy("user_id")
        .agg(most_visited_state.alias("home_state"), most_visited_state.alias("pool"))
    )
    search = VectorSearch(get_candidates_by_state(model, businesses), "business_id")
    hits = search.top(
        model.user_vectors.join(home_states, "user_id"), "user_id", count, reviews
    )
    return hits.select("user_id", "home_state", *recommendation_columns())


def recommend_in_visited_states(
    model: FactorModel,
    businesses: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    n_reviewers: int,
    count: int,
) -> DataFrame:
    """Return the top businesses per reviewed state for the top ``n_reviewers`` in ``users``."""
    top_reviewer_ids = get_top_reviewers(reviews, n_reviewers, among=users).select(
        "user_id"
    )
    user_names = users.select("user_id", F.col("name").alias("user_name"))
    top_reviewers = user_names.join(F.broadcast(top_reviewer_ids), "user_id", "semi")
    top_reviewers = materialize(
        model.user_vectors.join(F.broadcast(top_reviewers), "user_id"), "users"
    )
    user_reviews = skew_join(
        reviews, top_reviewers.select("user_id"), "user_id", "semi"
    )
    state_visits = count_visits_per_state(
        user_reviews, businesses.filter(has_state())
    ).join(top_reviewers, "user_id")
    search = VectorSearch(get_candidates_by_state(model, businesses), "business_id")
    hits = search.top(
        state_visits.withColumn("pool", F.col("state")), ["user_id", "state"], count
    )
    visited_count = F.col("n_businesses").alias("visited")
    return hits.select(
        "user_id", "user_name", "state", visited_count, *recommendation_columns()
    )
