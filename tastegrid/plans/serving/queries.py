"""Entry points for serving recommendations from the model stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model.factors import FactorModel
from tastegrid.plans.dataset.ratings import load_dataset, load_ratings
from tastegrid.plans.serving import friends, lists, nearby, reasons, related, requests
from tastegrid.plans.serving.catalogue import get_candidates
from tastegrid.sources.parquet import write_table
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site


def _load_site_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[Site, FactorModel]:
    site = Site(spark, data_dir)
    return site, FactorModel.stored(site)


def recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top businesses for each request, post-filtered by state."""
    site, model = _load_site_and_model(spark, data_dir)
    return requests.serve_requests(
        site.requests, model, site.businesses, load_dataset(site)
    )


def recommend_responses_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON response for each request from its top businesses, post-filtered by state."""
    recommendations = recommend_requests(spark, data_dir)
    return requests.format_responses(Site(spark, data_dir).requests, recommendations)


def recommend_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top businesses for each request, pre-filtered by state."""
    site, model = _load_site_and_model(spark, data_dir)
    return requests.Recommender(model, site.businesses, filter_first=True).answer(
        site.requests
    )


def recommend_requests_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top businesses in each request's state, excluding those the user has reviewed."""
    site, model = _load_site_and_model(spark, data_dir)
    recommender = requests.Recommender(model, site.businesses, filter_first=True)
    return recommender.answer_unseen(site.requests, site.reviews)


def recommend_cold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated businesses as a fallback for requests from cold-start users."""
    site, model = _load_site_and_model(spark, data_dir)
    return requests.recommend_for_cold_users(site.requests, model, site.businesses)


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request can be served and, if not, why."""
    site, model = _load_site_and_model(spark, data_dir)
    return requests.diagnose_requests(
        site.requests, model, site.businesses, load_dataset(site)
    )


def recommend_all_users(
    spark: SparkSession, data_dir: str, count: int = 10, output: str | None = None
) -> DataFrame:
    """Compute the top businesses for every user and write them to a table."""
    site, model = _load_site_and_model(spark, data_dir)
    recommendations = lists.recommend_top_k(
        model.user_vectors, get_candidates(model, site.businesses), count
    )
    return write_table(recommendations, output or scratch_path(spark, "lists"))[0]


def recommend_unseen(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Recommend the top businesses that each user has not reviewed."""
    site, model = _load_site_and_model(spark, data_dir)
    candidates = get_candidates(model, site.businesses)
    return lists.recommend_top_k(
        model.user_vectors, candidates, count, seen=site.reviews
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend unreviewed businesses, each explained by the most similar one the user liked."""
    site, model = _load_site_and_model(spark, data_dir)
    return reasons.recommend_with_explanations(
        model, site.businesses, site.reviews, count
    )


def recommend_from_friends(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend unreviewed businesses to each user, ranked by how many friends liked them."""
    site = Site(spark, data_dir)
    return friends.liked_by_friends(site.users, site.businesses, site.reviews, count)


def recommend_approx(
    spark: SparkSession, data_dir: str, count: int = 10, slack: float = 0.2
) -> DataFrame:
    """Return the approximate top businesses for each user, using early termination."""
    site, model = _load_site_and_model(spark, data_dir)
    return lists.recommend_top_k_approx(model, site.businesses, count, slack)


def recommend_home_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend unreviewed businesses in each user's most-reviewed state."""
    site, model = _load_site_and_model(spark, data_dir)
    return lists.recommend_in_home_state(model, site.businesses, site.reviews, count)


def recommend_nearby(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0, count: int = 5
) -> DataFrame:
    """Recommend businesses near each user's most recently reviewed business."""
    site, model = _load_site_and_model(spark, data_dir)
    return nearby.recommend_within_radius(
        model, site.businesses, site.reviews, radius_km, count
    )


def top_reviewer_recommendations(
    spark: SparkSession, data_dir: str, n_reviewers: int = 10, count: int = 5
) -> DataFrame:
    """Recommend businesses to the most active reviewers in each state they have visited."""
    site, model = _load_site_and_model(spark, data_dir)
    return lists.recommend_in_visited_states(
        model, site.businesses, site.reviews, site.users, n_reviewers, count
    )


def business_audience(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each business's top users by predicted rating, excluding its existing reviewers."""
    site, model = _load_site_and_model(spark, data_dir)
    return related.recommend_users_for_businesses(
        model, site.businesses, site.users, site.reviews, count
    )


def similar_businesses(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each business's nearest neighbours in the same state by cosine similarity."""
    site, model = _load_site_and_model(spark, data_dir)
    return related.find_similar_by_cosine(model, site.businesses, count)


def co_reviewed_businesses(
    spark: SparkSession, data_dir: str, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each business's nearest neighbours by Jaccard similarity of their reviewer sets."""
    return related.find_similar_by_jaccard(
        load_ratings(Site(spark, data_dir)), count, min_shared
    )
