"""Profiling queries over a data directory, including directories of converted or merged tables."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans.dataset.ratings import load_dataset, load_ratings
from tastegrid.plans.ingest.conversion import convert_entity
from tastegrid.plans.profiling import businesses, places, ratings, report, users
from tastegrid.session import in_parallel
from tastegrid.sources.parquet import DEFAULT_FILES
from tastegrid.sources.schemas import BUSINESS, REVIEW, USER
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site


def star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dataset's rows by star value, for a bar chart."""
    return ratings.count_stars(load_dataset(Site(spark, data_dir)))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rating matrix's size, density and skew, overall and per state."""
    return ratings.profile_rating_matrix(load_ratings(Site(spark, data_dir), "state"))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per user and per business."""
    return ratings.compute_rating_count_quantiles(load_ratings(Site(spark, data_dir)))


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless."""
    return ratings.find_rating_components(load_ratings(Site(spark, data_dir)))


def state_geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each state's coordinates for a bubble map, with approximate medians."""
    return places.build_state_bubbles(Site(spark, data_dir).businesses)


def city_geo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each city's coordinates, with exact medians."""
    return places.build_geo_profile(
        Site(spark, data_dir).businesses, ["state", "city"], exact=True
    )


def businesses_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all businesses by listed stars and review count, overall and within their state."""
    return businesses.rank_businesses(Site(spark, data_dir).businesses)


def business_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per business and compare its listed stars with its mean review rating."""
    site = Site(spark, data_dir)
    return businesses.summarize_activity(
        site.businesses, site.reviews, site.tips, site.checkins, site.photos
    )


def top_reviewers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the users with the most reviews."""
    return users.get_top_reviewers(Site(spark, data_dir).reviews, count)


def user_lookup(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Look up the numeric id and name of one user, or of all users with recommendation requests."""
    site = Site(spark, data_dir)
    if user_id is not None:
        return users.look_up_user(site.users, user_id)
    return users.look_up_users(site.users, site.requests)


def user_state_counts(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Count the businesses that one user, or each user, reviewed in each state."""
    site = Site(spark, data_dir)
    return users.count_visits_per_state(site.reviews, site.businesses, user_id)


def state_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers in each state, per year and overall."""
    site = Site(spark, data_dir)
    return users.estimate_reviewers_per_state(site.reviews, site.businesses)


def export_to_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    user_id: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert the export, write profiles of the converted tables, and return the user profiles."""
    export = Site(spark, data_dir).export
    output_dir = output or scratch_path(spark, "profiles")
    tables = in_parallel(
        spark,
        lambda entity: convert_entity(
            export, entity, f"{output_dir}/{entity.table}", files
        ).table,
        [REVIEW, USER, BUSINESS],
    )
    report.write_profiles(*tables, output_dir, files)
    return users.user_profiles(*tables, user_id)
