"""Business rankings and activity metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.times import parse_timestamp
from tastegrid.operators.numbering import number_rows, number_rows_by_group
from tastegrid.sources.sizes import repartition_if_small


def business_sort_order() -> list[Column]:
    """Return the sort keys: stars and review count (both descending, nulls last), then id."""
    return [
        F.desc_nulls_last("stars"),
        F.desc_nulls_last("review_count"),
        F.asc("business_id"),
    ]


def rank_businesses(businesses: DataFrame) -> DataFrame:
    """Compute each business's ``overall_rank`` and ``state_rank`` using ``business_sort_order``."""
    selected = businesses.select(
        "business_id", "name", "state", "stars", "review_count"
    )
    ranked = number_rows(selected, business_sort_order(), "overall_rank")
    return number_rows_by_group(ranked, ["state"], ["overall_rank"], "state_rank")


def _aggregate_review_stats(reviews: DataFrame) -> DataFrame:
    return (
        reviews.select("review_id", "business_id", "user_id", "stars")
        .distinct()
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_reviewers"),
            F.avg("stars").alias("mean_stars"),
        )
    )


def _parse_checkin_times(checkins: DataFrame) -> DataFrame:
    partitioned = repartition_if_small(checkins, "business_id", "date")
    entries = partitioned.select(
        "business_id", F.explode(F.split("date", ",")).alias("entry")
    )
    return entries.select(
        "business_id", parse_timestamp(F.trim("entry")).alias("time")
    ).distinct()


def summarize_activity(
    businesses: DataFrame,
    reviews: DataFrame,
    tips: DataFrame,
    checkins: DataFrame,
    photos: DataFrame,
) -> DataFrame:
    """Count distinct reviews, reviewers, tips, photos and check-ins for each of ``businesses``.

    ``stars_gap`` is the business's ``stars`` minus its mean review rating. Each table is
    aggregated to one row per business before the join.
    """
    aggregates = [
        _aggregate_review_stats(reviews),
        tips.distinct().groupBy("business_id").agg(F.count("*").alias("n_tips")),
        photos.groupBy("business_id").agg(
            F.count_distinct("photo_id").alias("n_photos")
        ),
        _parse_checkin_times(checkins)
        .groupBy("business_id")
        .agg(F.count("time").alias("n_checkins")),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "business_id", "left"),
        aggregates,
        businesses.select("business_id", "stars"),
    )
    review_cols = ["n_reviews", "n_reviewers"]
    activity_cols = ["n_tips", "n_photos", "n_checkins"]
    stars_gap = (F.col("stars") - F.col("mean_stars")).alias("stars_gap")
    return joined.fillna(0, review_cols + activity_cols).select(
        "business_id", *review_cols, "mean_stars", stars_gap, *activity_cols
    )
