"""Explain each recommendation with the most similar business that the user already liked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot, is_zero, unit
from tastegrid.model.factors import FactorModel
from tastegrid.operators.skew_join import FactTable, skew_join
from tastegrid.plans.serving.catalogue import get_candidates
from tastegrid.plans.serving.lists import recommend_top_k
from tastegrid.plans.serving.related import COSINE_DECIMALS
from tastegrid.sources.scratch import materialize

LIKED_STARS = 4


def extract_likes(reviews: DataFrame) -> DataFrame:
    """Return the distinct (user, business) pairs with any rating of at least ``LIKED_STARS``."""
    return (
        reviews.filter(F.col("stars") >= LIKED_STARS)
        .select("user_id", "business_id")
        .distinct()
    )


def recommend_with_explanations(
    model: FactorModel, businesses: DataFrame, reviews: DataFrame, count: int
) -> DataFrame:
    """Return each user's top unreviewed businesses, with a ``because_id`` and its ``similarity``.

    ``because_id`` is the liked business with the highest cosine similarity to the recommended one,
    with ties broken by the smallest id. It is null if no liked business has a non-zero vector.
    Each like joins only to its user's few recommendations, and skewed user keys are salted.
    """
    features = F.col("features")
    unit_vector = F.when(~is_zero(features), unit(features))
    candidates = get_candidates(model, businesses).withColumn("direction", unit_vector)
    candidates = materialize(candidates, "candidates")
    # Each search task holds all columns of its candidates, so join the unit vectors afterwards.
    recommendations = recommend_top_k(
        model.user_vectors, candidates.drop("direction"), count, reviews
    )
    recommendations = materialize(recommendations, "lists")

    unit_vectors = candidates.select("business_id", "direction").dropna()
    liked_vectors = unit_vectors.toDF("because_id", "liked")
    recommended_vectors = skew_join(
        recommendations, unit_vectors, "business_id"
    ).select("user_id", "rec_rank", "direction")
    likes = materialize(extract_likes(reviews).toDF("user_id", "because_id"), "likes")
    pairs = (
        FactTable(likes)
        .join(liked_vectors, "because_id")
        .join(recommended_vectors, "user_id")
        .rows
    )
    sort_key = F.struct(
        -F.round("similarity", COSINE_DECIMALS), "because_id", "similarity"
    )
    explanations = (
        pairs.withColumn("similarity", dot("direction", "liked", model.rank))
        .groupBy("user_id", "rec_rank")
        .agg(F.min(sort_key).alias("reason"))
    )
    return recommendations.join(explanations, ["user_id", "rec_rank"], "left").select(
        "user_id",
        "rec_rank",
        "business_id",
        "score",
        "reason.because_id",
        "reason.similarity",
    )
