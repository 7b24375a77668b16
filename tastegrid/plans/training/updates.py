"""Incremental model updates that avoid retraining from scratch.

The user and business dimensions are filtered first, so the reviews are joined to each only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.als import Settings, refine, user_equations
from tastegrid.model.factors import FactorModel
from tastegrid.operators.least_squares import Ridge
from tastegrid.plans.dataset.ratings import join_dimensions, filter_rated_reviews


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode ``features`` into one row per ``component`` (1-based) with its ``weight``."""
    exploded = vectors.select(
        "*", F.posexplode("features").alias("component", "weight")
    )
    return exploded.withColumn("component", F.col("component") + 1).drop("features")


def refit_with_warm_start(
    model: FactorModel,
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    iterations: int,
    penalty: float = Settings.penalty,
) -> FactorModel:
    """Refit a model on the ratings of its existing businesses, warm-starting from its vectors."""
    known_businesses = businesses.select("business_id").join(
        model.businesses, "business_id", "semi"
    )
    ratings = join_dimensions(
        filter_rated_reviews(reviews), users.select("user_id"), known_businesses
    )
    return refine(
        ratings, model.business_vectors, Settings(model.rank, iterations, penalty)
    )


def fold_in_new_users(
    model: FactorModel,
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    penalty: float = Settings.penalty,
) -> DataFrame:
    """Compute ``n_ratings`` and ``features`` for users not in the model, from their ratings."""
    new_users = users.select("user_id").join(model.users, "user_id", "anti")
    known_businesses = model.business_vectors.join(businesses, "business_id", "semi")
    ratings = join_dimensions(
        filter_rated_reviews(reviews), new_users, known_businesses
    )
    return Ridge(model.rank, penalty).solve(
        user_equations(ratings, model.rank), "user_id"
    )
