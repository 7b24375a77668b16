"""Infer vectors for cold-start businesses so that they can be recommended without retraining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot
from tastegrid.model.errors import rmse
from tastegrid.model.factors import FactorModel
from tastegrid.model.listings import ListingModel
from tastegrid.operators.skew_join import FactTable
from tastegrid.plans.dataset.ratings import filter_rated_reviews
from tastegrid.session import run_concurrently, create_small_df
from tastegrid.sources.scratch import materialize

_REPORT_SCHEMA = "business_id string, features array<float>, n_ratings bigint, rmse double, baseline_rmse double"


def add_cold_businesses(
    model: FactorModel, businesses: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Infer vectors for cold-start businesses from their listings and save the extended model.

    Returns:
        The new vectors and their metrics. Reviews are used only for evaluation: ``rmse`` is the
        error on a business's ``n_ratings`` from known users, and ``baseline_rmse`` is the error
        of the mean vector. Empty if the model contains none of ``businesses`` to train on.
    """
    spark = businesses.sparkSession
    listing_model = ListingModel.fit(
        businesses.join(model.business_vectors, "business_id")
    )
    if listing_model is None:
        model.save(model_path)
        return create_small_df(spark, [], _REPORT_SCHEMA)

    cold_businesses = businesses.join(model.businesses, "business_id", "anti")
    cold_businesses = materialize(
        cold_businesses.select(
            "business_id", listing_model.features().alias("features")
        ),
        "cold",
    )
    all_businesses = model.businesses.unionByName(
        cold_businesses, allowMissingColumns=True
    )
    _, metrics = run_concurrently(
        spark,
        lambda: FactorModel(model.users, all_businesses, model.notes).save(model_path),
        lambda: _evaluate_cold_vectors(
            cold_businesses, listing_model.mean, model.user_vectors, reviews
        ),
    )
    return cold_businesses.join(metrics, "business_id", "left").fillna({"n_ratings": 0})


def _evaluate_cold_vectors(
    cold_vectors: DataFrame,
    mean_vector: list[float],
    user_vectors: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    ratings = FactTable(filter_rated_reviews(reviews)).join(cold_vectors, "business_id")
    ratings = ratings.join(user_vectors.toDF("user_id", "taste"), "user_id").rows
    return (
        ratings.withColumn("mean", F.lit(mean_vector))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_ratings"),
            rmse(dot("taste", "features", len(mean_vector))).alias("rmse"),
            rmse(dot("taste", "mean", len(mean_vector))).alias("baseline_rmse"),
        )
    )
