"""Entry points for training on a data directory.

Models are saved to ``model_dir`` (scratch space by default) and reloaded from there before use.
See ``model.als`` for the supported ``solver`` values.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.times import day_of
from tastegrid.model.factors import FactorModel, union_sides
from tastegrid.plans.dataset.ratings import load_indexed_ratings
from tastegrid.plans.serving.requests import Recommender
from tastegrid.plans.training import baselines, cold_start, updates, visits
from tastegrid.plans.training.end_to_end import EndToEndPipeline
from tastegrid.sources.parquet import DEFAULT_FILES
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site


def _resolve_site_and_model_path(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[Site, str]:
    return Site(spark, data_dir), model_dir or scratch_path(spark, "model")


def als_warm_refresh(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    iterations: int = 3,
) -> DataFrame:
    """Refit the stored model on the current ratings with a warm start, and save it."""
    site, model_path = _resolve_site_and_model_path(spark, data_dir, model_dir)
    model = FactorModel.stored(site)
    refreshed_model = updates.refit_with_warm_start(
        model, site.reviews, site.users, site.businesses, iterations
    )
    saved_model = refreshed_model.save(model_path)
    return updates.explode_features(
        union_sides(saved_model.users, saved_model.businesses)
    ).drop("n_ratings")


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vectors for users missing from the stored model, without retraining."""
    site = Site(spark, data_dir)
    model = FactorModel.stored(site)
    vectors = updates.fold_in_new_users(
        model, site.reviews, site.users, site.businesses
    )
    return updates.explode_features(vectors).select(
        "user_id", "component", "n_ratings", "weight"
    )


def cold_business_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Infer and evaluate listing-based vectors for businesses missing from the stored model."""
    site, model_path = _resolve_site_and_model_path(spark, data_dir, model_dir)
    model = FactorModel.stored(site)
    return cold_start.add_cold_businesses(
        model, site.businesses, site.reviews, model_path
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating bias of each user and each business."""
    site = Site(spark, data_dir)
    return baselines.compute_rating_biases(site.reviews, site.users, site.businesses)
