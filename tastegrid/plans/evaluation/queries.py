"""Jobs that evaluate the model stored in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.model.factors import FactorModel
from tastegrid.plans.dataset.ratings import (
    RATING_COLUMNS,
    load_ratings,
    filter_rated_reviews,
)
from tastegrid.plans.evaluation import coverage, lists, stars
from tastegrid.sources.site import Site


def _predict_ratings(site: Site, reviews: DataFrame, keep_unknown: bool) -> DataFrame:
    return FactorModel.stored(site).predict(
        reviews,
        keep_unknown,
        users=site.users.select("user_id"),
        businesses=site.businesses.select("business_id", "state"),
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every dataset row whose user and business are in the model."""
    site = Site(spark, data_dir)
    predictions = _predict_ratings(site, site.reviews, keep_unknown=False)
    return predictions.select(*RATING_COLUMNS, "prediction")


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and the fraction of ratings that it can score."""
    site = Site(spark, data_dir)
    return stars.compute_overall_error(
        _predict_ratings(site, filter_rated_reviews(site.reviews), keep_unknown=True)
    )


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by state, year and user activity level."""
    site = Site(spark, data_dir)
    return stars.compute_error_by_segment(
        _predict_ratings(site, filter_rated_reviews(site.reviews), keep_unknown=True)
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out RMSE of the baseline mean predictors."""
    return stars.evaluate_mean_predictors(load_ratings(Site(spark, data_dir)))


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report id coverage across the model, dimension tables and ratings."""
    site = Site(spark, data_dir)
    model = FactorModel.stored(site)
    return coverage.compute_id_coverage(
        model, load_ratings(site), site.users, site.businesses
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings per state whose user or business is not in the training set."""
    return coverage.count_cold_starts(load_ratings(Site(spark, data_dir), "state"))


def ranking_metrics(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (5, 10)
) -> DataFrame:
    """Compute precision, recall and NDCG of the model's recommendations on held-out ratings."""
    site = Site(spark, data_dir)
    model = FactorModel.stored(site)
    return lists.compute_ranking_metrics(
        model, site.businesses, load_ratings(site), cutoffs
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report how often each business is recommended, including those that never are."""
    site = Site(spark, data_dir)
    return lists.compute_exposure(FactorModel.stored(site), site.businesses, count)


def state_filter_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recommendations lost per state by filtering after top-k selection."""
    site = Site(spark, data_dir)
    return lists.compare_pre_post_filtering(
        FactorModel.stored(site), site.businesses, site.requests
    )
