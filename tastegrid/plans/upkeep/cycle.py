"""The recurring refresh cycle: merge an incoming batch, retrain on the current ratings, and serve.

Each step reads only the previous step's persisted output, so the steps can also run separately.
"""

from pyspark.sql import DataFrame

from tastegrid.model.als import Settings, train
from tastegrid.model.factors import FactorModel
from tastegrid.plans.dataset.ratings import filter_rated_reviews
from tastegrid.plans.serving.requests import Recommender
from tastegrid.plans.upkeep.store import Store


def retrain(store: Store, settings: Settings = Settings()) -> FactorModel:
    """Fit a model to all stored ratings, and publish it in the store."""
    return train(filter_rated_reviews(store.ratings.read()), settings).save(
        store.model_folder
    )


def serve_from_store(
    store: Store, requests: DataFrame, user_id: str | None = None
) -> DataFrame:
    """Serve requests from the store's latest model and businesses, pre-filtered by state.

    Args:
        user_id: set when all requests come from one user, so that only their vector is read.
    """
    model = FactorModel.load(requests.sparkSession, store.model_folder)
    business_id_mapping = model.businesses.select("business_id", "business_id_numeric")
    user_detail_cols = ["user_id_numeric", "n_ratings"]
    recommender = Recommender(
        model if user_id is None else model.of_user(user_id),
        store.businesses.read()
        .select("business_id", "state")
        .join(business_id_mapping, "business_id"),
        filter_first=True,
        details=["business_id_numeric"],
        user_details=user_detail_cols,
    )
    return recommender.answer(requests).select(
        "request_id",
        "rec_rank",
        *user_detail_cols,
        "business_id",
        "business_id_numeric",
        "score"
    )
