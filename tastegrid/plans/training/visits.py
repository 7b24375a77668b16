"""Implicit-feedback recommendations based on visit counts rather than star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sampling import held_out
from tastegrid.model.als import Settings, train
from tastegrid.plans.dataset.ratings import (
    join_dimensions,
    build_user_business_mappings,
)
from tastegrid.plans.serving.lists import recommend_top_k
from tastegrid.sources.scratch import materialize

VISIT_SETTINGS = Settings(rank=16, iterations=10, penalty=2.0, confidence=10.0)


def count_visits(
    reviews: DataFrame, tips: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count ``visits`` (reviews plus tips) per known user and business, with their numeric ids."""
    key_cols = "user_id", "business_id"
    interactions = reviews.select(*key_cols).union(tips.select(*key_cols))
    indexed = join_dimensions(
        interactions, *build_user_business_mappings(users, businesses)
    )
    return indexed.groupBy(indexed.columns).agg(F.count("*").alias("visits"))


def recommend_from_visits(
    visits: DataFrame, model_path: str, count: int, settings: Settings = VISIT_SETTINGS
) -> DataFrame:
    """Train an implicit-feedback model and return each of its users' top unvisited businesses.

    10% of the (user, business) pairs are held out and treated as unseen in both training and
    ranking, so that recall can be measured on them.
    """
    train_visits = visits.filter(~held_out(F.concat("user_id", "business_id")))
    train_visits = materialize(
        train_visits.withColumnRenamed("visits", "stars"), "visits"
    )
    model = train(train_visits, settings).save(model_path)
    return recommend_top_k(
        model.user_vectors, model.business_vectors, count, seen=train_visits
    )
