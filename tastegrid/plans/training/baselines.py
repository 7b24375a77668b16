"""Bias-only baseline for benchmarking the factor model."""

from pyspark.sql import DataFrame

from tastegrid.model.als import by_numeric_ids
from tastegrid.model.biases import fit_biases
from tastegrid.model.factors import union_sides
from tastegrid.plans.dataset.ratings import (
    join_dimensions,
    build_user_business_mappings,
    filter_rated_reviews,
)


def _restore_string_ids(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    id_col, numeric_id_col = dictionary.columns
    return dictionary.join(
        rows.withColumnRenamed(id_col, numeric_id_col), numeric_id_col
    ).drop(numeric_id_col)


def compute_rating_biases(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return ``n_ratings`` and ``bias`` for each user and business, keyed by ``side`` and ``id``.

    Fitting makes many passes over the ratings, so it uses numeric ids, which are cheaper to cache
    and join.
    """
    id_mappings = build_user_business_mappings(users, businesses)
    ratings = by_numeric_ids(
        join_dimensions(filter_rated_reviews(reviews), *id_mappings)
    )
    return union_sides(*map(_restore_string_ids, fit_biases(ratings), id_mappings))
