"""Coverage reports on the ids that a model cannot score, which all error metrics exclude."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sampling import held_out
from tastegrid.functions.vectors import is_zero
from tastegrid.model.factors import FactorModel
from tastegrid.operators.skew_join import FactTable
from tastegrid.sources.scratch import materialize


def _compute_side_coverage(
    side: str, dimension: DataFrame, ratings: DataFrame, vectors: DataFrame
) -> DataFrame:
    key, present = f"{side}_id", F.lit(True)
    id_sources = [
        dimension.select(key, present.alias("listed")),
        ratings.select(key, present.alias("rated")),
        vectors.select(
            key, present.alias("in_model"), is_zero(F.col("features")).alias("zero")
        ),
    ]
    flags = "listed", "rated", "in_model", "zero"
    id_flags = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_sources)
        .groupBy(key)
        .agg(*((F.count_if(flag) > 0).alias(flag) for flag in flags))
    )
    in_dimension, in_ratings, in_model, has_zero_vector = map(F.col, flags)
    return id_flags.agg(
        F.lit(side).alias("side"),
        F.count_if(in_dimension).alias("listed"),
        F.count_if(in_ratings).alias("rated"),
        F.count_if(in_model).alias("in_model"),
        F.count_if(in_ratings & ~in_model).alias("rated_not_in_model"),
        F.count_if(in_model & ~in_dimension).alias("in_model_not_listed"),
        F.count_if(has_zero_vector).alias("zero_vectors"),
    )


def compute_id_coverage(
    model: FactorModel, ratings: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count user and business id overlap across the dimension tables, ratings and model."""
    return _compute_side_coverage("user", users, ratings, model.users).unionByName(
        _compute_side_coverage("business", businesses, ratings, model.businesses)
    )


def count_cold_starts(ratings: DataFrame) -> DataFrame:
    """Count held-out ratings per ``state`` by whether their user and business occur in training."""
    is_test = F.col("tested")
    split = ratings.select(
        "user_id", "business_id", "state", held_out(F.col("review_id")).alias("tested")
    )
    split = materialize(split, "split")
    test_facts = FactTable(split.filter(is_test))
    for key in "user_id", "business_id":
        train_ids = (
            split.filter(~is_test)
            .select(key, F.lit(True).alias(f"warm_{key}"))
            .distinct()
        )
        test_facts = test_facts.join(train_ids, key, "left")
    cold_user = F.col("warm_user_id").isNull()
    cold_business = F.col("warm_business_id").isNull()
    return test_facts.rows.groupBy("state").agg(
        F.count("*").alias("test_rows"),
        F.count_if(~cold_user & ~cold_business).alias("warm_rows"),
        F.count_if(cold_user & ~cold_business).alias("cold_user_rows"),
        F.count_if(~cold_user & cold_business).alias("cold_business_rows"),
        F.count_if(cold_user & cold_business).alias("cold_both_rows"),
    )
