import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from tastegrid.model.factors import FactorModel
from tests.brute_force import rmse
from tests.support import assert_same_rows, create_df, rows_of

RATINGS_SCHEMA = "user_id int, business_id int, stars double"
NOISE = 0.1


def low_rank_ratings(spark):
    """Return training and test ratings drawn from a rank-2 matrix with Gaussian noise."""
    rng = np.random.default_rng(4)
    stars = rng.uniform(0, 2, (80, 2)) @ rng.uniform(0, 2, (2, 50))
    stars += rng.normal(0, NOISE, stars.shape)
    rows = [
        (*index, stars[tuple(index)])
        for index in rng.permutation(list(np.ndindex(80, 50)))
    ]
    return create_df(spark, RATINGS_SCHEMA, rows[:2000]), create_df(
        spark, RATINGS_SCHEMA, rows[2000:] + [(99, 0, 1.0)]
    )


def test_predictions_match_mllib(spark):
    train_df, test_df = low_rank_ratings(spark)
    columns = {"userCol": "user_id", "itemCol": "business_id", "ratingCol": "stars"}
    mllib_model = ALS(maxIter=1, seed=1, coldStartStrategy="drop", **columns).fit(
        train_df
    )
    expected_df = mllib_model.transform(test_df)
    actual_df = (
        FactorModel.from_mllib(mllib_model).predict(test_df).select(expected_df.columns)
    )
    assert_same_rows(actual_df, rows_of(expected_df), tolerance=1e-5)


def get_shuffle_and_cache_ids(spark):
    """Return the IDs of shuffles whose files Spark retains and the IDs of cached RDDs."""
    context = spark.sparkContext._jsc.sc()
    registries = (
        context.env().mapOutputTracker().shuffleStatuses(),
        context.getPersistentRDDs(),
    )
    return [set(registry.keys().mkString(" ").split()) for registry in registries]
