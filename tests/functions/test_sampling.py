from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegrid.functions.sampling import assign_fold, held_out, assign_split
from tests import brute_force
from tests.support import rows_of


@pytest.fixture
def keys(spark):
    return spark.range(12_000).select(F.format_string("ré-%d", "id").alias("key"))


def test_splits_match_weights_and_are_independent_of_folds(keys):
    weights = {"train": 3, "unused": 0, "test": 1}
    assignments_df = keys.select(
        assign_split(F.col("key"), weights), assign_fold(F.col("key"), 2)
    )
    expected = {
        ("train", 0): 4500,
        ("train", 1): 4500,
        ("test", 0): 1500,
        ("test", 1): 1500,
    }
    assert Counter(rows_of(assignments_df)) == pytest.approx(expected, abs=160)


def test_holdout_set_is_reproducible_outside_spark(keys):
    for key, is_held_out in rows_of(keys.select("key", held_out(F.col("key")))):
        assert is_held_out == brute_force.held_out(key)


def test_rejects_invalid_weights_and_fold_counts(keys):
    for weights in {"a": 0, "b": 0}, {"a": 2, "b": -1}:
        with pytest.raises(ValueError, match="weights"):
            assign_split(keys["key"], weights)
    with pytest.raises(ValueError, match="at least 2 folds"):
        assign_fold(keys["key"], 1)
