"""Tests for cold-start business vectors: reported RMSE, accuracy, and the saved model."""

from collections import defaultdict

import numpy as np
import pytest

from tastegrid.model.factors import FactorModel
from tastegrid.plans.training.queries import cold_business_vectors
from tests.brute_force import rmse
from tests.support import (
    assert_same_rows,
    sample_folder,
    sql_rows,
    read_stored_vectors,
    to_vector_dict,
    write_site,
)


def test_reported_rmse_matches_saved_vectors(spark, either_folder, tmp_path):
    result = cold_business_vectors(spark, either_folder, str(tmp_path))
    user_vectors, stored_vectors = (
        read_stored_vectors(either_folder, side) for side in ("user", "business")
    )
    listed_ids = {
        key for (key,) in sql_rows("SELECT business_id FROM businesses", either_folder)
    }
    saved_vectors = to_vector_dict(
        FactorModel.load(spark, str(tmp_path)).business_vectors
    )
    assert saved_vectors.keys() == listed_ids | stored_vectors.keys()
    assert all(
        (saved_vectors[key] == vector).all() for key, vector in stored_vectors.items()
    )

    ratings = defaultdict(list)
    from_clause = "FROM reviews WHERE stars NOTNULL"
    for user, key, stars in sql_rows(
        f"SELECT user_id, business_id, stars {from_clause}", either_folder
    ):
        ratings[key] += [(user_vectors[user], stars)] if user in user_vectors else []

    def compute_rmse(key, vector):
        residuals = [
            user_vector @ vector - stars for user_vector, stars in ratings[key]
        ]
        return rmse(residuals) if residuals else None

    mean = np.mean(
        [stored_vectors[key] for key in listed_ids & stored_vectors.keys()], axis=0
    )
    expected = [
        (
            key,
            saved_vectors[key].tolist(),
            len(ratings[key]),
            compute_rmse(key, saved_vectors[key]),
            compute_rmse(key, mean),
        )
        for key in listed_ids - stored_vectors.keys()
    ]
    assert_same_rows(result, expected)


def test_cold_start_vectors_outperform_mean_baseline(spark):
    result = cold_business_vectors(spark, sample_folder("sf0.1"))
    ratio = "sqrt(sum(n_ratings * rmse * rmse) / sum(n_ratings * baseline_rmse * baseline_rmse))"
    assert result.selectExpr(ratio).first()[0] < 0.95


def test_new_business_vectors_are_predicted_from_category(spark, tmp_path):
    category_vectors = {"Bars": [1.0, 0.0], "Gyms": [0.0, 2.0]}
    categories = list(category_vectors) * 21
    tables = {
        "businesses": [
            {"business_id": f"b{n}", "categories": c} for n, c in enumerate(categories)
        ],
        "business_factors": [
            {"business_id": f"b{n}", "features": category_vectors[c]}
            for n, c in enumerate(categories[:-3])
        ],
    }
    result = cold_business_vectors(spark, write_site(tmp_path, tables))
    vectors = dict(result.select("business_id", "features").collect())
    assert (
        vectors["b39"]
        == vectors["b41"]
        == pytest.approx(category_vectors["Gyms"], abs=0.02)
    )
    assert vectors["b40"] == pytest.approx(category_vectors["Bars"], abs=0.02)
