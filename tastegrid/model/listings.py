"""Predict factor vectors for cold-start (unrated) businesses from their listings.

The inputs are categorical features, such as category or price range, and the listed stars. One
multi-output ridge regression maps them to the vector. Tasks aggregate the normal equations, whose
size depends only on the feature count, and the penalty is chosen by generalised cross-validation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.block_scoring import to_matrix

MAX_CATEGORICAL_FEATURES = 500

_ATTRIBUTES = ("wifi", "price_range", "takeout", "parking")
_PENALTIES = np.logspace(3, -1, 17)
# A value above 1 stops cross-validation from overfitting when there are few listings.
_PARAMETER_COST = 1.4
# Every listing has the intercept and stars, so scale them up to regularise them less.
_CONSTANT_SCALE, _STARS_SCALE = 100.0, 10.0
_TYPICAL_STARS = 3.5


def _categorical_features() -> Column:
    scalar_cols = [
        "state",
        "city",
        "is_open",
        *(f"attributes.{name}" for name in _ATTRIBUTES),
    ]
    values = [
        F.concat(F.lit(f"{name}="), F.trim(F.col(name).cast("string")))
        for name in scalar_cols
    ]
    popularity = F.concat(
        F.lit("reviews="), F.floor(F.log2("review_count")).cast("string")
    )
    categories = F.split(F.coalesce("categories", F.lit("")), ",")
    features = F.array_compact(F.concat(categories, F.array(*values, popularity)))
    return F.array_distinct(
        F.transform(features, lambda feature: F.lower(F.trim(feature)))
    )


def _scaled_stars() -> Column:
    stars = F.coalesce("stars", F.lit(_TYPICAL_STARS))
    return _STARS_SCALE * (
        F.least(F.greatest(stars, F.lit(1)), F.lit(5)) - _TYPICAL_STARS
    )


def _known_feature_indices(
    feature_lists: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each feature found in ``vocabulary``."""
    feature_indices = pc.index_in(
        feature_lists.flatten(), pa.array(vocabulary, pa.string())
    )
    row_indices = pc.list_parent_indices(feature_lists).filter(
        feature_indices.is_valid()
    )
    return row_indices.to_numpy(), feature_indices.drop_null().to_numpy()


@dataclass(frozen=True)
class ListingModel:
    """Linear model that maps a listing to a factor vector.

    Attributes:
        traits: the categorical feature vocabulary.
        weights: one row of coefficients per categorical feature, then stars, then the intercept.
        mean: the mean vector of the training businesses.
    """

    traits: list[str]
    weights: np.ndarray
    mean: list[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, max_features: int = MAX_CATEGORICAL_FEATURES
    ) -> "ListingModel | None":
        """Fit the listings' ``features`` vectors using the most frequent categorical features.

        Return None if ``train_df`` is empty.
        """
        train_df = train_df.select(
            _categorical_features().alias("traits"),
            _scaled_stars().alias("stars"),
            "features",
        )
        counts = (
            train_df.select(F.explode("traits").alias("trait")).groupBy("trait").count()
        )
        vocabulary = [
            row.trait
            for row in counts.orderBy(F.desc("count"), "trait").take(max_features)
        ]
        gram = _compute_gram_matrix(train_df, vocabulary)
        if not gram.size:
            return None
        num_inputs = len(vocabulary) + 2
        num_rows = gram[num_inputs - 1, num_inputs - 1] / _CONSTANT_SCALE**2
        mean = gram[num_inputs - 1, num_inputs:] / _CONSTANT_SCALE / num_rows
        return cls(
            vocabulary, _fit_best_ridge(gram, num_inputs, num_rows), mean.tolist()
        )

    def features(self) -> Column:
        """Predict each listing's vector, ignoring missing and out-of-vocabulary features."""
        vocabulary, weights = self.traits, self.weights

        @F.arrow_udf("array<float>")
        def predict_vectors(feature_lists: pa.Array, stars: pa.Array) -> pa.Array:
            vectors = (
                np.outer(stars.to_numpy(), weights[-2]) + _CONSTANT_SCALE * weights[-1]
            )
            row_indices, feature_indices = _known_feature_indices(
                feature_lists, vocabulary
            )
            np.add.at(vectors, row_indices, weights[feature_indices])
            offsets = np.arange(len(vectors) + 1) * weights.shape[1]
            return pa.ListArray.from_arrays(offsets, vectors.ravel().astype(np.float32))

        return predict_vectors(_categorical_features(), _scaled_stars())


def _compute_gram_matrix(train_df: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Compute the joint Gram matrix of the regression inputs and target vector components."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = 0
        for batch in batches:
            multi_hot = np.zeros((len(batch), len(vocabulary)))
            multi_hot[_known_feature_indices(batch["traits"], vocabulary)] = 1
            intercept = np.full(len(batch), _CONSTANT_SCALE)
            values = np.column_stack(
                [multi_hot, batch["stars"], intercept, to_matrix(batch["features"])]
            )
            partial_gram = partial_gram + values.T @ values
        if np.ndim(partial_gram):
            rows, columns = np.nonzero(
                np.triu(partial_gram != 0) | np.eye(len(partial_gram), dtype=bool)
            )
            yield pa.record_batch(
                {"i": rows, "j": columns, "total": partial_gram[rows, columns]}
            )

    entries = (
        train_df.mapInArrow(aggregate_partition, "i long, j long, total double")
        .groupBy("i", "j")
        .sum("total")
    )
    rows, columns, totals = (column.to_numpy() for column in entries.toArrow().columns)
    gram = np.zeros((rows.max(initial=-1) + 1,) * 2)
    gram[rows, columns] = gram[columns, rows] = totals
    return gram


def _fit_best_ridge(gram: np.ndarray, num_inputs: int, num_rows: float) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(gram[:num_inputs, :num_inputs])
    projected = eigvecs.T @ gram[:num_inputs, num_inputs:]
    sum_squares = gram[num_inputs:, num_inputs:].trace()

    def compute_gcv_score(penalty: float) -> float:
        explained = (eigvals + 2 * penalty) / (eigvals + penalty) ** 2 @ projected**2
        residual_dof = (
            num_rows - _PARAMETER_COST * (eigvals / (eigvals + penalty)).sum()
        )
        return (
            (sum_squares - explained.sum()) / residual_dof**2
            if residual_dof > 1
            else np.inf
        )

    return eigvecs @ (
        projected / (eigvals + min(_PENALTIES, key=compute_gcv_score))[:, None]
    )
