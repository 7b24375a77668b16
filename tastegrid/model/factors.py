"""Latent factor model that predicts ratings as the dot product of user and business vectors."""

import json
from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.functions.vectors import dot
from tastegrid.operators.skew_join import FactTable
from tastegrid.session import in_parallel
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.site import Site
from tastegrid.sources.versions import VersionStore

SIDES = ("user", "business")


def union_sides(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union user and business rows into one DataFrame keyed by ``side`` and ``id``."""
    users, businesses = (
        df.withColumnRenamed(f"{side}_id", "id").select(F.lit(side).alias("side"), "*")
        for side, df in zip(SIDES, (users, businesses))
    )
    return users.unionByName(businesses)


class FactorModel:
    """User and business factor tables and their metadata.

    Attributes:
        users: ``user_id`` and ``features``. A trained model adds ``n_ratings`` and its id
            mapping, ``user_id_numeric``.
        businesses: the same for businesses.
        notes: JSON-serializable metadata, such as hyperparameters and metrics.
        version: the model's version number in the folder it was loaded from.
    """

    def __init__(
        self,
        users: DataFrame,
        businesses: DataFrame,
        notes: Mapping[str, Any] | None = None,
        version: int | None = None,
    ) -> None:
        self.users = users
        self.businesses = businesses
        self.notes = dict(notes or {})
        self.version = version

    @classmethod
    def stored(cls, site: Site) -> "FactorModel":
        """Load the site's serving model: its latest published version, else its factor tables."""
        if VersionStore(site.spark, site.model_folder).exist():
            return cls.load(site.spark, site.model_folder)
        return cls(site.user_factors, site.business_factors)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, before: int | None = None
    ) -> "FactorModel":
        """Load the latest model in ``path``, or the latest with a version below ``before``."""
        version, folder = VersionStore(spark, path).latest(before)
        metadata = json.loads(FileSystemPath(spark, f"{folder}/model.json").read())
        users, businesses = (
            spark.read.schema(StructType.fromJson(metadata[side])).parquet(
                f"{folder}/{side}_factors"
            )
            for side in SIDES
        )
        return cls(users, businesses, metadata["notes"], version)

    @classmethod
    def from_mllib(cls, model: ALSModel) -> "FactorModel":
        """Wrap an MLlib model's factors. Ids are numeric until ``with_text_ids`` is applied."""
        return cls(
            model.userFactors.withColumnRenamed("id", "user_id"),
            model.itemFactors.withColumnRenamed("id", "business_id"),
            {"rank": model.rank},
        )

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        if "rank" in self.notes:
            return self.notes["rank"]
        first_row = self.businesses.select("features").first()
        return len(first_row["features"]) if first_row else 1

    @property
    def user_vectors(self) -> DataFrame:
        """The ``user_id`` and ``features`` columns of the user factors."""
        return self.users.select("user_id", "features")

    @property
    def business_vectors(self) -> DataFrame:
        """The ``business_id`` and ``features`` columns of the business factors."""
        return self.businesses.select("business_id", "features")

    def of_user(self, user_id: str) -> "FactorModel":
        """Return the model filtered to one user; the predicate is pushed down to the scan."""
        user_factors = self.users.filter(F.col("user_id") == user_id)
        return FactorModel(user_factors, self.businesses, self.notes, self.version)

    def noting(self, **notes: Any) -> "FactorModel":
        """Return a copy of the model with ``notes`` merged into its metadata."""
        return FactorModel(
            self.users, self.businesses, {**self.notes, **notes}, self.version
        )

    def with_text_ids(self, ratings: DataFrame) -> "FactorModel":
        """Map numeric ids back to string ids using the indexed ratings the model was trained on."""

        def restore_ids(vectors: DataFrame, key: str) -> DataFrame:
            numeric_key = f"{key}_numeric"
            id_mapping = ratings.groupBy(key, numeric_key).agg(
                F.count("stars").alias("n_ratings")
            )
            joined = id_mapping.join(
                vectors.withColumnRenamed(key, numeric_key), numeric_key
            )
            return joined.select(key, numeric_key, "n_ratings", "features")

        return FactorModel(
            restore_ids(self.user_vectors, "user_id"),
            restore_ids(self.business_vectors, "business_id"),
            self.notes,
        )

    def save(self, path: str, version: int | None = None) -> "FactorModel":
        """Publish the model to ``path``, superseding earlier versions, and return it reloaded.

        Factor tables and metadata are published atomically, so ``load`` never mixes two versions.
        """
        spark = self.users.sparkSession
        factors = dict(zip(SIDES, (self.users, self.businesses)))
        with VersionStore(spark, path).publishing(version) as folder:
            in_parallel(
                spark,
                lambda side: factors[side].write.parquet(f"{folder}/{side}_factors"),
                SIDES,
            )
            schemas = {side: df.schema.jsonValue() for side, df in factors.items()}
            metadata_json = json.dumps({"notes": self.notes, **schemas}, indent=2)
            FileSystemPath(spark, f"{folder}/model.json").create(metadata_json)
        return FactorModel.load(
            spark, path, before=None if version is None else version + 1
        )

    def predict(
        self,
        rows: DataFrame | FactTable,
        keep_unknown: bool = False,
        users: DataFrame | None = None,
        businesses: DataFrame | None = None,
    ) -> DataFrame:
        """Add an unclipped ``prediction`` column to rows with ``user_id`` and ``business_id``.

        Args:
            keep_unknown: keep the rows that the model cannot score, with a null prediction.
            users: a table to inner-join on ``user_id`` in the same shuffle as the vectors.
            businesses: likewise on ``business_id``.
        """
        facts = rows if isinstance(rows, FactTable) else FactTable(rows)
        for join_key, dimension, vectors in (
            ("user_id", users, self.user_vectors),
            ("business_id", businesses, self.business_vectors),
        ):
            if dimension is not None:
                facts = facts.join(dimension, join_key)
            renamed_vectors = vectors.withColumnRenamed(
                "features", f"_{join_key}_features"
            )
            facts = facts.join(
                renamed_vectors, join_key, "left" if keep_unknown else "inner"
            )
        feature_cols = "_user_id_features", "_business_id_features"
        return facts.rows.withColumn("prediction", dot(*feature_cols, self.rank)).drop(
            *feature_cols
        )
