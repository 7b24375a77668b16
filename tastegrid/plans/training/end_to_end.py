"""End-to-end pipeline from raw lines to tables, ratings, an evaluated model and recommendations.

Each stage publishes its output under the run directory. Rerunning with the same directory skips
completed stages and ignores partial output from an interrupted run. Use a new directory for
each new export.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.als import Settings, train
from tastegrid.model.errors import accuracy
from tastegrid.model.factors import FactorModel
from tastegrid.plans.dataset.ratings import filter_rated_reviews, write_dataset
from tastegrid.plans.ingest.conversion import convert_entity
from tastegrid.plans.serving.catalogue import get_latest_businesses, get_candidates
from tastegrid.plans.serving.lists import recommend_top_k
from tastegrid.plans.training.experiments import standing_split
from tastegrid.session import in_parallel
from tastegrid.sources.parquet import DEFAULT_FILES, write_table
from tastegrid.sources.schemas import BUSINESS, ENTITIES, REVIEW, USER, Entity
from tastegrid.sources.versions import VersionedTable, VersionStore

log = logging.getLogger(__name__)


class EndToEndPipeline:
    """Resumable pipeline for one export, writing to ``run_dir`` with ``files`` files per table."""

    def __init__(
        self,
        export: DataFrame,
        run_dir: str,
        settings: Settings = Settings(),
        files: int = DEFAULT_FILES,
    ) -> None:
        self._spark = export.sparkSession
        self._export = export
        self._folder = run_dir
        self._settings = settings
        self._files = files

    def recommendations(self, count: int = 5) -> DataFrame:
        """Run any pending stages and return each model user's recommendations and the test RMSE."""
        entities = list(ENTITIES.values())
        tables = dict(zip(entities, in_parallel(self._spark, self._table, entities)))
        reviews = filter_rated_reviews(tables[REVIEW]).filter(
            F.col("review_id").isNotNull()
        )
        sources = reviews, tables[USER], tables[BUSINESS]
        ratings = self._stage(
            "ratings",
            lambda output_path: write_dataset(*sources, output_path, self._files),
        )
        train_ratings, test_ratings = standing_split(ratings)
        model = self._model(train_ratings)

        def write_recommendations(output_path: str) -> DataFrame:
            test_rmse = accuracy(model, test_ratings).rmse
            log.info("the model's error on held-out ratings is %s", test_rmse)
            candidates = get_candidates(
                model, get_latest_businesses(tables[BUSINESS]), "name", "state"
            )
            recommendations = recommend_top_k(model.user_vectors, candidates, count)
            with_rmse = recommendations.withColumn(
                "test_rmse", F.lit(test_rmse).cast("double")
            )
            return write_table(with_rmse, output_path)[0]

        return self._stage("recommendations", write_recommendations)

    def _table(self, entity: Entity) -> DataFrame:
        def convert(output_path: str) -> DataFrame:
            return convert_entity(self._export, entity, output_path, self._files).table

        return self._stage(entity.table, convert)

    def _model(self, train_ratings: DataFrame) -> FactorModel:
        path = f"{self._folder}/model"
        if VersionStore(self._spark, path).exist():
            log.info("model: already done")
            return FactorModel.load(self._spark, path)
        return train(train_ratings, self._settings).save(path)

    def _stage(self, name: str, write_fn: Callable[[str], DataFrame]) -> DataFrame:
        table = VersionedTable(self._spark, f"{self._folder}/{name}")
        if table.exists():
            log.info("%s: already done", name)
            return table.read()
        with table.versions.publishing() as output_path:
            return write_fn(output_path)
