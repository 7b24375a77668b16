"""Incremental model updates and retraining from the review stream."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.als import Settings, train, user_equations
from tastegrid.model.factors import FactorModel
from tastegrid.operators.least_squares import Ridge, add_equations
from tastegrid.operators.skew_join import skew_join
from tastegrid.plans.dataset.ratings import (
    RATING_COLUMNS,
    join_dimensions,
    build_user_business_mappings,
    filter_rated_reviews,
)
from tastegrid.sources.scratch import materialize
from tastegrid.sources.versions import VersionStore
from tastegrid.streaming.feed import Feed
from tastegrid.streaming.sinks import AppendTable, UpsertTable

log = logging.getLogger(__name__)

_NORMAL_EQUATIONS_SCHEMA = (
    "user_id string, n_ratings bigint, gram array<double>, moment array<double>"
)
_USER_VECTORS_SCHEMA = "user_id string, n_ratings bigint, features array<double>"
_SCORED_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, "
    "model_version int, prediction double"
)
_INDEXED_SCHEMA = (
    f"{_SCORED_SCHEMA}, user_id_numeric int, business_id_numeric int, numbering string"
)


def track_user_vectors(
    review_feed: Feed,
    model: FactorModel,
    output_dir: str,
    penalty: float = Settings.penalty,
) -> UpsertTable:
    """Maintain each user's least-squares vector, holding the model's business vectors fixed.

    Each user's fixed-size normal equations are stored alongside the vectors. Each micro-batch is
    joined independently, which splits its own skewed keys, and then added to those equations.
    """
    spark = review_feed.rows.sparkSession
    key_columns = ["user_id"]
    ridge = Ridge(model.rank, penalty)
    equations_table = UpsertTable(
        spark, f"{output_dir}/equations", _NORMAL_EQUATIONS_SCHEMA, key_columns
    )
    vectors_table = UpsertTable(
        spark, f"{output_dir}/user_factors", _USER_VECTORS_SCHEMA, key_columns
    )

    def upsert_vectors(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = user_equations(
            skew_join(batch_df, model.business_vectors, "business_id"), model.rank
        )
        previous_df = equations_table.read(
            before=batch_id, among=batch_df.select(key_columns)
        )
        updated_df = equations_table.write(
            add_equations(delta_df, previous_df, "user_id"), batch_id
        )
        vectors_table.write(ridge.solve(updated_df, "user_id"), batch_id)

    review_feed.run(
        filter_rated_reviews(review_feed.rows)
        .select(*RATING_COLUMNS)
        .dropna(subset=key_columns),
        upsert_vectors,
        output_dir,
    )
    return vectors_table


def _fingerprint(id_mappings: list[DataFrame]) -> str:
    """Return a hash of the ID mappings that changes when an ID is added, removed or reindexed."""
    digests = (
        df.agg(F.bit_xor(F.xxhash64(*df.columns))).first()[0] for df in id_mappings
    )
    return ":".join(map(str, digests))


def _reindex_ratings(
    history_df: DataFrame, id_mappings: list[DataFrame], fingerprint: str
) -> DataFrame:
    """Return ratings that have current numeric IDs, rejoining only rows with stale mappings."""
    columns = ["user_id", "business_id", "stars"]
    is_current = F.col("numbering").eqNullSafe(fingerprint)
    current_df = history_df.filter(is_current).select(
        *columns, "user_id_numeric", "business_id_numeric"
    )
    stale_df = history_df.filter(~is_current).select(columns)
    if stale_df.isEmpty():
        return current_df
    return current_df.unionByName(
        materialize(join_dimensions(stale_df, *id_mappings), "ratings")
    )


def retrain_continuously(
    review_feed: Feed,
    users_df: DataFrame,
    businesses_df: DataFrame,
    initial_model: FactorModel,
    output_dir: str,
    settings: Settings = Settings(),
    retrain_every: int = 1,
) -> AppendTable:
    """Score each incoming rating with the current model, then retrain on the full history.

    Models are published in ``<output_dir>/model``: version 0 is ``initial_model``, and version
    n + 1 is trained after batch n. No rating is scored by a model that was trained on it, so the
    returned predictions provide a running out-of-sample evaluation. A prediction is null if the
    user or business was missing from the model that scored it.

    Ratings are stored with their numeric IDs, so training avoids shuffling the history to look
    them up again as long as the user and business ID mappings are unchanged.

    Args:
        retrain_every: retrain once this many batches have passed and the latest has a rating.
            Each training run reads the full history, so consider raising it for frequent batches.
    """
    spark = users_df.sparkSession
    model_path = f"{output_dir}/model"
    model_store = VersionStore(spark, model_path)
    if not model_store.exist():
        initial_model.save(model_path)
    history_table = AppendTable(spark, f"{output_dir}/scored", _INDEXED_SCHEMA)
    id_mappings = build_user_business_mappings(users_df, businesses_df)
    mapping_kwargs = dict(zip(("users", "businesses"), id_mappings))
    fingerprint = _fingerprint(id_mappings)

    def score_and_retrain(batch_df: DataFrame, batch_id: int) -> None:
        current_model = FactorModel.load(spark, model_path, before=batch_id + 1)
        predictions_df = current_model.predict(
            batch_df, keep_unknown=True, **mapping_kwargs
        )
        metadata_columns = {
            "model_version": F.lit(current_model.version),
            "numbering": F.lit(fingerprint),
        }
        appended_df = history_table.write(
            predictions_df.withColumns(metadata_columns), batch_id
        )

        should_retrain = (
            batch_id + 1 - current_model.version >= retrain_every
            and not appended_df.isEmpty()
        )
        if should_retrain and not model_store.folder_of(batch_id + 1):
            ratings_df = _reindex_ratings(
                history_table.read(), id_mappings, fingerprint
            )
            new_model = train(ratings_df, settings).save(
                model_path, version=batch_id + 1
            )
            log.info(
                "published model %d, from %d ratings",
                batch_id + 1,
                new_model.notes["train_rows"],
            )

    review_feed.run(
        filter_rated_reviews(review_feed.rows).select(*RATING_COLUMNS),
        score_and_retrain,
        output_dir,
    )
    return AppendTable(spark, f"{output_dir}/scored", _SCORED_SCHEMA)
