"""Jobs that build and split the ratings dataset from a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.sampling import (
    FOLDS,
    SEED,
    SPLIT_WEIGHTS,
    assign_fold,
    held_out,
    assign_split,
)
from tastegrid.plans.dataset.ids import build_id_mappings
from tastegrid.plans.dataset.ratings import (
    RATING_COLUMNS,
    audit_join,
    load_dataset,
    load_ratings,
    write_dataset,
)
from tastegrid.sources.parquet import DEFAULT_FILES
from tastegrid.sources.schemas import ENTITIES_WITH_ID
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the distinct business, user, review and photo ids to consecutive integers."""
    site = Site(spark, data_dir)
    return build_id_mappings(
        {entity: site.read(entity.table) for entity in ENTITIES_WITH_ID}
    )


def ratings_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Join reviews to their users and businesses, with the numeric ids needed for training."""
    site = Site(spark, data_dir)
    path = output or scratch_path(spark, "dataset")
    return write_dataset(site.reviews, site.users, site.businesses, path, files)


def ratings_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that the dataset keeps or drops, by join status."""
    site = Site(spark, data_dir)
    return audit_join(site.reviews, site.users, site.businesses)


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each dataset row to a split deterministically, keeping duplicates together."""
    split = assign_split(F.col("review_id"), weights, seed)
    return load_dataset(Site(spark, data_dir)).select(
        *RATING_COLUMNS, split.alias("side")
    )


def fold_assign(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each rating outside the fixed test set to a cross-validation fold."""
    review_id = F.col("review_id")
    training = load_ratings(Site(spark, data_dir)).filter(~held_out(review_id))
    return training.select(
        review_id, "stars", assign_fold(review_id, folds, seed).alias("fold")
    )
