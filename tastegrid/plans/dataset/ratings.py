"""Join reviews to users and businesses.

The *dataset* is every review, including duplicates, that matches both dimension tables.
*Ratings* are its rows with non-null stars. *Indexed* rows also include the numeric ids.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.numbering import add_numeric_id
from tastegrid.operators.skew_join import FactTable, HotKeys
from tastegrid.plans.dataset.ids import build_id_mapping
from tastegrid.session import in_parallel, run_concurrently
from tastegrid.sources.parquet import DEFAULT_FILES, repartition_for_write, write_table
from tastegrid.sources.scratch import materialize
from tastegrid.sources.site import Site

log = logging.getLogger(__name__)

RATING_COLUMNS = ("review_id", "user_id", "business_id", "stars")
DATASET_COLUMNS = (
    "business_id",
    "user_id",
    "review_id_numeric",
    "review_id",
    "stars",
    "user_id_numeric",
    "business_id_numeric",
)
PREVIEW_ROWS = 5


def join_dimensions(
    df: DataFrame, users: DataFrame, businesses: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows with a matching user and business, and add the dimensions' other columns."""
    facts = FactTable(df, hot=hot)
    for dimension, key in (users, "user_id"), (businesses, "business_id"):
        facts = facts.join(
            dimension, key, "semi" if dimension.columns == [key] else "inner"
        )
    return facts.rows


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews with non-null ``stars``."""
    return reviews.filter(F.col("stars").isNotNull())


def load_dataset(site: Site) -> DataFrame:
    """Load the site's dataset without numeric ids."""
    users = site.users.select("user_id")
    businesses = site.businesses.select("business_id")
    return join_dimensions(site.reviews, users, businesses)


def load_ratings(site: Site, *business_columns: str) -> DataFrame:
    """Load the site's ratings with the given business columns."""
    businesses = site.businesses.select("business_id", *business_columns)
    return join_dimensions(
        filter_rated_reviews(site.reviews), site.users.select("user_id"), businesses
    )


def build_user_business_mappings(
    users: DataFrame, businesses: DataFrame
) -> list[DataFrame]:
    """Build the user and business id mappings."""
    dimensions = [(users, "user_id"), (businesses, "business_id")]
    return in_parallel(
        users.sparkSession, lambda args: build_id_mapping(*args), dimensions
    )


def load_indexed_ratings(site: Site, *review_columns: str | Column) -> DataFrame:
    """Materialize the site's ids, stars and any extra columns for repeated reads in training."""
    reviews = filter_rated_reviews(site.reviews).select(
        "user_id", "business_id", "stars", *review_columns
    )
    indexed = join_dimensions(
        reviews, *build_user_business_mappings(site.users, site.businesses)
    )
    return materialize(indexed, "ratings")


def _index_reviews(reviews: DataFrame) -> DataFrame:
    if "review_id_numeric" in reviews.columns:
        return reviews
    return add_numeric_id(
        reviews.select(*RATING_COLUMNS), ["review_id"], "review_id_numeric"
    )


def build_dataset(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Build the indexed dataset from tables with or without existing numeric ids.

    Reviews without numeric ids are numbered by ascending ``review_id`` before any are dropped.
    """
    indexed_reviews, id_mappings = run_concurrently(
        reviews.sparkSession,
        lambda: _index_reviews(reviews),
        lambda: build_user_business_mappings(users, businesses),
    )
    return join_dimensions(indexed_reviews, *id_mappings).select(*DATASET_COLUMNS)


def write_dataset(
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    output: str,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Overwrite ``output`` with the indexed dataset, read it back, and log a preview."""
    df = build_dataset(reviews, users, businesses)
    dataset, counts = write_table(
        repartition_for_write(df, files, by="review_id_numeric"), output
    )
    for row in dataset.take(PREVIEW_ROWS):
        log.info("%s", row.asDict())
    log.info("saved a dataset of %d rows in %s", counts["rows"], output)
    return dataset


def audit_join(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count the reviews by whether their user and business are known, unknown or missing."""
    facts, statuses = FactTable(reviews), []
    for dimension, entity in (users, "user"), (businesses, "business"):
        key = f"{entity}_id"
        status_column = f"{entity}_status"
        facts = facts.join(
            dimension.select(key, F.lit("known").alias(status_column)), key, "left"
        )
        unmatched_status = F.when(F.col(key).isNull(), "missing").otherwise("unknown")
        statuses.append(
            F.coalesce(status_column, unmatched_status).alias(status_column)
        )
    return facts.rows.groupBy(statuses).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("review_id").alias("n_reviews"),
        F.count_if(F.col("stars").isNull()).alias("null_stars"),
        F.count_if(~F.col("stars").between(1, 5)).alias("odd_stars"),
    )
