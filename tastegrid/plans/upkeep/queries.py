"""Queries that apply a data directory's export to versioned copies of its tables.

Each copy is persisted in ``output`` for reuse by later calls, or in scratch storage by default.
"""

from pyspark.sql import DataFrame, SparkSession
from tastegrid.plans.serving.requests import create_single_request
from tastegrid.plans.upkeep.cycle import serve_from_store, retrain
from tastegrid.plans.upkeep.merging import merge_dimension, merge_reviews
from tastegrid.plans.upkeep.refresh import extend_ids, refresh_ratings
from tastegrid.plans.upkeep.store import Store
from tastegrid.sources.schemas import BUSINESS, USER
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site
from tastegrid.sources.versions import VersionedTable


def _open_site_and_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Site, VersionedTable]:
    return Site(spark, data_dir), VersionedTable(
        spark, output or scratch_path(spark, "stored")
    )


def upsert_businesses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming businesses and return the serving columns with each row's outcome."""
    site, table = _open_site_and_table(spark, data_dir, output)
    serving_columns = "name", "address", "city", "state", "stars", "review_count"
    merged = merge_dimension(
        table, site.businesses, site.export, BUSINESS, compared=serving_columns
    )
    return merged.select("business_id", *serving_columns, "outcome")


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming users into the user table."""
    site, table = _open_site_and_table(spark, data_dir, output)
    return merge_dimension(table, site.users, site.export, USER)


def upsert_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming reviews into the review table, keeping the latest version of each."""
    site, table = _open_site_and_table(spark, data_dir, output)
    merged = merge_reviews(table, site.reviews, site.export)
    return merged.select(
        "review_id", "user_id", "business_id", "stars", "date", "outcome"
    )


def ratings_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the ratings dataset from the export and return the changes."""
    site, table = _open_site_and_table(spark, data_dir, output)
    id_table = VersionedTable(spark, f"{table.versions.root}/ids")
    ids = extend_ids(id_table, site.users, site.businesses, site.export)
    changes = refresh_ratings(
        table, site.reviews, site.users, site.businesses, site.export, ids
    )
    return changes.drop("user_id_numeric", "business_id_numeric")


def extend_numeric_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign numeric ids to the export's new users and businesses, preserving existing ids."""
    site, table = _open_site_and_table(spark, data_dir, output)
    return extend_ids(table, site.users, site.businesses, site.export)
