"""Ingestion queries over a data directory.

Tables are written to ``output`` (scratch space by default), and the result is read back from there.
``files`` sets the number of output files per table; 0 means one per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.times import DATE_FORMAT, TIMESTAMP_FORMAT
from tastegrid.plans.ingest.audit import audit_keys, count_lines
from tastegrid.plans.ingest.conversion import (
    CORRUPT_RECORD,
    convert_entity,
    with_date,
    with_timestamp,
)
from tastegrid.plans.ingest.inference import describe_fields
from tastegrid.plans.ingest.validation import load_validated_reviews
from tastegrid.sources import schemas
from tastegrid.sources.lines import get_entity_lines
from tastegrid.sources.parquet import DEFAULT_FILES
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site


def _ingest_entity(
    site: Site,
    entity: schemas.Entity,
    output: str | None,
    files: int,
    *result_cols: str,
) -> DataFrame:
    path = output or scratch_path(site.spark, entity.table)
    table = convert_entity(site.export, entity, path, files).table
    id_cols = [f"{entity.key}_numeric"] if entity.identified else []
    return table.select(*id_cols, entity.key, *result_cols, CORRUPT_RECORD)


def ingest_businesses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw businesses, including nested fields, to a table with numeric ids."""
    location_cols = "address", "city", "state", "latitude", "longitude"
    result_cols = "name", *location_cols, "stars", "review_count", "attributes.wifi"
    return _ingest_entity(
        Site(spark, data_dir), schemas.BUSINESS, output, files, *result_cols
    )


def ingest_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw users to a table with numeric ids."""
    result_cols = "name", "review_count", "member_since", "friends", "average_stars"
    return _ingest_entity(
        Site(spark, data_dir), schemas.USER, output, files, *result_cols
    )


def ingest_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw reviews to a table with numeric ids."""
    result_cols = "user_id", "business_id", "stars", "text", "date"
    return _ingest_entity(
        Site(spark, data_dir), schemas.REVIEW, output, files, *result_cols
    )


def ingest_checkins(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw check-ins to a table, keeping each timestamp list as a single string."""
    return _ingest_entity(Site(spark, data_dir), schemas.CHECKIN, output, files, "date")


def ingest_tips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw tips, which have no id, to a table."""
    result_cols = "business_id", "text", "date", "compliment_count"
    return _ingest_entity(
        Site(spark, data_dir), schemas.TIP, output, files, *result_cols
    )


def ingest_photos(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = DEFAULT_FILES,
) -> DataFrame:
    """Convert raw photo records to a table with numeric ids."""
    result_cols = "business_id", "caption", "label"
    return _ingest_entity(
        Site(spark, data_dir), schemas.PHOTO, output, files, *result_cols
    )


def ingest_reviews_checked(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Load valid reviews from the export and quarantine invalid lines with a rejection reason."""
    result = load_validated_reviews(
        get_entity_lines(Site(spark, data_dir).export, schemas.REVIEW),
        output or scratch_path(spark, "reviews"),
        quarantine or scratch_path(spark, "quarantine"),
    )
    result_cols = "review_id", "user_id", "business_id", "stars", "reviewed_at"
    return result.accepted.select(
        "line_id", F.lit("ok").alias("status"), *result_cols
    ).unionByName(
        result.quarantine.select("line_id", "status"), allowMissingColumns=True
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, corrupt lines and blank lines in each export file."""
    return count_lines(Site(spark, data_dir).export)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in each export file, with their types and populated record counts."""
    return describe_fields(Site(spark, data_dir).export)


def export_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, duplicate and new keys in the export."""
    site = Site(spark, data_dir)
    return audit_keys(
        site.export, {e: site.read(e.table) for e in schemas.ENTITIES_WITH_ID}
    )


def parse_dates(
    spark: SparkSession,
    data_dir: str,
    column: str = "member_since",
    layout: str = DATE_FORMAT,
) -> DataFrame:
    """Parse user sign-up dates and flag values that fail to parse."""
    return with_date(
        Site(spark, data_dir).users.select("user_id", column), column, layout
    )


def parse_timestamps(
    spark: SparkSession,
    data_dir: str,
    column: str = "date",
    layout: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Parse review timestamps and flag values that fail to parse."""
    reviews = Site(spark, data_dir).reviews.select(
        "review_id", F.col(column).alias("reviewed_at")
    )
    return with_timestamp(reviews, "reviewed_at", layout)
