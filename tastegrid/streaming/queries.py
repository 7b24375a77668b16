"""Streaming jobs over a data directory, each returning its table after processing available data.

If ``output`` is set, later calls resume from its checkpoint and read only new files; otherwise,
the job starts from the beginning in a scratch directory. If a trigger ``interval`` is set, such
as ``"1 minute"``, the job runs continuously.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tastegrid.model.factors import FactorModel
from tastegrid.plans.training.updates import explode_features
from tastegrid.sources.schemas import ENTITIES
from tastegrid.sources.scratch import scratch_path
from tastegrid.sources.site import Site
from tastegrid.streaming import deliveries, models, ratings, requests
from tastegrid.streaming.feed import Feed


def _prepare_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str | None,
    interval: str | None,
) -> tuple[Site, Feed, str]:
    site = Site(spark, data_dir)
    return (
        site,
        Feed.of_table(site, table, interval),
        output or scratch_path(spark, "stream"),
    )


def stream_ingest_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream export lines into the six entity tables and report each non-blank line's status."""
    _, feed, output_dir = _prepare_stream(
        spark, data_dir, "export_lines", output, interval
    )
    tables = deliveries.ingest_continuously(feed, output_dir)
    corrupt_df = tables[deliveries.QUARANTINE].read()
    audit_df = corrupt_df.select("line_id", "entity", F.lit(True), F.lit(None))
    for entity in ENTITIES.values():
        records_df = tables[entity.table].read()
        audit_df = audit_df.union(
            records_df.select("line_id", F.lit(entity.name), F.lit(False), entity.key)
        )
    return audit_df.toDF("line_id", "entity", "is_corrupt", "record_key")


def stream_ratings_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming reviews and append them to the ratings dataset."""
    site, feed, output_dir = _prepare_stream(
        spark, data_dir, "reviews", output, interval
    )
    return ratings.append_to_dataset(
        feed, site.users, site.businesses, output_dir
    ).read()


def stream_monthly_stars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a monthly star histogram from the review stream, including late data."""
    _, feed, output_dir = _prepare_stream(spark, data_dir, "reviews", output, interval)
    return ratings.track_monthly_stars(feed, output_dir).read()


def stream_business_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each business's mean rating, using only each user's latest rating of it."""
    site, feed, output_dir = _prepare_stream(
        spark, data_dir, "reviews", output, interval
    )
    return (
        ratings.track_business_ratings(feed, site.businesses, output_dir)
        .read()
        .drop("total_stars")
    )


def stream_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Serve each incoming recommendation request exactly once from the stored model."""
    site, feed, output_dir = _prepare_stream(
        spark, data_dir, "rec_requests", output, interval
    )
    model = FactorModel.stored(site)
    return requests.serve_continuously(feed, model, site.businesses, output_dir).read()


def stream_request_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track hourly service metrics: request volume, bad requests and cold-start requests."""
    site, feed, output_dir = _prepare_stream(
        spark, data_dir, "rec_requests", output, interval
    )
    return requests.track_request_traffic(
        feed, FactorModel.stored(site), output_dir
    ).read()


def stream_user_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's vector as their reviews arrive, holding the business vectors fixed."""
    site, feed, output_dir = _prepare_stream(
        spark, data_dir, "reviews", output, interval
    )
    vectors_df = models.track_user_vectors(
        feed, FactorModel.stored(site), output_dir
    ).read()
    return explode_features(vectors_df).select(
        "user_id", "component", "n_ratings", "weight"
    )
