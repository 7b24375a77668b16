"""Tables maintained incrementally from the review stream."""

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.times import day_of, parse_timestamp
from tastegrid.operators.latest import get_latest_records
from tastegrid.operators.skew_join import skew_join
from tastegrid.plans.dataset.ratings import (
    RATING_COLUMNS,
    join_dimensions,
    build_user_business_mappings,
)
from tastegrid.sources.scratch import materialize
from tastegrid.streaming.feed import Feed
from tastegrid.streaming.sinks import AppendTable, UpsertTable

_DATASET_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, "
    "user_id_numeric int, business_id_numeric int"
)
_BUSINESS_RATINGS_SCHEMA = (
    "business_id string, n_raters bigint, total_stars double, mean_stars double, "
    "last_rated_at timestamp"
)


def _deduplicate_reviews(reviews_df: DataFrame) -> DataFrame:
    """Emit each review once, in the first micro-batch that contains it.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an
    aggregation combines them map-side. The current timestamp is fixed per batch, even on replay.
    """
    timestamped_df = reviews_df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    flagged_df = timestamped_df.groupBy(*RATING_COLUMNS).agg(is_new.alias("is_new"))
    return flagged_df.filter("is_new").drop("is_new")


def append_to_dataset(
    review_feed: Feed, users_df: DataFrame, businesses_df: DataFrame, output_dir: str
) -> AppendTable:
    """Append deduplicated reviews of known users and businesses, with their numeric IDs.

    The state holds every review seen, because duplicates can arrive arbitrarily late. Each
    micro-batch is joined independently, so join keys that become skewed later are also split.
    """
    id_mappings = build_user_business_mappings(users_df, businesses_df)
    table = AppendTable(users_df.sparkSession, f"{output_dir}/dataset", _DATASET_SCHEMA)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            join_dimensions(materialize(batch_df, "new-reviews"), *id_mappings),
            batch_id,
        )

    review_feed.run(_deduplicate_reviews(review_feed.rows), append_batch, output_dir)
    return table


def track_monthly_stars(review_feed: Feed, output_dir: str) -> UpsertTable:
    """Maintain review counts by ``month_start`` and ``stars``; invalid dates get a null month."""
    month = F.trunc(day_of(F.col("date")), "month").alias("month_start")
    counts_df = review_feed.rows.groupBy(month, "stars").agg(F.count("*").alias("n"))
    key_columns = ["month_start", "stars"]
    table = UpsertTable(
        counts_df.sparkSession,
        f"{output_dir}/monthly_stars",
        counts_df.schema,
        key_columns,
    )
    review_feed.run(counts_df, table.write, output_dir)
    return table


def _update_totals(changes_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return updated totals for changed businesses; ``newer`` replaces any existing ``review``."""
    delta_df = changes_df.groupBy("business_id").agg(
        F.count_if(F.col("review").isNull()).alias("more_raters"),
        F.sum(F.col("newer.stars") - F.zeroifnull("review.stars")).alias("more_stars"),
        F.max("newer.time").alias("latest"),
    )
    n_raters = F.zeroifnull("n_raters") + F.col("more_raters")
    total_stars = F.zeroifnull("total_stars") + F.col("more_stars")
    return delta_df.join(totals_df, "business_id", "left").select(
        "business_id",
        n_raters.alias("n_raters"),
        total_stars.alias("total_stars"),
        (total_stars / n_raters).alias("mean_stars"),
        F.greatest("last_rated_at", "latest").alias("last_rated_at"),
    )


def track_business_ratings(
    review_feed: Feed, businesses_df: DataFrame, output_dir: str
) -> UpsertTable:
    """Maintain each known business's mean over its users' latest ratings with valid dates.

    The latest review per user and business is stored alongside the totals, and each micro-batch
    applies only its deltas. Even a business with a third of all reviews is never re-aggregated.
    """
    spark = review_feed.rows.sparkSession
    key_columns = ["user_id", "business_id"]
    ratings_df = (
        review_feed.rows.withColumn("time", parse_timestamp(F.col("date")))
        .dropna(subset=[*key_columns, "stars", "time"])
        .select(*key_columns, F.struct("time", "review_id", "stars").alias("review"))
    )
    reviews_table = UpsertTable(
        spark, f"{output_dir}/standing_reviews", ratings_df.schema, key_columns
    )
    totals_table = UpsertTable(
        spark,
        f"{output_dir}/business_ratings",
        _BUSINESS_RATINGS_SCHEMA,
        ["business_id"],
    )

    def upsert_ratings(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = skew_join(
            batch_df, businesses_df.select("business_id"), "business_id", "semi"
        )
        latest_df = get_latest_records(
            matched_df, key_columns, "review.time", "review.review_id"
        )
        with ExitStack() as cleanup:
            if batch_id > 0:
                # Bloom-filtering the stored reviews also reads these rows. Batch 0 has none stored.
                latest_df.persist(StorageLevel.DISK_ONLY)
                cleanup.callback(latest_df.unpersist)
            changes_df = (
                latest_df.withColumnRenamed("review", "newer")
                .join(
                    reviews_table.read(
                        before=batch_id, among=latest_df.select(key_columns)
                    ),
                    key_columns,
                    "left",
                )
                .filter(F.col("review").isNull() | (F.col("newer") > F.col("review")))
                .persist()
            )
            cleanup.callback(changes_df.unpersist)
            reviews_table.write(
                changes_df.withColumn("review", F.col("newer")), batch_id
            )
            previous_totals_df = totals_table.read(
                before=batch_id, among=changes_df.select("business_id")
            )
            totals_table.write(_update_totals(changes_df, previous_totals_df), batch_id)

    review_feed.run(ratings_df, upsert_ratings, output_dir)
    return totals_table
