"""Serving and monitoring for the recommendation request stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.factors import FactorModel
from tastegrid.operators.skew_join import skew_join
from tastegrid.plans.serving.catalogue import has_state, count_candidates_per_pool
from tastegrid.plans.serving.requests import (
    Recommender,
    is_bad_request,
    enrich_requests,
)
from tastegrid.sources.scratch import materialize
from tastegrid.streaming.feed import Feed
from tastegrid.streaming.sinks import AppendTable, UpsertTable

_RECOMMENDATIONS_SCHEMA = (
    "request_id bigint, rec_rank int, business_id string, name string, score double"
)
_METRIC_COLUMNS = ("n_requests", "n_users", "n_with_state", "n_bad", "n_cold")


def serve_continuously(
    request_feed: Feed, model: FactorModel, businesses_df: DataFrame, output_dir: str
) -> AppendTable:
    """Serve each request exactly once, with the top-scoring businesses in its state.

    A request with no recommendations is acknowledged with a single row of rank 0. Candidates are
    prepared once and reused across micro-batches.
    """
    recommender = Recommender(model, businesses_df, filter_first=True, details=["name"])
    table = AppendTable(
        businesses_df.sparkSession, f"{output_dir}/answers", _RECOMMENDATIONS_SCHEMA
    )
    pool_sizes_df = materialize(
        count_candidates_per_pool(model, businesses_df), "pools"
    )
    is_unservable = (
        is_bad_request() | F.col("warm").isNull() | F.col("n_candidates").isNull()
    )

    def serve_batch(batch_df: DataFrame, batch_id: int) -> None:
        unserved_df = enrich_requests(batch_df, model, pool_sizes_df).rows.filter(
            is_unservable
        )
        acks_df = unserved_df.select("request_id", F.lit(0).alias("rec_rank"))
        recommendations_df = recommender.answer(batch_df)
        table.write(
            recommendations_df.unionByName(acks_df, allowMissingColumns=True), batch_id
        )

    request_feed.run(
        request_feed.rows.select("request_id", "user_id", "count", "state"),
        serve_batch,
        output_dir,
    )
    return table


def track_request_traffic(
    request_feed: Feed, model: FactorModel, output_dir: str
) -> UpsertTable:
    """Maintain hourly counts of users and of total, state-filtered, bad and cold-start requests.

    Requests are pre-aggregated by hour and user, which reduces a high-volume user's requests to
    one row before the shuffle. The hours affected by a micro-batch are then re-aggregated from
    those rows, which gives exact distinct user counts.
    """
    spark = request_feed.rows.sparkSession
    is_bad = is_bad_request()
    requested_at = F.col("requested_at")
    hour = F.timestamp_add(
        "HOUR", F.hour(requested_at), requested_at.cast("date").cast("timestamp_ntz")
    )
    user_counts_df = request_feed.rows.groupBy(hour.alias("hour_start"), "user_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(has_state()).alias("n_with_state"),
        F.count_if(is_bad).alias("n_bad"),
    )
    user_counts_table = UpsertTable(
        spark, f"{output_dir}/callers", user_counts_df.schema, ["hour_start", "user_id"]
    )
    schema = ", ".join(
        ["hour_start timestamp_ntz", *(f"{name} bigint" for name in _METRIC_COLUMNS)]
    )
    traffic_table = UpsertTable(spark, f"{output_dir}/traffic", schema, ["hour_start"])
    warm_users_df = model.users.select("user_id", F.lit(True).alias("warm"))
    n_cold = F.when(F.col("warm"), 0).otherwise(F.col("n_requests") - F.col("n_bad"))

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours_df = (
            user_counts_table.write(batch_df, batch_id).select("hour_start").distinct()
        )
        metrics_df = (
            skew_join(
                user_counts_table.read(among=affected_hours_df),
                warm_users_df,
                "user_id",
                "left",
            )
            .withColumns(
                {"n_users": F.isnotnull("user_id").cast("long"), "n_cold": n_cold}
            )
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        )
        traffic_table.write(metrics_df, batch_id)

    request_feed.run(user_counts_df, upsert_metrics, output_dir)
    return traffic_table
