"""Serve a table of requests, each with a user, a result ``count`` and an optional state.

Requests are scored independently, so even a user who sends a third of them is not a hot key.
Business details are carried through the search, which avoids a skewed join on popular businesses.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.model.factors import FactorModel
from tastegrid.operators.list_heads import take_top_n_per_request
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.sieve import split_by_bloom_filter
from tastegrid.operators.skew_join import FactTable, skew_join
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.plans.profiling.businesses import business_sort_order
from tastegrid.plans.serving.catalogue import (
    GLOBAL_POOL,
    explode_pools,
    count_candidates_per_pool,
    recommendation_columns,
    requested_pool,
    get_candidates,
)
from tastegrid.session import run_concurrently, create_small_df
from tastegrid.sources.schemas import BUSINESS_DETAILS, TABLE_SCHEMAS
from tastegrid.sources.scratch import materialize

log = logging.getLogger(__name__)


def is_bad_request() -> Column:
    """Return a predicate matching requests with a null user or a null or non-positive count."""
    return F.col("user_id").isNull() | F.col("count").isNull() | (F.col("count") <= 0)


class Recommender:
    """Serves batches of requests from a model and catalogue that are prepared once and reused.

    Args:
        filter_first: if true, filter the catalogue to the requested state before taking the top
            ``count``. Otherwise take the model's top ``count``, then drop those not in the
            catalogue for that state. Post-filtering leaves gaps in the ranks and may return fewer
            businesses than requested, or none.
        details: columns of ``businesses`` to include in the output.
        user_details: columns of ``model.users`` to include in the output.
    """

    def __init__(
        self,
        model: FactorModel,
        businesses: DataFrame,
        *,
        filter_first: bool,
        details: Sequence[str] = BUSINESS_DETAILS,
        user_details: Sequence[str] = (),
    ) -> None:
        self._users = model.users.select("user_id", "features", *user_details)
        self._filter_first = filter_first
        self._details = [*details, *user_details]
        if filter_first:
            candidates = get_candidates(
                model, explode_pools(businesses), "pool", *details
            )
        else:
            catalogue = businesses.select(
                "business_id", requested_pool().alias("listed_in"), *details
            )
            candidates = model.business_vectors.join(catalogue, "business_id", "left")
        self._search = VectorSearch(candidates, "business_id")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and recommended business.

        Invalid requests and users without a vector produce no rows.
        """
        return self._present(
            self._search_for(_filter_valid_requests(requests), ["request_id"])
        )

    def answer_unseen(self, requests: DataFrame, reviews: DataFrame) -> DataFrame:
        """Like ``answer``, but exclude the businesses that the user has reviewed before ranking.

        The search runs once per user and state with the largest requested count, to avoid
        duplicating an active user's reviews per request. Each request then takes its top N rows.
        """
        valid_requests = _filter_valid_requests(requests)
        group_keys = ["user_id", "wanted"] if self._filter_first else ["user_id"]
        max_counts = valid_requests.groupBy(group_keys).agg(
            F.max("count").alias("count")
        )
        seen, _ = split_by_bloom_filter(reviews, valid_requests.select("user_id"))
        rankings = self._search_for(max_counts, group_keys, seen).withColumnRenamed(
            "rank", "place"
        )
        return self._present(
            take_top_n_per_request(
                valid_requests, materialize(rankings.drop("count"), "lists"), group_keys
            )
        )

    def _search_for(
        self,
        requests: DataFrame,
        key_cols: Sequence[str],
        exclude: DataFrame | None = None,
    ) -> DataFrame:
        queries = skew_join(requests, self._users, "user_id")
        if self._filter_first:
            queries = queries.withColumn("pool", F.col("wanted"))
        return self._search.top(queries, key_cols, F.col("count"), exclude)

    def _present(self, hits: DataFrame) -> DataFrame:
        if not self._filter_first:
            business_pool = F.col("listed_in")
            hits = hits.filter(
                business_pool.isNotNull()
                & F.col("wanted").isin(GLOBAL_POOL, business_pool)
            )
        return hits.select("request_id", *recommendation_columns(), *self._details)


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(~is_bad_request())
    return valid_requests.select(
        "request_id", "user_id", "count", requested_pool().alias("wanted")
    )


def _log_sizes(model: FactorModel, businesses: DataFrame, dataset: DataFrame) -> None:
    row_counts = [
        businesses.select(F.lit("businesses"), F.count("*")),
        dataset.select(F.lit("dataset rows"), F.count("*")),
        model.users.select(F.lit("user vectors"), F.count("*")),
        model.businesses.select(F.lit("business vectors"), F.count("*")),
    ]
    log.info("serving from %s", dict(reduce(DataFrame.union, row_counts).collect()))


def serve_requests(
    requests: DataFrame,
    model: FactorModel,
    businesses: DataFrame,
    dataset: DataFrame,
    *,
    filter_first: bool = False,
    exclude_seen: bool = False,
) -> DataFrame:
    """Log the input row counts, then serve the requests from users present in the dataset."""
    requester_ids = requests.select("user_id").distinct()
    # Map-side aggregation deduplicates users before the shuffle, so hot keys need no salting.
    known_users = (
        dataset.select("user_id").distinct().join(requester_ids, "user_id", "semi")
    )
    known_users, recommender, _ = run_concurrently(
        requests.sparkSession,
        lambda: materialize(known_users, "authors"),
        lambda: Recommender(model, businesses, filter_first=filter_first),
        lambda: _log_sizes(model, businesses, dataset),
    )
    requests = skew_join(requests, known_users, "user_id", "semi")
    if exclude_seen:
        return recommender.answer_unseen(requests, dataset)
    return recommender.answer(requests)


def create_single_request(
    spark: SparkSession, user_id: str, count: int, state: str | None
) -> DataFrame:
    """Create a DataFrame containing a single request."""
    request = {"request_id": 1, "user_id": user_id, "count": count, "state": state}
    return create_small_df(spark, [request], TABLE_SCHEMAS["rec_requests"])


def format_responses(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return ``n_results`` and a JSON array of business details in rank order for each request.

    Requests without recommendations get an empty array.
    """
    details_json = F.to_json(
        F.struct(*BUSINESS_DETAILS), {"ignoreNullFields": "false"}
    ).alias("details")
    entries = recommendations.select(
        "request_id", F.struct("rec_rank", details_json).alias("entry")
    )
    sorted_details = F.array_join(F.sort_array(F.collect_list("entry"))["details"], ",")
    return (
        entries.unionByName(requests.select("request_id"), allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.count("entry").cast("int").alias("n_results"),
            F.concat(F.lit("["), sorted_details, F.lit("]")).alias("response"),
        )
    )


def enrich_requests(
    requests: DataFrame, model: FactorModel, candidate_counts: DataFrame
) -> FactTable:
    """Add ``warm`` (the user is in the model) and the pool's ``n_candidates`` to each request.

    Each column is null when there is no match.

    Args:
        candidate_counts: the output of ``count_candidates_per_pool`` for the catalogue.
    """
    return (
        FactTable(requests.withColumn("pool", requested_pool()))
        .join(candidate_counts, "pool", "left")
        .join(
            model.users.select("user_id", F.lit(True).alias("warm")), "user_id", "left"
        )
    )


def diagnose_requests(
    requests: DataFrame, model: FactorModel, businesses: DataFrame, dataset: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and the ``n_candidates`` available in its state.

    The status is ``bad_request``, ``unknown_user`` (not in the dataset), ``cold_user`` (not in
    the model) or ``ok``.
    """
    known_users = dataset.select("user_id", F.lit(True).alias("known")).distinct()
    enriched_requests = enrich_requests(
        requests, model, count_candidates_per_pool(model, businesses)
    )
    status = (
        F.when(is_bad_request(), "bad_request")
        .when(F.col("known").isNull(), "unknown_user")
        .when(F.col("warm").isNull(), "cold_user")
        .otherwise("ok")
    )
    return enriched_requests.join(known_users, "user_id", "left").rows.select(
        "request_id",
        status.alias("status"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
    )


def recommend_for_cold_users(
    requests: DataFrame, model: FactorModel, businesses: DataFrame
) -> DataFrame:
    """Return the top-rated businesses in the requested pool for users missing from the model."""
    detail_cols = "name", "stars", "review_count", "state"
    candidates = explode_pools(businesses).select(
        F.col("pool").alias("wanted"), "business_id", *detail_cols
    )
    rankings = number_rows(candidates, ["wanted", *business_sort_order()], "place")
    cold_requests = skew_join(
        _filter_valid_requests(requests),
        model.users.select("user_id"),
        "user_id",
        "anti",
    )
    recommendations = take_top_n_per_request(cold_requests, rankings, ["wanted"])
    return recommendations.select(
        "request_id", F.col("rank").alias("rec_rank"), "business_id", *detail_cols
    )
