"""Evaluate a model's top-k recommendations rather than its rating predictions."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.sampling import held_out
from tastegrid.model.factors import FactorModel
from tastegrid.operators.skew_join import skew_join
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.plans.serving.catalogue import (
    has_state,
    count_candidates_per_pool,
    get_candidates,
)
from tastegrid.plans.serving.lists import recommend_top_k
from tastegrid.plans.serving.requests import (
    Recommender,
    is_bad_request,
    enrich_requests,
)
from tastegrid.sources.scratch import materialize

# Minimum held-out rating for a business to count as relevant to a user.
RELEVANT_STARS = 4


def _mean_metrics_at_k(k: int) -> Column:
    hits = F.col(f"hits_{k}")
    dcg = F.col(f"gain_{k}")
    n_relevant = F.col("relevant")
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    idcg = F.lit(ideal_dcgs)[F.least(n_relevant, F.lit(k)) - 1]
    return F.struct(
        F.lit(k).alias("k"),
        F.count("*").alias("n_users"),
        F.avg(hits / k).alias("precision_at_k"),
        F.avg(hits / n_relevant).alias("recall_at_k"),
        F.avg(dcg / idcg).alias("ndcg_at_k"),
    )


def compute_ranking_metrics(
    model: FactorModel,
    businesses: DataFrame,
    ratings: DataFrame,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute mean precision, recall and NDCG per cutoff, over users with relevant businesses.

    Recommendations exclude businesses that the user rated in the training set. Of the rest,
    those that the user rated highly in the fixed test set are relevant.
    """
    is_test = held_out(F.col("review_id"))
    pairs = ratings.groupBy("user_id", "business_id").agg(
        F.max(~is_test).alias("trained"),
        F.max(F.col("stars") >= RELEVANT_STARS).alias("liked"),
    )
    pairs = materialize(pairs, "pairs")
    positives = pairs.filter(F.col("liked") & ~F.col("trained"))
    relevant = skew_join(
        positives, model.businesses.select("business_id"), "business_id", "semi"
    )
    relevant_counts = relevant.groupBy("user_id").agg(F.count("*").alias("relevant"))

    search = VectorSearch(get_candidates(model, businesses), "business_id")
    users = model.user_vectors.join(relevant_counts, "user_id")
    recommendations = search.top(
        users, "user_id", max(cutoffs), exclude=pairs.filter("trained")
    )
    agg_exprs = []
    for k in cutoffs:
        is_hit = F.col("liked") & (F.col("rank") <= k)
        gain = F.when(is_hit, 1 / F.log2(F.col("rank") + 1)).otherwise(0.0)
        agg_exprs += [
            F.count_if(is_hit).alias(f"hits_{k}"),
            F.sum(gain).alias(f"gain_{k}"),
        ]
    return (
        recommendations.join(relevant, ["user_id", "business_id"], "left")
        .groupBy("user_id", "relevant")
        .agg(*agg_exprs)
        .agg(F.array(*map(_mean_metrics_at_k, cutoffs)).alias("averages"))
        .select(F.inline("averages"))
    )


def compute_exposure(
    model: FactorModel, businesses: DataFrame, count: int
) -> DataFrame:
    """Compute how often each business is recommended and how highly it ranks."""
    rank = F.col("rec_rank")
    exposure = (
        recommend_top_k(model.user_vectors, get_candidates(model, businesses), count)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(rank == 1).alias("n_first"),
            F.avg(rank).alias("mean_rank"),
        )
    )
    return (
        businesses.select("business_id", "state")
        .join(exposure, "business_id", "left")
        .fillna(0, ["n_lists", "n_first"])
        .withColumn("user_share", F.try_divide("n_lists", F.lit(model.users.count())))
    )


def compare_pre_post_filtering(
    model: FactorModel, businesses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare result counts per requested state when filtering before and after top-k selection."""
    valid_requests = requests.filter(has_state() & ~is_bad_request())
    n_results = F.least("count", F.zeroifnull("n_candidates"))
    pre_filter_stats = (
        enrich_requests(
            valid_requests, model, count_candidates_per_pool(model, businesses)
        )
        .rows.filter("warm")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("count").alias("wanted"),
            F.sum(n_results).alias("delivered_before"),
        )
    )
    post_filter_stats = (
        Recommender(model, businesses, filter_first=False, details=["state"])
        .answer(valid_requests)
        .groupBy("state")
        .agg(
            F.count("*").alias("delivered"),
            F.count_distinct("request_id").alias("answered"),
        )
    )
    return pre_filter_stats.join(post_filter_stats, "state", "left").select(
        *pre_filter_stats.columns,
        F.zeroifnull("delivered").alias("delivered_after"),
        (F.col("n_requests") - F.zeroifnull("answered")).alias("empty_after"),
    )
