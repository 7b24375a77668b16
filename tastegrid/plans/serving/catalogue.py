"""Candidate businesses for recommendation, grouped into candidate pools.

A pool is either a state or ``GLOBAL_POOL``, which serves requests that specify no state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.model.factors import FactorModel
from tastegrid.operators.latest import get_latest_records
from tastegrid.sources.schemas import BUSINESS_DETAILS

GLOBAL_POOL = ""


def has_state() -> Column:
    """Return whether a row's ``state`` is neither null nor empty."""
    return requested_pool() != GLOBAL_POOL


def requested_pool() -> Column:
    """Return the candidate pool for a request's ``state``, defaulting to ``GLOBAL_POOL``."""
    return F.coalesce("state", F.lit(GLOBAL_POOL))


def explode_pools(businesses: DataFrame) -> DataFrame:
    """Explode each business into one row per ``pool``: the global pool and its state, if any."""
    pools = F.array_distinct(F.array(F.lit(GLOBAL_POOL), requested_pool()))
    return businesses.withColumn("pool", F.explode(pools))


def get_latest_businesses(businesses: DataFrame) -> DataFrame:
    """Deduplicate a converted table by ``business_id``, keeping the last record in line order."""
    if "business_id_numeric" not in businesses.columns:
        return businesses
    details = businesses.select("business_id", "business_id_numeric", *BUSINESS_DETAILS)
    return get_latest_records(details, ["business_id"], "business_id_numeric")


def get_candidates(
    model: FactorModel, businesses: DataFrame, *detail_cols: str
) -> DataFrame:
    """Return the ``businesses`` present in the model, with their vectors and ``detail_cols``."""
    details = businesses.select("business_id", *detail_cols)
    return model.business_vectors.join(
        details, "business_id", "inner" if detail_cols else "semi"
    )


def get_candidates_by_state(model: FactorModel, businesses: DataFrame) -> DataFrame:
    """Return the candidate businesses that have a state, using it as their only ``pool``."""
    candidates = get_candidates(model, businesses.filter(has_state()), "state")
    return candidates.withColumnRenamed("state", "pool")


def count_candidates_per_pool(model: FactorModel, businesses: DataFrame) -> DataFrame:
    """Count the candidate businesses (``n_candidates``) in each non-empty ``pool``."""
    candidates = explode_pools(get_candidates(model, businesses, "state"))
    return candidates.groupBy("pool").agg(F.count("*").alias("n_candidates"))


def recommendation_columns(*extra_cols: str) -> list[Column | str]:
    """Return the recommendation output columns: rank, business id, ``extra_cols`` and score."""
    return [F.col("rank").alias("rec_rank"), "business_id", *extra_cols, "score"]
