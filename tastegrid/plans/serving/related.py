"""Per-business recommendations: target users and similar businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model.factors import FactorModel
from tastegrid.operators.neighbours import nearest_neighbours
from tastegrid.operators.overlap import top_overlaps
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.plans.serving.catalogue import get_candidates, get_candidates_by_state

# Compare cosine similarities at this precision so that scaled copies of a vector tie.
COSINE_DECIMALS = 9


def recommend_users_for_businesses(
    model: FactorModel,
    businesses: DataFrame,
    users: DataFrame,
    reviews: DataFrame,
    count: int,
) -> DataFrame:
    """Return each business's top-scoring users in ``users``, excluding its existing reviewers."""
    search = VectorSearch(model.user_vectors.join(users, "user_id", "semi"), "user_id")
    hits = search.top(
        get_candidates(model, businesses), "business_id", count, exclude=reviews
    )
    return hits.select(
        "business_id", F.col("rank").alias("rec_rank"), "user_id", "score"
    )


def find_similar_by_cosine(
    model: FactorModel, businesses: DataFrame, count: int
) -> DataFrame:
    """Return each business's nearest neighbours in the same state by cosine similarity."""
    vectors = get_candidates_by_state(model, businesses).withColumnRenamed(
        "business_id", "id"
    )
    neighbours = nearest_neighbours(vectors, model.rank, count, COSINE_DECIMALS)
    return neighbours.toDF("business_id", "sim_rank", "other_id", "similarity")


def find_similar_by_jaccard(
    ratings: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return each business's nearest neighbours by Jaccard similarity of their reviewer sets."""
    neighbours = top_overlaps(
        ratings.select("user_id", "business_id"), count, min_shared
    )
    return neighbours.toDF("business_id", "sim_rank", "other_id", "shared", "jaccard")
