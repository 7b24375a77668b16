"""Profile the structure of the rating matrix, which limits what a model can learn from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.model.factors import union_sides
from tastegrid.operators.components import connected_components
from tastegrid.operators.skew_join import skew_join
from tastegrid.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The rank error of an approximate quantile of m values is at most m / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def explode_sides() -> Column:
    """Explode each rating into two (``side``, ``id``) rows: its user and its business."""
    sides = F.stack(
        F.lit(2), F.lit("user"), "user_id", F.lit("business"), "business_id"
    )
    return sides.alias("side", "id")


def count_stars(dataset: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``stars`` value, including null."""
    return dataset.groupBy("stars").agg(F.count("*").alias("n"))


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Compute size, density and skew per state and overall. Requires a ``state`` column."""
    n = F.col("n")
    total = F.col("total")
    is_user = F.col("side") == "user"
    scopes = F.stack(F.lit(2), F.lit("state"), "state", F.lit("all"), F.lit(None))
    stats_per_id = (
        ratings.groupBy("state", "user_id", "business_id")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
        .select("state", n, total, explode_sides())
        .select("side", "id", n, total, scopes.alias("scope", "state"))
        .groupBy("scope", "state", "side", "id")
        .agg(
            F.sum(n).alias("n"),
            F.sum(total).alias("total"),
            F.count("*").alias("pairs"),
        )
    )
    n_ratings = F.sum(F.when(is_user, n))
    n_pairs = F.sum(F.when(is_user, F.col("pairs")))
    n_users = F.count_if(is_user)
    n_businesses = F.count_if(~is_user)
    return stats_per_id.groupBy("scope", "state").agg(
        n_ratings.alias("n_ratings"),
        n_users.alias("n_users"),
        n_businesses.alias("n_businesses"),
        n_pairs.alias("n_pairs"),
        (n_pairs / (n_users.cast("double") * n_businesses)).alias("density"),
        F.count_if(is_user & (n == 1)).alias("single_users"),
        (F.max(F.when(~is_user, n)) / n_ratings).alias("top_business_share"),
        (F.sum(F.when(is_user, total)) / n_ratings).alias("mean_stars"),
    )


def compute_rating_count_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the rating count per user and per business."""
    fractions = [percent / 100 for percent in percentiles]
    return (
        ratings.select(explode_sides())
        .groupBy("side", "id")
        .count()
        .groupBy("side")
        .agg(
            F.count("*").alias("n_ids"),
            F.max("count").alias("max_ratings"),
            F.percentile_approx("count", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.posexplode("quantiles").alias("position", "n_ratings"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("position")])
        .select("side", "pct", "n_ids", "max_ratings", "n_ratings")
    )


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Assign each user and business in ``ratings`` to a connected ``component``.

    Components are labeled by their minimum business id. To make the graph much smaller, each user
    is first replaced by edges from the minimum business id they rated to all others they rated.
    """
    pairs = materialize(ratings.select("user_id", "business_id"), "pairs")
    users = materialize(
        pairs.groupBy("user_id").agg(F.min("business_id").alias("node")), "users"
    )
    businesses = pairs.select(
        "business_id", F.col("business_id").alias("node")
    ).distinct()
    edges = skew_join(pairs, users, "user_id").select("business_id", "node")
    components = connected_components(edges)

    members = skew_join(union_sides(users, businesses), components, "node", "left")
    members = members.select(
        "side", "id", F.coalesce("component", "node").alias("component")
    )
    members = materialize(members, "members")
    is_user = F.col("side") == "user"
    component_sizes = members.groupBy("component").agg(
        F.count_if(is_user).alias("n_users"), F.count_if(~is_user).alias("n_businesses")
    )
    members_with_sizes = skew_join(members, component_sizes, "component")
    return members_with_sizes.select(
        "side", "id", "component", "n_users", "n_businesses"
    )
