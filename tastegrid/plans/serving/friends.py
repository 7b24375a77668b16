"""Recommendations based on friends' likes; no model is required.

Joining friendships directly to likes is quadratic when a friend has many likes and appears in many
friend lists. To avoid this, each user's *top friend* (the one with the most likes) is only checked
against candidates generated from the other friends. Businesses liked only by the top friend have
one vote each and are ranked by id, so only the first few need to be added as candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.list_heads import take_top_n_per_request
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.skew_join import skew_join
from tastegrid.plans.dataset.ratings import join_dimensions
from tastegrid.plans.serving.reasons import extract_likes
from tastegrid.session import run_concurrently
from tastegrid.sources.scratch import materialize

NO_FRIENDS = "None"


def extract_friendships(users: DataFrame) -> DataFrame:
    """Explode each friend list into distinct (``user_id``, ``friend_id``) pairs, excluding self."""
    friend_ids = F.array_distinct(
        F.transform(F.split("friends", ","), lambda raw_id: F.trim(raw_id))
    )
    users_with_friends = users.filter(~F.col("friends").isin("", NO_FRIENDS))
    pairs = users_with_friends.select(
        "user_id", F.explode(friend_ids).alias("friend_id")
    )
    return pairs.filter(F.col("friend_id") != F.col("user_id"))


def liked_by_friends(
    users: DataFrame, businesses: DataFrame, reviews: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's ``top_n`` unreviewed businesses, ranked by how many friends liked them."""
    dimensions = users.select("user_id"), businesses.select("business_id")
    likes = extract_likes(join_dimensions(reviews, *dimensions)).toDF(
        "friend_id", "business_id"
    )
    likes, reviewed = run_concurrently(
        users.sparkSession,
        lambda: number_rows(likes, ["friend_id", "business_id"], "place"),
        lambda: materialize(
            reviews.select("user_id", "business_id").distinct(), "seen"
        ),
    )
    candidates = _generate_friend_candidates(
        extract_friendships(users), likes, reviewed, top_n
    )
    candidates = materialize(
        candidates.join(reviewed, ["user_id", "business_id"], "anti"), "proposals"
    )

    joined = skew_join(candidates, likes, ["friend_id", "business_id"], "left")
    votes = F.col("votes") + F.isnotnull("place").cast("long")
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(votes.desc(), "business_id")
    )
    ranked = joined.select(
        "user_id", rank.alias("rec_rank"), "business_id", votes.alias("n_friends")
    )
    return ranked.filter(F.col("rec_rank") <= top_n)


def _generate_friend_candidates(
    friends: DataFrame, likes: DataFrame, reviewed: DataFrame, top_n: int
) -> DataFrame:
    """Return user-business candidates with the top ``friend_id`` and other friends' ``votes``."""
    like_counts = likes.groupBy("friend_id").agg(F.count("*").alias("n_likes"))
    friends = materialize(skew_join(friends, like_counts, "friend_id"), "friends")
    top_friend_id = F.max(F.struct("n_likes", "friend_id"))["friend_id"].alias(
        "keenest"
    )
    reviewed_counts = reviewed.groupBy("user_id").agg(F.count("*").alias("n_seen"))
    top_friends = (
        friends.groupBy("user_id")
        .agg(top_friend_id)
        .join(reviewed_counts, "user_id", "left")
    )
    top_friends = materialize(top_friends, "circles")

    other_friends = skew_join(friends, top_friends, "user_id").filter(
        F.col("friend_id") != F.col("keenest")
    )
    other_friend_likes = skew_join(
        other_friends, likes.drop("place"), "friend_id", sample_from=friends
    )
    requests = top_friends.select("user_id", "keenest", top_n + F.zeroifnull("n_seen"))
    top_friend_likes = take_top_n_per_request(
        requests.toDF("request_id", "friend_id", "count"), likes, ["friend_id"]
    )
    return (
        other_friend_likes.select(
            "user_id", "business_id", "keenest", F.lit(1).alias("vote")
        )
        .union(
            top_friend_likes.select("request_id", "business_id", "friend_id", F.lit(0))
        )
        .groupBy("user_id", "business_id", F.col("keenest").alias("friend_id"))
        .agg(F.sum("vote").alias("votes"))
    )
