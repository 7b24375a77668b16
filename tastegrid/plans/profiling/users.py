"""User lookups and reviewer activity metrics, overall and by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.times import day_of
from tastegrid.operators.numbering import add_numeric_id
from tastegrid.operators.skew_join import FactTable, skew_join

# HyperLogLog sketches with 2 ** 14 registers use at most 16 kB and have about 0.8% relative error.
_SKETCH_BITS = 14


def get_top_reviewers(
    reviews: DataFrame, top_n: int, among: DataFrame | None = None
) -> DataFrame:
    """Return the rank (``place``), ``user_id`` and review count (``n``) of the ``top_n`` reviewers.

    Ties are broken by ascending id. Reviews with a null user id count as a single user, unless
    ``among`` restricts the ranking to the users in that table.
    """
    counts = reviews.groupBy("user_id").agg(F.count("*").alias("n"))
    if among is not None:
        counts = counts.join(among, "user_id", "semi")
    top_users = counts.orderBy(F.desc("n"), "user_id").limit(top_n)
    sorted_entries = F.sort_array(F.collect_list(F.struct(-F.col("n"), "user_id", "n")))
    return (
        top_users.agg(sorted_entries.alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("place"), "col.user_id", "col.n")
    )


def _index_users(users: DataFrame) -> DataFrame:
    """Assign ``user_id_numeric`` in ascending id order, unless the column already exists."""
    if "user_id_numeric" in users.columns:
        return users
    return add_numeric_id(
        users.select("user_id", "name"), ["user_id"], "user_id_numeric"
    )


def look_up_users(users: DataFrame, requested_users: DataFrame) -> DataFrame:
    """Return the id, numeric id and name of users whose ``user_id`` is in ``requested_users``."""
    matched = _index_users(users).join(
        requested_users.select("user_id").distinct(), "user_id"
    )
    return matched.select("user_id", "user_id_numeric", "name")


def look_up_user(users: DataFrame, user_id: str) -> DataFrame:
    """Return one user's id, numeric id and name, counting ids up to ``user_id`` to avoid a sort."""
    is_target_user = F.col("user_id") == user_id
    if "user_id_numeric" in users.columns:
        return users.filter(is_target_user).select("user_id", "user_id_numeric", "name")
    result = users.filter(F.col("user_id") <= user_id).agg(
        F.max(F.when(is_target_user, F.col("user_id"))).alias("user_id"),
        F.count("*").cast("int").alias("user_id_numeric"),
        F.max(F.when(is_target_user, F.col("name"))).alias("name"),
    )
    return result.filter(is_target_user)


def count_visits_per_state(
    reviews: DataFrame, businesses: DataFrame, user_id: str | None = None
) -> DataFrame:
    """Count distinct businesses reviewed per user and state, ignoring any not in ``businesses``."""
    reviewer_id = F.col("user_id")
    user_reviews = reviews.filter(
        reviewer_id.isNotNull() if user_id is None else reviewer_id == user_id
    )
    visits = user_reviews.select("user_id", "business_id").distinct()
    business_states = businesses.select("business_id", "state")
    return (
        skew_join(visits, business_states, "business_id", sample_from=user_reviews)
        .groupBy("user_id", "state")
        .agg(F.count("*").alias("n_businesses"))
    )


def user_profiles(
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    user_id: str | None = None,
) -> DataFrame:
    """Return each user row's numeric id, name and ``n_reviews``, with ``n_businesses`` per state.

    Converted tables may contain duplicate ids. A duplicate user appears under each numeric id, and
    a duplicate business is counted once per row. A user who reviewed nothing in ``businesses``
    gets one row with a null state.
    """
    user_filter = (
        F.col("user_id").isNotNull() if user_id is None else F.col("user_id") == user_id
    )
    user_reviews = reviews.filter(user_filter)
    review_counts = user_reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"))
    business_row_counts = businesses.groupBy("business_id", "state").agg(
        F.count("*").alias("copies")
    )
    visits = user_reviews.select("user_id", "business_id").distinct()
    visits = skew_join(
        visits, business_row_counts, "business_id", sample_from=user_reviews
    )
    state_counts = visits.groupBy("user_id", "state").agg(
        F.sum("copies").alias("n_businesses")
    )
    indexed_users = FactTable(_index_users(users).filter(user_filter))
    return indexed_users.join(
        review_counts.join(state_counts, "user_id", "left"), "user_id", "left"
    ).rows.select(
        "user_id_numeric",
        "user_id",
        "name",
        F.zeroifnull("n_reviews").alias("n_reviews"),
        "state",
        F.zeroifnull("n_businesses").alias("n_businesses"),
    )


def estimate_reviewers_per_state(
    reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Count reviews and estimate distinct reviewers for each state, per year and overall.

    All-time rows have a null ``review_year`` and are computed by merging the yearly HLL sketches.
    """
    year = F.col("review_year")
    reviews_with_year = reviews.filter(F.col("user_id").isNotNull()).select(
        "user_id", "business_id", F.year(day_of(F.col("date"))).alias("review_year")
    )
    # Hash the id first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    return (
        skew_join(
            reviews_with_year, businesses.select("business_id", "state"), "business_id"
        )
        .groupBy("state", year)
        .agg(F.count("*").alias("n_rows"), sketch.alias("users"))
        .withColumn(
            "review_year",
            F.explode(F.when(year.isNotNull(), F.array(year, F.lit(None)))),
        )
        .groupBy("state", year)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )
