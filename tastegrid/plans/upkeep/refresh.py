"""Incremental updates of the stored ratings and id mappings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.numbering import add_numeric_id
from tastegrid.operators.sieve import flag_possible_matches, split_by_bloom_filter
from tastegrid.operators.skew_join import SAMPLED, FactTable, HotKeys, mark_sample
from tastegrid.plans.dataset.ids import build_id_mappings
from tastegrid.plans.dataset.ratings import RATING_COLUMNS, join_dimensions
from tastegrid.plans.upkeep.merging import read_incoming_reviews, get_latest_reviews
from tastegrid.session import in_parallel, run_concurrently
from tastegrid.sources.lines import read_keys
from tastegrid.sources.schemas import BUSINESS, USER, Entity
from tastegrid.sources.scratch import materialize, materialize_with_counts
from tastegrid.sources.site import select_id_mapping
from tastegrid.sources.versions import VersionedTable

_VALUE_COLUMNS = (
    "user_id",
    "business_id",
    "stars",
    "user_id_numeric",
    "business_id_numeric",
)


def _read_incoming_ids(export: DataFrame) -> DataFrame:
    """Return ``entity``, ``id`` and the first ``line_id`` of each incoming user and business."""
    keys = read_keys(export, [USER, BUSINESS]).filter(F.col("key").isNotNull())
    return keys.groupBy("entity", F.col("key").alias("id")).agg(
        F.min("line_id").alias("line_id")
    )


def _find_new_ids(ids: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the id mappings whose keys are not yet in the dimension tables."""
    existing_keys = users.select(F.lit(USER.name), USER.key).union(
        businesses.select(F.lit(BUSINESS.name), BUSINESS.key)
    )
    return ids.join(existing_keys.toDF("entity", "id"), ["entity", "id"], "anti")


def _select_touched_or_sampled(
    reviews: DataFrame,
    incoming: DataFrame,
    new_ids: DataFrame,
    counts: Mapping[str, int],
) -> DataFrame:
    """Select reviews ``touched`` by an export or ``SAMPLED`` for hot key detection, in one pass.

    A review is touched if it is in the export, or if its user or business is new. The Bloom
    filters also produce a few false positives, which are harmless.

    Args:
        counts: the number of incoming reviews, new users and new businesses, by key column.
    """
    flagged = reviews.select(*RATING_COLUMNS, "date")
    flag_columns = []
    new_keys = (
        select_id_mapping(new_ids, entity).select(entity.key)
        for entity in (USER, BUSINESS)
    )
    for keys in incoming.select("review_id"), *new_keys:
        (key,) = keys.columns
        flag_columns.append(f"delivered_{key}")
        flagged = flag_possible_matches(flagged, keys, flag_columns[-1], counts[key])
    marked = mark_sample(
        flagged.withColumn("touched", F.greatest(*flag_columns)).drop(*flag_columns)
    )
    return marked.filter(F.col("touched") | F.col(SAMPLED))


def _get_affected_reviews(touched: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version of each touched or incoming review."""
    versions = incoming.unionByName(touched, allowMissingColumns=True)
    return get_latest_reviews(versions).select(*RATING_COLUMNS)


def _recompute_ratings(reviews: FactTable, ids: DataFrame) -> DataFrame:
    """Return each review's new values as ``after``, null if its user or business is unknown."""
    for entity in USER, BUSINESS:
        reviews = reviews.join(select_id_mapping(ids, entity), entity.key, "left")
    has_ids = F.isnotnull("user_id_numeric") & F.isnotnull("business_id_numeric")
    return reviews.rows.select(
        "review_id", F.when(has_ids, F.struct(*_VALUE_COLUMNS)).alias("after")
    )


def _diff_ratings(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    previous = existing.select("review_id", F.struct(*_VALUE_COLUMNS).alias("before"))
    return (
        recomputed.join(previous, "review_id", "left")
        .filter(~before.eqNullSafe(after))
        .select(
            "review_id",
            outcome.alias("outcome"),
            F.coalesce(after, before).alias("values"),
        )
        .select("review_id", "outcome", "values.*")
    )


def refresh_ratings(
    table: VersionedTable,
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    export: DataFrame,
    ids: DataFrame,
) -> DataFrame:
    """Incrementally update the ratings dataset (one row per review) to match a full rebuild.

    Only reviews that the export can affect are recomputed, including existing reviews with a
    late-arriving user or business. ``reviews``, ``users`` and ``businesses`` must be snapshots from
    before this export; once it has been applied, later snapshots also work. The dataset includes
    the numeric ids from ``ids``, the result of ``extend_ids`` for this export, so it can be used
    directly for training. Only the changes are written, until the delta needs compaction.

    Returns:
        The reviews that were ``added``, ``changed`` or ``removed``, with their new values or, if
        removed, their old ones.
    """
    users, businesses = users.select("user_id"), businesses.select("business_id")
    entity_filters = {
        entity.key: F.col("entity") == entity.name for entity in (USER, BUSINESS)
    }
    (incoming, incoming_counts), (new_ids, new_id_counts) = run_concurrently(
        export.sparkSession,
        lambda: materialize_with_counts(
            read_incoming_reviews(export, [*RATING_COLUMNS, "date"]), "reviews"
        ),
        lambda: materialize_with_counts(
            _find_new_ids(ids, users, businesses), "ids", **entity_filters
        ),
    )
    counts = new_id_counts | {"review_id": incoming_counts["rows"]}
    candidates = materialize(
        _select_touched_or_sampled(reviews, incoming, new_ids, counts), "screened"
    )
    hot_keys = HotKeys(candidates)

    def read_or_build_ratings() -> DataFrame:
        if table.exists():
            return table.read()
        dimensions = (
            select_id_mapping(ids, entity).join(dimension, entity.key, "semi")
            for dimension, entity in ((users, USER), (businesses, BUSINESS))
        )
        dataset = join_dimensions(
            reviews.select(*RATING_COLUMNS), *dimensions, hot=hot_keys
        )
        return table.replace(dataset.select("review_id", *_VALUE_COLUMNS).distinct())

    affected = FactTable(
        _get_affected_reviews(candidates.filter("touched"), incoming), hot=hot_keys
    )
    existing, (recomputed, recomputed_counts) = run_concurrently(
        export.sparkSession,
        read_or_build_ratings,
        lambda: materialize_with_counts(_recompute_ratings(affected, ids), "assessed"),
    )
    touched, untouched = split_by_bloom_filter(
        existing, recomputed.select("review_id"), recomputed_counts["rows"]
    )
    # Materialize these rows because a full table rewrite reads them again.
    touched = materialize(touched, "touched")
    changes, change_counts = materialize_with_counts(
        _diff_ratings(recomputed, touched), "changes"
    )
    is_removed = F.col("outcome") == "removed"
    upserts = changes.filter(~is_removed).drop("outcome")
    deletes = changes.filter(is_removed)
    unchanged = touched.join(changes, "review_id", "anti").unionByName(untouched)
    table.amend(upserts, "review_id", unchanged, deletes, change_counts["rows"])
    return changes


def extend_ids(
    table: VersionedTable, users: DataFrame, businesses: DataFrame, export: DataFrame
) -> DataFrame:
    """Assign numeric ids to new users and businesses, continuing from each entity's maximum id.

    Existing ids never change, because saved models depend on them. If no id mapping is stored
    yet, it is initialized from ``users`` and ``businesses``.

    Returns:
        The stored ``entity``, ``id`` and ``id_numeric`` columns, plus an ``is_new`` flag.
    """
    if table.exists():
        existing = table.read()
    else:
        existing = table.replace(
            build_id_mappings({USER: users, BUSINESS: businesses}).drop("n_rows")
        )
    max_ids, new_ids = run_concurrently(
        export.sparkSession,
        lambda: dict(existing.groupBy("entity").max("id_numeric").collect()),
        lambda: materialize(
            _read_incoming_ids(export).join(existing, ["entity", "id"], "anti"), "ids"
        ),
    )

    def assign_ids(entity: Entity) -> DataFrame:
        ids = new_ids.filter(F.col("entity") == entity.name)
        ids = add_numeric_id(
            ids, ["line_id"], "id_numeric", after=max_ids.get(entity.name, 0)
        )
        return ids.drop("line_id")

    new_mappings = in_parallel(export.sparkSession, assign_ids, [USER, BUSINESS])
    extended = table.replace(reduce(DataFrame.unionByName, new_mappings, existing))
    max_id_exprs = (
        F.when(F.col("entity") == entity, max_id) for entity, max_id in max_ids.items()
    )
    return extended.withColumn(
        "is_new", F.col("id_numeric") > F.coalesce(*max_id_exprs, F.lit(0))
    )
