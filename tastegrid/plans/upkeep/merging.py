"""Upsert incoming records into the stored business, user and review tables.

Only stored rows that may match an incoming key are shuffled. The rest are left in place, or
copied on the initial load and when accumulated changes are compacted.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.times import parse_timestamp
from tastegrid.operators.latest import get_latest_records
from tastegrid.operators.sieve import split_by_bloom_filter
from tastegrid.sources.lines import read_records
from tastegrid.sources.schemas import REVIEW, Entity
from tastegrid.sources.scratch import materialize
from tastegrid.sources.versions import VersionedTable


def get_latest_reviews(versions: DataFrame) -> DataFrame:
    """Return the latest version of each review by date, breaking ties by highest ``line_id``.

    Invalid dates sort as the oldest. Stored versions have no ``line_id``, so they lose ties.
    """
    return get_latest_records(
        versions, ["review_id"], parse_timestamp(F.col("date")), "line_id"
    )


def read_incoming_reviews(
    export: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Read the latest version of each review from the export."""
    return get_latest_reviews(read_records(export, REVIEW, fields))


def _merge(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    should_replace: Column,
    outcome: Column,
) -> DataFrame:
    """Full outer join existing and incoming rows, returning one row per key with its ``_outcome``.

    Args:
        should_replace: condition under which the ``delivered`` struct replaces the ``stored`` one.
        outcome: label for rows with an existing key. Rows with a new key are ``inserted``.
    """
    row_struct = F.struct(*existing.columns)
    is_new = F.col("stored").isNull()
    return (
        existing.select(key, row_struct.alias("stored"))
        .join(incoming.select(key, row_struct.alias("delivered")), key, "full")
        .withColumn(
            "winner",
            F.when(is_new | should_replace, F.col("delivered")).otherwise(
                F.col("stored")
            ),
        )
        .select(
            "winner.*", F.when(is_new, "inserted").otherwise(outcome).alias("_outcome")
        )
    )


def _publish(
    table: VersionedTable,
    merged: DataFrame,
    key: str,
    unaffected: DataFrame,
    default_outcome: str,
) -> DataFrame:
    """Publish the merged and unaffected rows, then read the table back.

    Null ``outcome`` values are filled with ``default_outcome``.
    """
    if table.exists():
        stored = table.amend(merged, key, unaffected)
    else:
        stored = table.replace(merged.unionByName(unaffected, allowMissingColumns=True))
    return stored.withColumnRenamed("_outcome", "outcome").fillna(
        {"outcome": default_outcome}
    )


def merge_dimension(
    table: VersionedTable,
    snapshot: DataFrame,
    export: DataFrame,
    entity: Entity,
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert businesses or users, overwriting the whole row with the last incoming record per id.

    Args:
        snapshot: initial rows, one per id, used if the table does not exist yet.
        compared: columns used for change detection. Defaults to all columns.

    Returns:
        The stored rows, each labelled ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = table.read_or(snapshot)
    incoming = get_latest_records(read_records(export, entity), [entity.key], "line_id")
    incoming = materialize(incoming, "delivered")
    affected, unaffected = split_by_bloom_filter(existing, incoming.select(entity.key))

    compare_cols = compared or existing.columns
    has_incoming = F.col("delivered").isNotNull()
    old_values, new_values = (
        F.struct(*(f"{side}.{name}" for name in compare_cols))
        for side in ("stored", "delivered")
    )
    outcome = F.when(has_incoming & (old_values != new_values), "updated")
    merged = _merge(affected, incoming, entity.key, has_incoming, outcome)
    return _publish(table, merged, entity.key, unaffected, "unchanged")


def merge_reviews(
    table: VersionedTable, snapshot: DataFrame, export: DataFrame
) -> DataFrame:
    """Upsert reviews, ensuring that a late-arriving older version never overwrites a newer one.

    Args:
        snapshot: initial rows, used if the table does not exist yet. Deduplicated by ``review_id``.

    Returns:
        The stored rows, each labelled ``inserted``, ``replaced`` or ``kept``.
    """
    incoming = materialize(read_incoming_reviews(export), "delivered")
    incoming_keys = incoming.select("review_id")
    if table.exists():
        affected, unaffected = split_by_bloom_filter(table.read(), incoming_keys)
    else:
        duplicate_keys = (
            snapshot.groupBy("review_id")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        affected, unaffected = split_by_bloom_filter(
            snapshot, incoming_keys.union(materialize(duplicate_keys, "copied"))
        )
        affected = get_latest_records(affected, ["review_id"], "date")

    existing_ts, incoming_ts = (
        parse_timestamp(F.col(date_col))
        for date_col in ("stored.date", "delivered.date")
    )
    should_replace = F.col("delivered").isNotNull() & (
        existing_ts.isNull() | (incoming_ts >= existing_ts)
    )
    merged = _merge(
        affected,
        incoming,
        "review_id",
        should_replace,
        F.when(should_replace, "replaced"),
    )
    return _publish(table, merged, "review_id", unaffected, "kept")
