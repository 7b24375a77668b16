from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tastegrid.operators.skew_join import FactTable, hot_keys, skew_join
from tastegrid.session import in_parallel
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    create_df,
    largest_share,
    physical_plan,
    rows_of,
    session_with,
)


def make_skewed_fact_df(spark):
    """Build a fact table where a third of the rows have key 0 and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END")
    return spark.range(0, 24_000, numPartitions=16).withColumn("key", key)


def make_dimension_df(spark):
    rows = [(key, f"v{key}") for key in range(0, 600, 2)] + [
        (0, "again"),
        (None, "none"),
    ]
    return create_df(spark, "key bigint, value string", rows)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(either_session, how):
    fact_df = make_skewed_fact_df(either_session)
    dim_df = make_dimension_df(either_session)
    expected = rows_of(fact_df.join(dim_df, "key", how))
    assert_same_rows(skew_join(fact_df, dim_df, "key", how), expected)


def test_hot_keys_match_across_int_and_bigint(huge):
    fact_df = make_skewed_fact_df(huge)
    dim_df = make_dimension_df(huge).withColumn("key", F.expr("int(key)"))
    assert_same_rows(
        skew_join(fact_df, dim_df, "key"), rows_of(fact_df.join(dim_df, "key"))
    )


def test_hot_keys_are_distributed_across_partitions(spark):
    session = session_with(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": 16}
    )
    fact_df = make_skewed_fact_df(session)
    dim_df = make_dimension_df(session)
    assert (
        largest_share(fact_df.join(dim_df, "key", "left"), F.spark_partition_id())
        > 0.45
    )
    assert (
        largest_share(skew_join(fact_df, dim_df, "key", "left"), F.spark_partition_id())
        < 0.2
    )


def test_hot_key_detection_is_deterministic(spark):
    df = spark.range(200_000).withColumn("key", F.col("id") % 400)
    first_run, *reruns = (hot_keys(df, ["key"], tasks=200) for _ in range(3))
    assert 0 < len(first_run) < 400 and reruns == [first_run, first_run]


def test_hot_key_limit_scales_with_task_count(huge):
    assert (
        len(hot_keys(huge.range(9_000).selectExpr("id % 900 AS key"), ["key"], 1_000))
        == 900
    )


def test_hot_keys_are_computed_once_across_threads(huge, monkeypatch):
    fact_df = make_skewed_fact_df(huge)
    dim_df = make_dimension_df(huge)
    hashes = [row[0] for row in huge.range(6).select(F.xxhash64("id")).collect()]
    return_values = cycle([hashes[:1], [], hashes[1:]])
    calls = []

    def nondeterministic_hot_keys(df, keys, tasks):
        calls.append(df.count())
        return next(return_values)

    monkeypatch.setattr(
        "tastegrid.operators.skew_join.hot_keys", nondeterministic_hot_keys
    )
    shared_table = FactTable(fact_df)
    expected = sorted(rows_of(fact_df.join(dim_df, "key")))
    results = in_parallel(
        huge, lambda _: rows_of(shared_table.join(dim_df, "key").rows), range(8)
    )
    assert len(calls) == 1 and all(sorted(rows) == expected for rows in results)


def test_dimension_is_broadcast_only_within_threshold(spark):
    low_threshold_session = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 100}
    )
    for session, expect_broadcast in (spark, True), (low_threshold_session, False):
        plan = physical_plan(
            skew_join(make_skewed_fact_df(session), make_dimension_df(session), "key")
        )
        assert ("BroadcastExchange" in plan) == expect_broadcast


def test_cached_facts_are_not_shuffled_again(huge):
    fact_df = make_skewed_fact_df(huge)
    dim_df = make_dimension_df(huge)
    cached_table = FactTable(fact_df).cache_by("key")
    joined_df = cached_table.join(dim_df, "key").rows
    assert physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
    assert_same_rows(joined_df, rows_of(fact_df.join(dim_df, "key")))
    cached_table.unpersist()


def test_rejects_join_types_that_would_duplicate_replicated_rows(spark):
    with pytest.raises(ValueError, match="join type"):
        skew_join(make_skewed_fact_df(spark), make_dimension_df(spark), "key", "full")
