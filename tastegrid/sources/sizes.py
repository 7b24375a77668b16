"""Size checks based on the estimates in ``explain("cost")``. Unknown sizes are treated as large."""

from pyspark.sql import Column, DataFrame, SparkSession

from tastegrid.limits import Limit
from tastegrid.session import get_shuffle_partitions


def _plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    return _plan_size_bytes(_plan(df)) <= get_broadcast_threshold(df.sparkSession)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the DataFrame's input tables in bytes."""
    leaf_nodes = _plan(df).collectLeaves()
    return sum(_plan_size_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size()))


def _is_small(df: DataFrame) -> bool:
    max_bytes = Limit.SMALL_INPUT_BYTES.of(df.sparkSession)
    return not df.isStreaming and get_input_bytes(df) <= max_bytes


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at the default parallelism for small inputs."""
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if _is_small(df)
        else num_partitions
    )


def repartition_if_small(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    A small Parquet file often has a single row group, so one task reads it. Large inputs already
    have enough splits and are not shuffled.
    """
    return df.repartition(choose_partition_count(df), *columns) if _is_small(df) else df
