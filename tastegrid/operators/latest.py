"""Deduplicate records by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the latest record for each key: the last in ascending ``order_by`` order.

    Spark also applies the window group limit before the shuffle, so a key with many versions
    shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") == 1).drop("_place")
