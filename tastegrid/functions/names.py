"""Collision-free temporary column names for DataFrames with arbitrary schemas."""

from itertools import count

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is not already in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )
