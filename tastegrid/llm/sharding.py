"""Hilbert-curve sharding, so that a filter on any clustering column skips most files.

Each column is bucketed by its own quantiles, which gives skewed numeric and string columns equal
weight. Rows are sorted along the curve through those cells and split into contiguous ranges. Rows
that are close on the curve are close in every column, so each file's Parquet statistics span narrow
ranges. Only built-in functions are used.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.llm.columns import int_div
from tastegrid.llm.hilbert import hilbert_index
from tastegrid.operators.numbering import number_rows
from tastegrid.session import in_parallel, get_shuffle_partitions


def shard_by_curve(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    ties: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``curve_index``, a zero-based ``shard`` and a zero-based ``slot`` within it.

    Shard row counts differ by at most one, so some shards are empty if there are too few rows.
    Nulls sort first in every dimension. Rows in one cell are ordered by ``ties``; duplicate
    rows take consecutive slots, and a cell or a group of duplicates may span several shards.

    Args:
        dimensions: the columns that readers filter on: numbers, strings, dates or timestamps.
        bits: each dimension is split into ``2 ** bits`` cells.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    cells = in_parallel(
        df.sparkSession, lambda name: quantile_cell(df, name, bits), dimensions
    )
    index_col = unique_column_name(df, "index")
    row_num_col = unique_column_name(df, "place")
    ordered = number_rows(
        df.withColumn(index_col, hilbert_index(cells, bits)),
        [index_col, *ties],
        row_num_col,
    )

    n_rows = max(ordered.count(), 1)
    row_index = F.col(row_num_col) - 1
    shard = int_div(row_index * n_shards, n_rows)
    slot = row_index - int_div(shard * n_rows + n_shards - 1, n_shards)
    shard_cols = {
        "curve_index": F.col(index_col),
        "shard": shard.cast("int"),
        "slot": slot,
    }
    return ordered.withColumns(shard_cols).drop(index_col, row_num_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new directory per shard. Rows are already in curve order, so no shuffle is needed."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min_`` and ``max_``, for pruning."""
    min_cols = (F.min(name).alias(f"min_{name}") for name in dimensions)
    max_cols = (F.max(name).alias(f"max_{name}") for name in dimensions)
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_rows"), *min_cols, *max_cols
    )


def quantile_cell(df: DataFrame, col_name: str, bits: int) -> Column:
    """Map each value to a quantile cell by its exact mid-rank percentile; nulls map to 0."""
    boundaries = _compute_cell_boundaries(df, col_name, 1 << bits)
    if not boundaries:
        return F.lit(0)
    cells = F.expr(f"array({', '.join(str(row.cell) for row in boundaries)})")
    values = F.lit([row.value for row in boundaries]).cast(
        f"array<{dict(df.dtypes)[col_name]}>"
    )

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(values, index + step) <= F.col(col_name), index + step
        ).otherwise(index)

    index = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), bisect
    )
    return F.when(F.col(col_name).isNotNull(), cells[index]).otherwise(0)


def _compute_cell_boundaries(df: DataFrame, col_name: str, n_cells: int) -> list[Row]:
    """Return each non-empty ``cell`` with its minimum ``value`` as a string, in ascending order.

    Rows are first counted per distinct value. The cumulative count is then computed within ranges
    of the sorted values, one per task, and offset by the totals of the preceding ranges.
    """
    counts = df.select(F.col(col_name).alias("value")).dropna().groupBy("value").count()
    counts = number_rows(counts, ["value"], "place")
    range_size = max(
        math.ceil(counts.count() / get_shuffle_partitions(df.sparkSession)), 1
    )
    counts = counts.withColumn("range", int_div(F.col("place") - 1, range_size))
    range_totals = sorted(counts.groupBy("range").sum("count").collect())
    offsets = list(accumulate((total for _, total in range_totals), initial=0))

    running_count = F.sum("count").over(Window.partitionBy("range").orderBy("place"))
    running_count += F.expr(f"array({', '.join(map(str, offsets))})")[F.col("range")]
    cell = int_div(
        (2 * running_count - F.col("count")) * n_cells, max(2 * offsets[-1], 1)
    )
    by_cell = counts.select(cell.alias("cell"), "value").groupBy("cell")
    return sorted(by_cell.agg(F.min("value").cast("string").alias("value")).collect())
