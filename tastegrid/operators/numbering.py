"""Distributed ``row_number`` for tables and groups that are too large to sort in one task.

Rows are range-partitioned by the sort order, and each task numbers its own partition. The result
is materialised, so recomputation after an executor failure cannot change it. A row's global number
is then its position within its partition plus the row counts of all preceding partitions.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.skew_join import skew_join
from tastegrid.sources.scratch import materialize

MAX_INT32 = 2**31 - 1

# Low bits of ``monotonically_increasing_id`` holding the row offset. The rest are the partition id.
_ROW_OFFSET_BITS = 33

Order = Sequence[str | Column]


def _array_literal(values: Iterable[float]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def _number_and_count(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    # Use the input partition id as the last sort key, so that many tied rows can span partitions.
    ordered = df.withColumn(output_col, F.spark_partition_id()).orderBy(
        *order_by, output_col
    )
    numbered = materialize(
        ordered.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )

    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS)
    offset = F.col(output_col) % (1 << _ROW_OFFSET_BITS)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    partition_start = _array_literal(starts)[partition_id]
    return numbered.withColumn(output_col, partition_start + offset), sum(
        sizes.values()
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order. Tied rows get consecutive numbers."""
    return _number_and_count(df, order_by, output_col)[0]


def number_rows_by_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys form their own group."""
    numbered = number_rows(df, [*group_by, *order_by], output_col).withColumn(
        "_group", F.struct(*group_by)
    )
    group_starts = numbered.groupBy("_group").agg(F.min(output_col).alias("_start"))
    return (
        skew_join(numbered, group_starts, "_group")
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_group", "_start")
    )


def add_numeric_id(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add a sequential 32-bit id, as required by matrix factorisation, starting at ``after`` + 1.

    Raises:
        OverflowError: if the ids would exceed the 32-bit range.
    """
    numbered, num_rows = _number_and_count(df, order_by, output_col)
    _check_int32(output_col, after + num_rows)
    return numbered.withColumn(output_col, (F.col(output_col) + after).cast("int"))


def _check_int32(name: str, num_ids: int) -> None:
    if num_ids > MAX_INT32:
        raise OverflowError(
            f"{name} needs {num_ids:,} ids, but a 32-bit integer holds {MAX_INT32:,}"
        )


class KeyRanges:
    """Ranges of a unique integer key that split a table into roughly equal partitions.

    Boundaries are computed from the keys alone. Wide rows can then be numbered in the same shuffle
    that partitions them into output files, without being materialised or joined first.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        keys = materialize(keys.toDF("key"), "keys")
        self._count = count
        quantiles = _array_literal([n / count for n in range(1, count + 1)])
        self._lasts = (
            keys.agg(F.percentile_approx("key", quantiles)).first()[0] or []
        )[:-1]
        sizes = dict(keys.groupBy(self._range_of("key")).count().collect())
        self._earlier = list(
            accumulate((sizes.get(n, 0) for n in range(count)), initial=0)
        )

    def number(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Partition the rows for these keys by range and add a 1-based row number in key order.

        Raises:
            OverflowError: if the row numbers would exceed the 32-bit range.
        """
        _check_int32(output_col, self._earlier[-1])
        partitioned = df.withColumn(output_col, self._range_of(key)).repartitionById(
            self._count, output_col
        )
        row_number = F.row_number().over(Window.partitionBy(output_col).orderBy(key))
        return partitioned.withColumn(
            output_col, _array_literal(self._earlier)[F.col(output_col)] + row_number
        )

    def _range_of(self, key: str) -> Column:
        upper_bounds = _array_literal(self._lasts).cast("array<long>")

        def bisect(idx: Column, step: Column) -> Column:
            return idx + F.when(
                F.get(upper_bounds, idx + step - 1) < F.col(key), step
            ).otherwise(0)

        steps = [1 << bit for bit in reversed(range(self._count.bit_length()))]
        return F.aggregate(_array_literal(steps), F.lit(0), bisect)
