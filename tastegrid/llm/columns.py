"""Column expressions and helpers for adding columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def or_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by each intermediate result of folding an integer array, e.g. prefix sums.

    Appending to an array copies it, so results are accumulated in blocks of about sqrt(n)
    elements. This keeps the cost reasonable for arrays of 100,000 values.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1

        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(values, start, block_size), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(block, 2, block_size))

        starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.aggregate(starts, F.array(F.lit(0)), append_block)

    return let(values, scan_blocks)
