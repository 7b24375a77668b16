"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two array columns of length ``rank``.

    The sum is unrolled so that Spark can use codegen, whereas ``zip_with`` is interpreted.
    """
    return F.expr(
        " + ".join(f"double(`{left}`[{i}]) * `{right}`[{i}]" for i in range(rank))
    )


def is_zero(vector: Column) -> Column:
    """Check whether every component is zero."""
    return F.forall(vector, lambda x: x == 0)


def unit(vector: Column) -> Column:
    """L2-normalize a vector. A zero vector yields null components."""
    return F.aggregate(
        vector.cast("array<double>"),
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.transform(
            vector, lambda x: F.try_divide(x, F.sqrt(sum_squares))
        ),
    )
