"""Top-N lookups for many requests that share a few ranked lists.

Joining requests to whole lists and filtering by rank would pair every request with every entry.
Instead, each request is exploded, page by page, into exactly the positions it needs. The work is
then proportional to the output size, and a very large request is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.skew_join import skew_join
from tastegrid.sources.sizes import fits_broadcast, choose_partition_count

_PAGE_ROWS = 4096


def take_top_n_per_request(
    requests: DataFrame, ranked_lists: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return up to ``count`` entries from the top of each request's list.

    Args:
        requests: ``request_id``, a positive ``count`` and the ``on`` columns that identify a list.
        ranked_lists: the ``on`` columns, a ``place`` that is consecutive within each list, and
            any other columns. Scanned twice.

    Returns:
        The columns of both inputs, with a 1-based ``rank`` instead of ``place``.
    """
    list_stats = ranked_lists.groupBy(*on).agg(
        F.min("place").alias("top"), F.count("*").alias("length")
    )
    page_start = F.col("first")
    max_rank = F.least("count", "length")
    rank = F.col("rank")
    positions = (
        skew_join(requests, list_stats, on)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_PAGE_ROWS)))
        )
        .repartition(choose_partition_count(requests), "request_id", "first")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(page_start, F.least(page_start + _PAGE_ROWS - 1, max_rank))
            ),
        )
        .select(
            *requests.columns,
            rank.cast("int"),
            (F.col("top") + rank - 1).alias("place")
        )
    )
    # Spark underestimates the exploded positions at one row per page and must not broadcast them.
    entries = (
        ranked_lists if fits_broadcast(ranked_lists) else ranked_lists.hint("merge")
    )
    return skew_join(positions, entries, [*on, "place"]).drop("place")
