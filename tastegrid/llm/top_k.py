"""Exact top-k inner product search for a set of queries against all rows of a table.

Candidates are sorted by norm and split into shards. The shard with the largest norms is searched
first and sets each query's score threshold. A query is then routed only to shards whose maximum
norm could reach that threshold. Each tile (one shard and one block of queries) is searched within
a task using ``norm_buckets``.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastegrid.llm.columns import int_div
from tastegrid.llm.norm_buckets import (
    NO_ID,
    NORM_TOLERANCE,
    TopKBuffer,
    Vectors,
    search,
)
from tastegrid.operators.numbering import number_rows
from tastegrid.session import get_shuffle_partitions
from tastegrid.sources.scratch import materialize

# The number of vector components per shard, and the maximum results per query block.
_SHARD_VALUES = 1 << 21
_BLOCK_RESULTS = 1 << 20
_MIN_BLOCK_ROWS = 128
# The inner product of two vectors with norms below this cannot overflow 64 bits.
_MAX_INTEGER_NORM = 2**31.5 / NORM_TOLERANCE


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Ranks start at 1 and ties go to the smaller id. A query with fewer than ``k`` candidates gets
    them all. Scores are exact integers if both tables have integer vectors, and doubles otherwise.

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    squared norm overflows. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Other columns are ignored.

    Args:
        id_col, vector_col: the integer id column and the numeric array column, in both tables.
        exclude_self: exclude the candidate with the same id as the query.
        shard_rows: the number of candidates per shard; defaults to 16 MiB of vectors.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries = materialize(
        _prepare_vectors(queries, id_col, vector_col, dtype), "queries"
    )
    ordered = number_rows(
        _prepare_vectors(candidates, id_col, vector_col, dtype),
        [F.desc("norm"), "id"],
        "place",
    )

    sizes = queries.select(F.size("vector")).union(ordered.select(F.size("vector")))
    dim = sizes.groupBy().max().first()[0] or 1
    shard_rows = shard_rows or max(_SHARD_VALUES // dim, 1)
    sharded = ordered.withColumn("shard", int_div(F.col("place") - 1, shard_rows)).drop(
        "place"
    )
    max_norms = sharded.groupBy("shard").agg(F.max("norm").alias("norm")).collect()
    remaining_norms = sorted((row.norm for row in max_norms if row.shard), reverse=True)

    n_blocks = _block_count(queries, min(shard_rows, max(_BLOCK_RESULTS // k, 1)))
    queries = queries.withColumn("block", F.pmod(F.hash("id"), n_blocks))
    sharded = sharded.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search_shards(probes: DataFrame, shards: DataFrame) -> DataFrame:
        tiles = _tiles(probes).cogroup(_tiles(shards))
        return tiles.applyInArrow(
            lambda tile_probes, shard: _search_tile(
                tile_probes, shard, k, dim, exclude_self
            ),
            f"query_id long, id long, score {dtype}",
        )

    null_threshold = {
        "bar_score": F.lit(None).cast(dtype),
        "bar_id": F.lit(None).cast("long"),
    }
    initial_probes = queries.withColumns(
        {"shard": F.lit(0).cast("long"), **null_threshold}
    )
    top_k = _keep_top_k(
        search_shards(initial_probes, sharded.filter(F.col("shard") == 0)), k
    )
    if remaining_norms:
        top_k = materialize(top_k, "first-hits")
        probes = _route_to_remaining_shards(
            queries, top_k.filter(F.col("rank") == k), remaining_norms
        )
        is_probed = F.col("shard").between(
            1, probes.agg(F.max("shard")).first()[0] or 0
        )
        top_k = _keep_top_k(
            top_k.drop("rank").union(search_shards(probes, sharded.filter(is_probed))),
            k,
        )
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast(f"array<{dtype}>")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    has_valid_norm = norm < (_MAX_INTEGER_NORM if dtype == "long" else math.inf)
    valid_df = df.toDF("id", "vector").filter(F.col("id").isNotNull() & has_valid_norm)
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", norm)
    )


def _block_count(queries: DataFrame, max_rows: int) -> int:
    """Return a block count that limits block size and keeps cores busy on a single shard."""
    n_rows = queries.count()
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / max_rows), min(n_cores, n_rows // _MIN_BLOCK_ROWS), 1)


def _route_to_remaining_shards(
    queries: DataFrame, kth_hits: DataFrame, norms: list[float]
) -> DataFrame:
    """Emit each query and its threshold once per remaining shard whose max norm could reach it."""
    thresholds = kth_hits.select("query_id", "score", "id").toDF(
        "id", "bar_score", "bar_id"
    )
    max_norms = F.expr(f"array({', '.join(f'{norm!r}D' for norm in norms)})")
    pruned = F.filter(
        max_norms,
        lambda norm: norm * F.col("norm") * NORM_TOLERANCE < F.col("bar_score"),
    )
    shard_ids = F.sequence(F.lit(1), F.lit(len(norms)).cast("long"))
    shard = F.explode(F.slice(shard_ids, 1, len(norms) - F.size(pruned)))
    return queries.join(thresholds, "id", "left").withColumn("shard", shard)


def _tiles(df: DataFrame) -> GroupedData:
    # Tiles are compute-heavy for their size, so Spark must not coalesce these partitions.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _vectors(table: pa.Table, dim: int) -> Vectors:
    list_array = table["vector"].combine_chunks()
    components = list_array.flatten().to_numpy()
    values = np.zeros((len(table), dim), components.dtype)
    values[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = components
    return Vectors(table["id"].to_numpy(), values, table["norm"].to_numpy())


def _search_tile(
    probes: pa.Table, shard: pa.Table, k: int, dim: int, exclude_self: bool
) -> pa.Table:
    queries = _vectors(probes, dim)
    thresholds = probes["bar_score"]
    min_score = -NO_ID if pa.types.is_integer(thresholds.type) else -math.inf
    threshold_ids = probes["bar_id"].fill_null(NO_ID).to_numpy()
    top_k = TopKBuffer(k, thresholds.fill_null(min_score).to_numpy(), threshold_ids)
    search(queries, _vectors(shard, dim), top_k, exclude_self)
    query_indices, ids, scores = top_k.entries()
    return pa.table(
        {"query_id": queries.ids[query_indices], "id": ids, "score": scores}
    )
