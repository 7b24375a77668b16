"""Exact k-nearest-neighbour search by cosine similarity within each pool.

Unit vectors all have the same norm, so ``VectorSearch`` alone cannot prune any of them. A large
table is therefore partitioned into Voronoi cells around random pivots (Lu, Shen, Chen and Ooi,
2012). Each vector searches its home cell first, then probes only the cells whose boundary is
within the distance to its k-th neighbour so far.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.sampling import SEED, uniform
from tastegrid.functions.vectors import dot, is_zero, unit
from tastegrid.limits import Limit
from tastegrid.operators.block_scoring import Scoring
from tastegrid.operators.numbering import MAX_INT32
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.sources.scratch import materialize

# With fewer cells than this, a vector would probe most of them anyway.
_MIN_CELLS = 30
# Added to every distance, so that rounding errors never cause a cell to be pruned.
_MARGIN = 1e-6


def _distance(cosine: Column) -> Column:
    return F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0))) + _MARGIN


def _select_pivots(unit_vectors: DataFrame, rows_per_cell: int) -> DataFrame:
    """Sample distinct pivots, at least one per pool. A ``cell`` is identified by its pivot's id."""
    sampled = unit_vectors.filter(
        uniform(F.col("id"), SEED, "pivot") < 1 / rows_per_cell
    )
    first = F.min(F.struct("id", "features")).alias("first")
    first_per_pool = unit_vectors.groupBy("pool").agg(first).select("pool", "first.*")
    pivots = (
        sampled.unionByName(first_per_pool)
        .groupBy("pool", "features")
        .agg(F.min("id").alias("cell"))
    )
    return materialize(pivots.withColumn("pivot", F.col("features")), "pivots")


def _build_vector_search(unit_vectors: DataFrame, scoring: Scoring) -> VectorSearch:
    return VectorSearch(
        unit_vectors.withColumnRenamed("id", "neighbour"), "neighbour", scoring
    )


def _bordering_cells(
    assigned: DataFrame, pivot_search: VectorSearch, rank: int
) -> DataFrame:
    """Pair each vector with every other ``cell`` that may hold a cosine of at least ``to_beat``."""
    radius = _distance(F.col("to_beat"))
    home_cosine = F.col("home_cosine")
    max_distance = _distance(home_cosine) + 2 * radius
    queries = assigned.withColumns(
        {"pool": F.col("origin"), "features": F.col("direction")}
    )
    nearby_cells = pivot_search.top(
        queries, "id", MAX_INT32, F.col("home"), floor=1 - max_distance**2 / 2
    )
    boundary_distance = (home_cosine - F.col("score")) / _distance(
        dot("home_pivot", "pivot", rank)
    )
    return nearby_cells.filter(boundary_distance <= radius)


def _search_cells(
    unit_vectors: DataFrame, rank: int, count: int, scoring: Scoring
) -> DataFrame:
    rows_per_cell = Limit.NEIGHBOUR_CELL_ROWS.of(unit_vectors.sparkSession)
    pivot_search = VectorSearch(_select_pivots(unit_vectors, rows_per_cell), "cell")
    queries = unit_vectors.withColumns(
        {"origin": F.col("pool"), "direction": F.col("features")}
    )
    renames = {"cell": "home", "pivot": "home_pivot", "score": "home_cosine"}
    assigned = (
        pivot_search.top(queries, "id", 1).drop("rank").withColumnsRenamed(renames)
    )
    assigned = materialize(assigned, "directions")

    features = F.col("direction").alias("features")
    members = assigned.select("id", F.col("home").alias("pool"), features)
    search = _build_vector_search(members, scoring)
    home_hits = materialize(
        search.top(members, "id", count, exclude=F.col("id")), "neighbours"
    )

    threshold = (F.col("score") - scoring.tolerance).alias("to_beat")
    thresholds = home_hits.filter(F.col("rank") == count).select("id", threshold)
    probes = _bordering_cells(
        assigned.join(thresholds, "id", "left").fillna({"to_beat": -1}),
        pivot_search,
        rank,
    )
    probes = probes.select(
        "id", "cell", F.col("cell").alias("pool"), features, "to_beat"
    )
    probe_hits = search.top(probes, ["id", "cell"], count, floor=F.col("to_beat"))

    ranking_score = F.round("score", scoring.decimals)
    window = Window.partitionBy("id").orderBy(ranking_score.desc(), "neighbour")
    hits = home_hits.unionByName(probe_hits.select(home_hits.columns))
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= count
    )


def nearest_neighbours(
    vectors: DataFrame, rank: int, count: int, decimals: int
) -> DataFrame:
    """Return each vector's top ``count`` neighbours by cosine, breaking ties by ascending id.

    Args:
        vectors: a unique ``id``, its ``pool`` and ``features`` of length ``rank``. Zero vectors
            cannot be normalised and are excluded.
        decimals: cosines that are equal when rounded to this many decimals are tied.

    Returns:
        ``id``, a 1-based ``rank``, ``neighbour`` and ``score``, the cosine similarity.
    """
    features = F.col("features")
    scoring = Scoring(decimals=decimals)
    unit_vectors = vectors.filter(~is_zero(features) & F.col("pool").isNotNull())
    unit_vectors = unit_vectors.select("id", "pool", unit(features).alias("features"))
    if unit_vectors.count() < _MIN_CELLS * Limit.NEIGHBOUR_CELL_ROWS.of(
        vectors.sparkSession
    ):
        hits = _build_vector_search(unit_vectors, scoring).top(
            unit_vectors, "id", count, exclude=F.col("id")
        )
    else:
        hits = _search_cells(
            materialize(unit_vectors, "directions"), rank, count, scoring
        )
    return hits.select("id", "rank", "neighbour", "score")
