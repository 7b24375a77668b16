"""Exact top-k search by dot product, without a cross join of queries and candidates.

The estimated size of the candidates selects one of two plans, which return the same result:

* Up to ``Limit.SEARCH_BROADCAST_BYTES``, they are broadcast and queries are scored in batches.
* Above it, they are sorted by distance from their centre and split into *shells* of bounded size.
  Every query searches the outermost shell to get a score threshold, then prunes the shells whose
  upper bound is below it. This skips most of a large catalogue. A *visit* is a (query, shell)
  pair to be scored.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from tastegrid.limits import Limit
from tastegrid.operators.block_scoring import (
    CONTROL_COLUMNS,
    Candidates,
    ScoreBound,
    Scoring,
    to_matrix,
)
from tastegrid.operators.numbering import number_rows_by_group
from tastegrid.operators.sieve import split_by_bloom_filter
from tastegrid.operators.skew_join import skew_join
from tastegrid.session import get_shuffle_partitions
from tastegrid.sources.scratch import materialize
from tastegrid.sources.sizes import repartition_if_small

_BOUND_SAMPLE_ROWS = 10_000
_WAVE_GROWTH = 8
# Each lane replicates its shell, which is not worth the cost for fewer queries than this.
_MIN_LANE_ROWS = 500
# Maximum candidate rows replicated per query when lanes are added only for parallelism.
_MAX_COPIES_PER_VISIT = 8
_SHELL = ["pool", "shell"]
_TILE = ["pool", "shell", "lane"]


class VectorSearch:
    """A candidate index that is built once and reused across query DataFrames.

    Args:
        candidates: ``id_column``, ``features`` and any pass-through columns. With a ``pool``
            column, a query searches only the candidates in its own pool, and a candidate may
            belong to several pools. ``place`` is required for ``Scoring.max_angle``.
    """

    def __init__(
        self, candidates: DataFrame, id_column: str, scoring: Scoring = Scoring()
    ) -> None:
        self._id = id_column
        candidates = _with_pool(candidates)
        row_count, size_bytes = candidates.agg(
            F.count("*"), F.sum(_row_bytes(candidates))
        ).first()
        if not row_count or size_bytes <= Limit.SEARCH_BROADCAST_BYTES.of(
            candidates.sparkSession
        ):
            self._plan = _BroadcastPlan(candidates, id_column, scoring)
        else:
            self._plan = _ShellPlan(candidates, id_column, scoring, row_count)

    def top(
        self,
        queries: DataFrame,
        key: str | Sequence[str],
        count: int | Column,
        exclude: DataFrame | Column | None = None,
        floor: Column | None = None,
    ) -> DataFrame:
        """Return each query's top ``count`` candidates by descending score, then ascending id.

        Args:
            queries: one row per ``key``, with ``features``, ``pool`` and ``place`` matching the
                candidates' schema, and any pass-through columns. A count below 1 returns no rows.
            exclude: candidates to omit. Either a DataFrame of their ids with some or all of the
                ``key`` columns, or a column with one id per query.
            floor: a minimum score per query; candidates clearly below it are dropped.

        Returns:
            The pass-through columns of both sides, ``score``, and a 1-based ``rank``.
        """
        key = [key] if isinstance(key, str) else list(key)
        control_columns = {"depth": F.lit(count), "floor": F.lit(floor).cast("double")}
        if isinstance(exclude, Column):
            control_columns["excluded"], exclude = F.array(exclude), None
        elif exclude is not None:
            exclude = exclude.select(
                *(name for name in key if name in exclude.columns), self._id
            )
        queries = (
            _with_pool(queries).withColumns(control_columns).filter(F.col("depth") > 0)
        )
        return self._plan.hits(queries, key, exclude).drop("depth", "merit")


def _with_pool(frame: DataFrame) -> DataFrame:
    if "pool" in frame.columns:
        return frame.filter(F.col("pool").isNotNull())
    # Equal for all rows, but not a literal, which Spark would optimise out of only some keys.
    return frame.withColumn("pool", F.size("features"))


def _row_bytes(frame: DataFrame) -> Column:
    sizes = [F.lit(8 * len(frame.columns)).cast("long")]
    for field in frame.schema:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType):
            sizes.append(F.zeroifnull(F.octet_length(field.name)))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            sizes.append(8 * F.zeroifnull(F.array_size(field.name)))
        elif not isinstance(dtype, AtomicType):
            raise TypeError(f"the size of nested column {field.name} cannot be bounded")
    return reduce(add, sizes)


def _hit_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    """Build the result schema. ``merit`` is the score used to rank; see ``Scoring.decimals``."""
    schema = (
        StructType()
        .add("score", "double")
        .add("merit", "double")
        .add("rank", "integer")
    )
    for field in [*queries.schema, *candidates.schema]:
        if field.name in schema.names:
            raise ValueError(f"the hits would have two columns named {field.name}")
        if field.name not in CONTROL_COLUMNS:
            schema.add(field.name, field.dataType)
    return schema


def _id_lists(pairs: DataFrame, id_column: str) -> DataFrame:
    """Collect distinct ids into an ``excluded`` array, grouped by the other columns."""
    group_keys = pairs.drop(id_column).columns
    return pairs.groupBy(group_keys).agg(F.collect_set(id_column).alias("excluded"))


def _join_exclusions(queries: DataFrame, exclusions: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark assumes arrays are small and might otherwise broadcast them.
    return queries.join(
        exclusions.hint("merge"), exclusions.drop("excluded").columns, "left"
    )


class _BroadcastPlan:
    """Search plan for candidates already known to fit in each executor's memory."""

    def __init__(self, candidates: DataFrame, id_column: str, scoring: Scoring) -> None:
        self._candidates = candidates
        self._id = id_column
        self._scoring = scoring
        # Pre-sort by id so tasks can search each pool in place, without making a sorted copy.
        by_pool = candidates.toArrow().sort_by(
            [("pool", "ascending"), (id_column, "ascending")]
        )
        self._table = candidates.sparkSession.sparkContext.broadcast(by_pool)

    def hits(
        self, queries: DataFrame, key: list[str], exclude: DataFrame | None
    ) -> DataFrame:
        broadcast_table = self._table
        id_column = self._id
        scoring = self._scoring
        if exclude is not None:
            # Keep only candidate ids, so each exclusion list is bounded by the candidate count.
            pool_lookup = F.broadcast(self._candidates.select(id_column, "pool"))
            queries = _join_exclusions(
                queries, _id_lists(exclude.join(pool_lookup, id_column), id_column)
            )

        def split_by_pool(rows: pa.Table) -> Iterator[tuple[object, pa.Table]]:
            runs = pc.run_end_encode(rows["pool"].combine_chunks())
            ends = runs.run_ends.to_pylist()
            for pool, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                yield pool, rows[start:end]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pool_tables = dict(split_by_pool(broadcast_table.value))
            scorers = {}
            for batch in batches:
                for pool, pool_queries in split_by_pool(pa.table(batch)):
                    if pool in pool_tables:
                        scorers[pool] = Candidates(
                            pool_tables.pop(pool), id_column, scoring, pool_queries
                        )
                    if pool in scorers:
                        yield from scorers[pool].answer(pool_queries)

        schema = _hit_schema(queries, self._candidates)
        by_pool = repartition_if_small(queries, *key, "pool").sortWithinPartitions(
            "pool"
        )
        return by_pool.mapInArrow(score_batches, schema)


class _ShellPlan:
    """Search plan for candidate sets of any size.

    A shell's queries are hashed into *lanes*, buckets whose size stays bounded regardless of skew
    or the number of results requested. A (shell, lane) pair is a *tile*, the unit of work.
    """

    def __init__(
        self, candidates: DataFrame, id_column: str, scoring: Scoring, rows: int
    ) -> None:
        self._id, self._scoring = id_column, scoring
        self._tile_rows = Limit.SEARCH_TILE_ROWS.of(candidates.sparkSession)
        fraction = min(1.0, _BOUND_SAMPLE_ROWS / rows)
        sample = candidates.select("features").sample(fraction=fraction, seed=0)
        vectors = to_matrix(sample.limit(2 * _BOUND_SAMPLE_ROWS).toArrow()["features"])
        # The queries are not known yet, but both sides of a factor model are similarly distributed.
        self._bound = ScoreBound(vectors, queries=vectors)

        with_radius = candidates.withColumn(
            "radius", _vector_metric(self._bound.radius)
        )
        bucketed = number_rows_by_group(
            with_radius, ["pool"], [F.desc("radius"), id_column], "shell"
        )
        bucketed = bucketed.withColumn(
            "shell", F.floor((F.col("shell") - 1) / self._tile_rows)
        )
        bucketed = materialize(bucketed, "candidates")
        self._shells = materialize(
            _summarize_shells(bucketed, self._tile_rows), "shells"
        )
        self._candidates = bucketed.drop("radius")

    def hits(
        self, queries: DataFrame, key: list[str], exclude: DataFrame | None
    ) -> DataFrame:
        queries = materialize(queries, "queries")
        initial_visits = queries.withColumn("shell", F.lit(0).cast("long"))
        top_hits = materialize(self._score(initial_visits, key, exclude), "hits")
        # Search shells in growing batches, so thresholds rise before most shells are considered.
        completed_hits, first_shell = [], 1
        while not (
            queries := self._unfinished(queries, key, top_hits, first_shell)
        ).isEmpty():
            completed_hits.append(top_hits.join(queries, key, "anti"))
            visits = self._visits(
                queries, exclude, first_shell, first_shell * _WAVE_GROWTH - 1
            )
            combined = top_hits.join(queries, key, "semi").unionByName(
                self._score(visits, key, exclude)
            )
            deep = not queries.filter(F.col("depth") > self._tile_rows).isEmpty()
            top_hits = self._merge(combined, key, deep)
            first_shell = first_shell * _WAVE_GROWTH
        return reduce(DataFrame.unionByName, completed_hits, top_hits)

    def _excluded_on(
        self, visits: DataFrame, candidates: DataFrame, exclude: DataFrame
    ) -> DataFrame:
        """Build exclusion lists for the visits, each bounded by the shell size.

        Most exclusion pairs refer to a completed query or an id outside ``candidates``. Bloom
        filters drop these during the scan, before any shuffle.
        """
        query_keys = exclude.drop(self._id).columns
        shell_lookup = candidates.select(self._id, *_SHELL)
        pairs, _ = split_by_bloom_filter(exclude, visits.select(query_keys))
        pairs, _ = split_by_bloom_filter(pairs, shell_lookup.select(self._id))
        pairs = skew_join(pairs, shell_lookup, self._id, sample_from=exclude)
        pairs, _ = split_by_bloom_filter(pairs, visits.select(*query_keys, *_SHELL))
        return _id_lists(pairs, self._id)

    def _within_reach(
        self, queries: DataFrame, first_shell: int, last_shell: int
    ) -> DataFrame:
        """Return the (query, shell) pairs whose score upper bound meets the query's ``floor``."""
        bound, floor = self._bound, F.col("floor")
        metrics = {
            "base": _vector_metric(bound.base),
            "reach": _vector_metric(bound.reach),
        }
        shells = self._shells.filter(
            F.col("shell").between(first_shell, last_shell)
        ).drop("shell_rows")
        max_gain = F.col("reach") * F.col("radius") * (1 - self._scoring.slack)
        upper_bound = F.col("base") + max_gain + self._scoring.tolerance
        joined = skew_join(
            queries.withColumns(metrics), shells, "pool", sample_from=queries
        )
        return joined.filter(floor.isNull() | (upper_bound >= floor))

    def _unfinished(
        self, queries: DataFrame, key: list[str], top_hits: DataFrame, shell: int
    ) -> DataFrame:
        """Return queries whose results could change from ``shell`` on, with ``floor`` updated."""
        kth_scores = top_hits.filter(F.col("rank") == F.col("depth")).select(
            *key, "merit"
        )
        updated = queries.join(kth_scores, key, "left").withColumn(
            "floor", F.greatest("floor", "merit")
        )
        active_queries = self._within_reach(updated, shell, shell)
        return materialize(active_queries.select(queries.columns), "queries")

    def _visits(
        self,
        queries: DataFrame,
        exclude: DataFrame | None,
        first_shell: int,
        last_shell: int,
    ) -> DataFrame:
        """Return the visits to score, skipping shells of duplicates that cannot make the top k."""
        visits = self._within_reach(queries, first_shell, last_shell)
        n_excluded = F.lit(int("excluded" in queries.columns))
        if (
            exclude is not None
            and not self._shells.filter(F.col("earlier_copies") > 0).isEmpty()
        ):
            query_keys = exclude.drop(self._id).columns
            counts = exclude.groupBy(query_keys).agg(F.count("*").alias("n_excluded"))
            visits = visits.join(counts, query_keys, "left")
            n_excluded = F.zeroifnull("n_excluded")
        is_needed = F.col("earlier_copies") - n_excluded < F.col("depth")
        return materialize(
            visits.filter(is_needed).select(*queries.columns, "shell"), "visits"
        )

    def _lanes(self, visits: DataFrame) -> DataFrame:
        """Compute ``lanes`` per shell to bound each tile's queries and hits and use all tasks."""
        spark = visits.sparkSession
        n_queries = F.col("visitors")
        shell_stats = visits.groupBy(_SHELL).agg(
            F.count("*").alias("visitors"),
            F.sum(F.least("depth", F.lit(self._tile_rows))).alias("wanted"),
        )
        max_hits = F.least("wanted", n_queries * F.col("shell_rows"))
        rows_per_task = max(
            visits.count() / get_shuffle_partitions(spark), _MIN_LANE_ROWS
        )
        target_rows = F.greatest(
            F.lit(rows_per_task), F.col("shell_rows") / _MAX_COPIES_PER_VISIT
        )
        lane_rows = F.least(target_rows, F.lit(self._tile_rows))
        n_lanes = F.greatest(
            n_queries / lane_rows, max_hits / Limit.SEARCH_TILE_HITS.of(spark)
        )
        return shell_stats.join(self._shells, _SHELL).select(
            *_SHELL, F.ceil(n_lanes).alias("lanes")
        )

    def _score(
        self, visits: DataFrame, key: list[str], exclude: DataFrame | None
    ) -> DataFrame:
        """Return the top candidates for each (query, shell) pair."""
        id_column = self._id
        scoring = self._scoring
        n_lanes = F.col("lanes")
        lane_counts = materialize(self._lanes(visits), "lanes")
        query_rows = skew_join(visits, lane_counts, _SHELL)
        query_rows = query_rows.withColumn(
            "lane", F.pmod(F.xxhash64(*key), n_lanes)
        ).drop("lanes")
        if exclude is not None:
            active_candidates = skew_join(self._candidates, lane_counts, _SHELL, "semi")
            query_rows = _join_exclusions(
                query_rows, self._excluded_on(visits, active_candidates, exclude)
            )
        candidate_rows = skew_join(self._candidates, lane_counts, _SHELL)
        lane_ids = F.explode(F.sequence(F.lit(0), n_lanes - 1))
        candidate_rows = candidate_rows.withColumn("lane", lane_ids).drop("lanes")

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            hits = []
            if len(queries) and len(candidates):
                hits = list(
                    Candidates(candidates, id_column, scoring, queries).answer(queries)
                )
            return pa.Table.from_batches(hits) if hits else pa.table({})

        tiles = _tiles(query_rows).cogroup(_tiles(candidate_rows))
        return tiles.applyInArrow(score_tile, _hit_schema(query_rows, candidate_rows))

    def _merge(self, hits: DataFrame, key: list[str], deep: bool) -> DataFrame:
        """Keep each query's top hits. Set ``deep`` if they may be too many for one task to sort."""
        order = [F.desc("merit"), self._id]
        rank = F.col("rank")
        if deep:
            ranked = number_rows_by_group(materialize(hits, "hits"), key, order, "rank")
        else:
            row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
            ranked = hits.withColumn("rank", row_number)
        top_hits = ranked.filter(rank <= F.col("depth")).withColumn(
            "rank", rank.cast("int")
        )
        return materialize(top_hits, "hits")


def _vector_metric(metric_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def compute_metric(features: pa.Array) -> pa.Array:
        return pa.array(metric_fn(to_matrix(features)))

    return compute_metric("features")


def _summarize_shells(candidates: DataFrame, shell_rows: int) -> DataFrame:
    """Return each shell's outer ``radius``, and ``earlier_copies`` if its rows are identical."""
    signature = F.struct(
        *(c for c in ("radius", "features", "place") if c in candidates.columns)
    )
    shells = candidates.groupBy(_SHELL).agg(
        F.min(signature).alias("least"),
        F.max(signature).alias("greatest"),
        F.count("*").alias("shell_rows"),
    )
    window = Window.partitionBy("pool", "least", "greatest").orderBy("shell")
    prior_shells = F.when(
        F.col("least") == F.col("greatest"), F.row_number().over(window) - 1
    )
    n_duplicates = F.zeroifnull(prior_shells).cast("long") * shell_rows
    return shells.select(
        *_SHELL, "greatest.radius", "shell_rows", n_duplicates.alias("earlier_copies")
    )


def _tiles(frame: DataFrame) -> GroupedData:
    # An explicit partition count stops Spark from coalescing tiles, which are small but expensive.
    return frame.repartition(
        get_shuffle_partitions(frame.sparkSession), *_TILE
    ).groupBy(_TILE)
