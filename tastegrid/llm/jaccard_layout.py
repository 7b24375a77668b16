"""Partition the followers of each bucket leader into bounded-size tiles.

*Followers* have ``node``, ``copies``, ``bytes``, ``text`` and ``leaders``, their bucket's leader in
each band. A leader's group is *oversized* if it exceeds one block, often because its texts share a
template. Oversized groups are sorted by the bounds from ``jaccard_bounds`` and split into blocks.
Two blocks are paired in a tile only if those bounds leave some of their text pairs undecided.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.columns import int_div
from tastegrid.llm.jaccard_tiles import NO_BLOCK
from tastegrid.operators.numbering import number_rows
from tastegrid.operators.skew_join import skew_join
from tastegrid.sources.scratch import materialize

TILE_KEYS = ("leader", "low", "high")

_BLOCK_BYTES = 2 << 20
# Maximum number of memberships that a task splits into blocks at a time.
_MEMBERSHIPS_PER_RANGE = 1 << 16


def build_memberships(followers: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per ``node`` and distinct ``leader``, with its size in a block as ``room``.

    ``crowd`` is the total size of the leader's followers, or null if they fit in one block.
    """
    leaders = F.array_remove(F.array_distinct("leaders"), NO_BLOCK)
    size = F.least(
        F.greatest("bytes", F.lit(_BLOCK_BYTES // block_texts)), F.lit(_BLOCK_BYTES)
    )
    memberships = followers.select(
        "node", F.explode(leaders).alias("leader"), size.alias("room")
    )
    group_sizes = memberships.groupBy("leader").agg(F.sum("room").alias("crowd"))
    group_sizes = materialize(
        group_sizes.filter(F.col("crowd") > _BLOCK_BYTES), "crowds"
    )
    return materialize(skew_join(memberships, group_sizes, "leader", "left"), "ties")


def seats(followers: DataFrame, ties: DataFrame, standings: DataFrame) -> DataFrame:
    """Replicate followers to each tile that needs them, adding ``block``, ``home`` and ``ceiling``.

    Tiles are keyed by ``TILE_KEYS``. A text without bounds is dropped from its oversized groups,
    but stays in its other groups.

    Args:
        ties: the output of ``build_memberships``.
        standings: per-node bounds, as returned by ``compute_node_bounds``.
    """
    assignments = ties.filter(F.isnull("crowd")).selectExpr(
        "node",
        "leader",
        "0L AS block",
        "array(struct(0L AS first, 0L AS last)) AS meets",
    )
    if not standings.isEmpty():
        oversized = _assign_blocks(
            ties.filter(F.isnotnull("crowd")).join(standings, "node")
        )
        assignments = assignments.union(
            oversized.join(_plan_block_pairs(oversized), "cut").select(
                *assignments.columns
            )
        )
    return (
        followers.join(assignments, "node")
        .join(standings.select("node", "home", "ceiling"), "node", "left")
        .withColumn("run", F.explode("meets"))
        .withColumn("other", F.explode(F.sequence("run.first", "run.last")))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            *TILE_KEYS, "block", "home", "ceiling", "node", "copies", "leaders", "text"
        )
    )


def _assign_blocks(ties: DataFrame) -> DataFrame:
    """Add ``cut``, a key shared by all memberships in the same block.

    Texts fall into three categories that never share a block: all linked, none linked, and the
    rest. Within a category, texts with loose bounds sort together so they don't widen other blocks'
    bounds.
    """
    category = F.when(F.col("ceiling") <= 0, "linked").when(F.col("floor") > 0, "apart")
    gap_bucket = F.floor(F.log(4.0, F.col("doubt") + 1))
    sort_keys = ["leader", "camp", "home_room", "home", gap_bucket, "floor", "node"]
    ties = number_rows(ties.withColumn("camp", category), sort_keys, "place")

    row_num, size = F.col("place"), F.col("room")
    window = Window.partitionBy(
        "leader", "camp", int_div(row_num, _MEMBERSHIPS_PER_RANGE)
    ).orderBy(row_num)
    block_key = F.min(row_num).over(window) + int_div(
        F.sum(size).over(window) - size, _BLOCK_BYTES
    )
    return materialize(ties.withColumn("cut", block_key), "cuts")


def _plan_block_pairs(ties: DataFrame) -> DataFrame:
    """Map each ``cut`` to its ``block`` number and the block ranges to compare it with, ``meets``.

    Blocks with equal bounds are numbered consecutively, so the whole range is checked only once.
    """
    bounds = F.struct(
        F.when(F.min("home") == F.max("home"), F.min("home")).alias("home"),
        F.min("floor").alias("floor"),
        F.max("ceiling").alias("ceiling"),
    )
    group_keys = ["leader", "bounds"]
    blocks = ties.groupBy("leader", "cut").agg(bounds.alias("bounds"))
    blocks = number_rows(blocks, [*group_keys, "cut"], "block")
    block_range = F.struct(F.min("block").alias("first"), F.max("block").alias("last"))
    ranges = materialize(
        blocks.groupBy(*group_keys).agg(block_range.alias("run")), "runs"
    )

    left, right = F.col("bounds"), F.col("others")
    all_linked = (left["home"] == right["home"]) & (
        left["ceiling"] + right["ceiling"] <= 0
    )
    is_undecided = F.when(all_linked, False).otherwise(
        left["floor"] + right["floor"] <= 0
    )
    pairs = skew_join(
        ranges.drop("run"), ranges.toDF("leader", "others", "run"), "leader"
    ).filter(is_undecided)
    paired_ranges = materialize(
        pairs.groupBy(*group_keys).agg(F.collect_list("run").alias("meets")), "meetings"
    )
    return skew_join(blocks, paired_ranges, group_keys).select("cut", "block", "meets")
