"""Linear-time similarity bounds for texts in oversized groups, without pairwise comparison.

Two texts are linked if they differ in few enough n-grams for their sizes, that is, if their
``TileVerifier.excess`` is at most 0. Each text's contribution to that excess has two bounds:

* The upper bound, ``ceiling``, comes from its distance to a *centre*, the template or original
  shared by a group. Two texts with the same centre are linked if their upper bounds sum to at
  most 0.
* The lower bound, ``floor``, comes from the n-grams found in no other text of any oversized group.
  Two texts are not linked if their lower bounds sum to more than 0.

The bounds hold for any centre. A poor centre leaves more pairs to compare, but never loses a link.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.batches import iter_slices
from tastegrid.llm.jaccard_tiles import TileVerifier
from tastegrid.operators.skew_join import skew_join
from tastegrid.session import create_small_df
from tastegrid.sources.scratch import materialize

# Number of texts sampled to choose a centre's n-grams by majority vote.
_CENTRE_SAMPLE_SIZE = 15

_MEMBER_COLUMNS = ("node", "copies", "home", "home_room")
_BOUNDS_COLUMNS = (*_MEMBER_COLUMNS, "floor", "ceiling", "doubt")


def _long_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def compute_node_bounds(
    followers: DataFrame, memberships: DataFrame, verifier: TileVerifier
) -> DataFrame:
    """Compute ``floor`` and ``ceiling`` for each ``node`` that may link within an oversized group.

    The upper bound is relative to the centre of the text's largest group, whose leader is ``home``.
    ``doubt`` is the gap between the two bounds, in n-grams. A text is omitted if it has so many
    unique n-grams that even an exact match of the remainder would fall below the threshold.

    Args:
        memberships: the output of ``build_memberships``.
    """
    oversized = memberships.filter(F.isnotnull("crowd"))
    if oversized.isEmpty():
        return create_small_df(
            memberships.sparkSession, [], _long_fields_ddl(*_BOUNDS_COLUMNS)
        )
    largest = F.max(F.struct("crowd", "leader"))
    assignments = oversized.groupBy("node").agg(largest["leader"], largest["crowd"])
    assignments = materialize(assignments.toDF("node", "home", "home_room"), "homes")
    centres = _compute_centres(followers, assignments, verifier)
    members = skew_join(
        followers.join(assignments, "node"), centres, "home", sample_from=assignments
    )
    diffs = _diff_against_centres(members, verifier)

    size = F.col("size")
    distance = F.col("distance")
    num_unique = F.zeroifnull("own")
    bounds = {
        "floor": verifier.excess(num_unique, size),
        "ceiling": verifier.excess(distance, size),
        "doubt": distance - num_unique,
    }
    with_counts = diffs.join(_count_unique_ngrams(diffs, centres), "node", "left")
    candidates = with_counts.filter(
        verifier.excess(num_unique, 2 * size - num_unique) <= 0
    )
    return materialize(
        candidates.withColumns(bounds).select(*_BOUNDS_COLUMNS), "standings"
    )


def infer_links_from_bounds(node_bounds: DataFrame) -> DataFrame:
    """Return each ``node`` with links implied by the upper bounds, its ``root`` and ``links``.

    Link counts include exact duplicates and come from a histogram of upper bounds per ``home``,
    whose size depends on text length rather than text count. The root has the lowest upper bound,
    so it is always among the linked texts.
    """
    histogram = node_bounds.groupBy("home", "ceiling").agg(
        F.sum("copies"), F.min("node")
    )
    histogram = histogram.toDF("home", "level", "texts", "node")
    probes = histogram.select("home", -F.col("level"), F.lit(0), F.lit(None))
    cumulative_window = Window.partitionBy("home").orderBy("level")
    totals = histogram.union(probes).select(
        "home",
        "texts",
        (-F.col("level")).alias("ceiling"),
        F.sum("texts").over(cumulative_window).alias("reach"),
        F.first("node", ignorenulls=True).over(cumulative_window).alias("root"),
    )
    totals = materialize(totals.filter(F.col("texts") == 0), "levels")
    num_links = F.col("reach") - F.when(
        F.col("ceiling") <= 0, F.col("copies")
    ).otherwise(0)
    linked = skew_join(node_bounds, totals, ["home", "ceiling"]).filter(num_links > 0)
    return linked.select("node", "root", num_links.alias("links"))


def _compute_centres(
    followers: DataFrame, assignments: DataFrame, verifier: TileVerifier
) -> DataFrame:
    def compute_centre(group: pa.Table) -> pa.Table:
        centre = verifier.majority(group["text"].combine_chunks())
        return pa.table({"home": group["home"][:1], "centre": centre})

    buckets = assignments.groupBy(
        "home", F.pmod(F.xxhash64("node"), _CENTRE_SAMPLE_SIZE)
    )
    sample = materialize(
        buckets.agg(F.min("node").alias("node")).select("home", "node"), "voters"
    )
    grouped = followers.join(sample, "node").select("home", "text").groupBy("home")
    return materialize(
        grouped.applyInArrow(compute_centre, "home long, centre array<long>"), "centres"
    )


def _diff_against_centres(members: DataFrame, verifier: TileVerifier) -> DataFrame:
    """Replace each member's text and centre with the output of ``TileVerifier.differences``."""
    names = [*_MEMBER_COLUMNS, "size", "distance"]

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            for group_id in pc.unique(chunk["home"]):
                group = chunk.filter(pc.equal(chunk["home"], group_id))
                diffs = verifier.differences(group["text"], group["centre"][0].values)
                yield pa.record_batch(
                    [*group.select(_MEMBER_COLUMNS).columns, *diffs], [*names, "added"]
                )

    inputs = members.select(*_MEMBER_COLUMNS, "text", "centre")
    return materialize(
        inputs.mapInArrow(
            diff_batches, f"{_long_fields_ddl(*names)}, added array<long>"
        ),
        "measured",
    )


def _count_unique_ngrams(diffs: DataFrame, centres: DataFrame) -> DataFrame:
    """Count the n-grams of each ``node`` that occur in no centre and no other text, as ``own``."""
    added = diffs.select(F.explode("added").alias("ngram"), "node")
    by_ngram = added.union(centres.select(F.explode("centre"), F.lit(None))).groupBy(
        "ngram"
    )
    unique_ngrams = by_ngram.agg(
        F.when(F.count("*") == 1, F.min("node")).alias("node")
    ).dropna()
    return unique_ngrams.groupBy("node").agg(F.count("*").alias("own"))
