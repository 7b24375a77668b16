"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Exact duplicate texts are counted and collapsed into one.
2. Band hashes are shuffled, and each bucket with multiple texts picks one as its leader.
3. Each text is sent to every distinct leader of its buckets; similar texts usually share a leader.
   A leader's followers are split into bounded-size blocks, and a tile holds at most two blocks.
4. Each tile verifies the pairs that share a bucket against their full n-gram sets. For clustering
   it emits only counts and a spanning forest, so pairs are never shuffled.

Bucket size is not capped. In large buckets, linear-time bounds decide most pairs of near-duplicate
or templated texts, and only the undecided pairs are compared, in tiles spread across all executors.
Deduplication does not need link counts, so it also skips pairs that are already known to be in the
same class.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.llm.columns import or_empty
from tastegrid.llm.jaccard_bounds import compute_node_bounds, infer_links_from_bounds
from tastegrid.llm.jaccard_layout import TILE_KEYS, build_memberships, seats
from tastegrid.llm.jaccard_tiles import NO_BLOCK, TileVerifier
from tastegrid.llm.minhash import Banding
from tastegrid.operators.components import connected_components
from tastegrid.operators.sieve import split_by_bloom_filter
from tastegrid.operators.skew_join import skew_join
from tastegrid.session import get_shuffle_partitions
from tastegrid.sources.scratch import materialize

BLOCK_TEXTS = 1_000

_SUMMARY_SCHEMA = "node long, root long, links long"


def _fingerprint(text: str) -> Column:
    return F.unhex(F.left(F.sha2(or_empty(text), 256), F.lit(32)))


class JaccardJoin:
    """Links documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and not normalized; n-grams are compared by 64-bit hash.
    A text with fewer than ``width`` words has one n-gram, so null, empty and blank texts are all
    linked to each other. Long texts are not truncated. Every row is a document, even if its id is
    null or duplicated. ``docs`` is read more than once and must be deterministic.

    Args:
        recall: minimum probability of finding a pair exactly at the threshold. Pairs above it are
            missed far less often, and pairs below it are never reported.
        block_texts: approximate number of texts per block.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        recall: float = 0.9999,
        key: str = "doc_id",
        text: str = "text",
        block_texts: int = BLOCK_TEXTS,
    ) -> None:
        self.banding = Banding.for_recall(threshold, recall)
        self._verifier = TileVerifier(width, Fraction(threshold).limit_denominator())
        self._docs = docs
        self._key = key
        self._text = text
        self._block_texts = block_texts

    def classes(self) -> DataFrame:
        """Return one row per document with its id, ``class_id`` and ``n_links``.

        A class is a connected component of linked documents, identified by its smallest id.
        ``n_links`` counts the other documents directly similar to this one, including duplicates.
        """
        fingerprints = self._signed.select("id", "fingerprint")
        return skew_join(
            fingerprints, self._grouped(self._links), "fingerprint", "left"
        ).select(
            F.col("id").alias(self._key),
            F.coalesce("first.id", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for each link between distinct texts.

        Each text is represented by the smallest id among its duplicates. The smaller id of a pair
        is ``left_id``.
        """
        ids = self._texts.select("node", "id")
        lower_bounds_only = self._standings.withColumn("ceiling", F.lit(1))
        links = self._verify(
            self._verifier.pairs, "a long, b long, similarity double", lower_bounds_only
        )
        for side in "ab":
            links = skew_join(links, ids.toDF(side, f"id_{side}"), side)
        id_pair = F.sort_array(F.array("id_a", "id_b"))
        return links.select(
            id_pair[0].alias("left_id"), id_pair[1].alias("right_id"), "similarity"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate, keeping the original row with the smallest id (nulls last) in each class.

        Rows that a Bloom filter identifies as singletons bypass the shuffle.
        """
        hash_col = unique_column_name(self._docs, "fingerprint")
        grouped = self._grouped(self._connections)
        grouped = grouped.select(F.col("fingerprint").alias(hash_col), "first")
        hashed = self._docs.withColumn(hash_col, _fingerprint(self._text))
        candidates, singletons = split_by_bloom_filter(hashed, grouped.select(hash_col))

        first_row = F.min_by(F.struct("*"), F.struct(F.isnull(self._key), self._key))
        deduped = (
            candidates.groupBy(hash_col)
            .agg(first_row.alias("row"))
            .join(grouped, hash_col, "left")
        )
        is_representative = F.coalesce(
            F.col("first.fingerprint") == F.col(hash_col), F.lit(True)
        )
        return singletons.union(deduped.filter(is_representative).select("row.*")).drop(
            hash_col
        )

    @cached_property
    def _signed(self) -> DataFrame:
        """The id, fingerprint, byte length and LSH buckets of each document, without its text."""
        signatures = self._docs.select(
            F.col(self._key).alias("id"),
            _fingerprint(self._text).alias("fingerprint"),
            F.octet_length(or_empty(self._text)).alias("bytes"),
            self.banding.buckets(F.col(self._text), self._verifier.width).alias(
                "buckets"
            ),
        )
        return materialize(signatures, "signatures")

    @cached_property
    def _texts(self) -> DataFrame:
        """One row per distinct text, materialized so that ``node`` ids stay stable."""
        texts = self._signed.groupBy("fingerprint", "bytes", "buckets").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
        return materialize(
            texts.withColumn("node", F.monotonically_increasing_id()), "texts"
        )

    @cached_property
    def _followers(self) -> DataFrame:
        """The texts that share a bucket with another text, with their per-band ``leaders``."""
        entries = self._texts.select(
            "node", F.posexplode("buckets").alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(F.min("node"), F.count("*"))
        shared = materialize(
            buckets.toDF("bucket", "leader", "size").filter("size > 1"), "buckets"
        )
        entries, _ = split_by_bloom_filter(entries, shared.select("bucket"))

        by_band = F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias(
            "by_band"
        )
        node_leaders = skew_join(entries, shared, "bucket").groupBy("node").agg(by_band)
        bands = F.sequence(F.lit(0), F.lit(self.banding.bands - 1))
        leaders = F.transform(
            bands, lambda band: F.coalesce(F.col("by_band")[band], F.lit(NO_BLOCK))
        )
        followers = self._texts.join(node_leaders, "node").withColumn(
            "leaders", leaders
        )
        followers = materialize(followers.drop("id", "buckets", "by_band"), "followers")

        texts = self._docs.select(_fingerprint(self._text), self._text).toDF(
            "fingerprint", "text"
        )
        candidates, _ = split_by_bloom_filter(texts, followers.select("fingerprint"))
        with_texts = candidates.dropDuplicates(["fingerprint"]).join(
            followers, "fingerprint"
        )
        return materialize(with_texts.drop("fingerprint"), "followers")

    @cached_property
    def _ties(self) -> DataFrame:
        return build_memberships(self._followers, self._block_texts)

    @cached_property
    def _standings(self) -> DataFrame:
        return compute_node_bounds(self._followers, self._ties, self._verifier)

    def _verify(
        self, check: Callable[[pa.Table], pa.Table], schema: str, node_bounds: DataFrame
    ) -> DataFrame:
        """Apply ``check`` to every tile and materialize the results."""
        tile_rows = seats(self._followers, self._ties, node_bounds)
        # Tiles cost far more than their size suggests, so Spark must not coalesce these partitions.
        tiles = tile_rows.repartition(
            get_shuffle_partitions(tile_rows.sparkSession), *TILE_KEYS
        ).groupBy(*TILE_KEYS)
        return materialize(
            tiles.applyInArrow(lambda tile: check(tile), schema), "links"
        )

    @cached_property
    def _links(self) -> DataFrame:
        """Edges from a ``node`` to a ``root`` in its component, with partial ``links`` counts."""
        verified = self._verify(
            self._verifier.summary, _SUMMARY_SCHEMA, self._standings
        )
        if self._standings.isEmpty():
            return verified
        return verified.union(infer_links_from_bounds(self._standings))

    @cached_property
    def _connections(self) -> DataFrame:
        """Edges giving the same classes as ``_links``, skipping pairs sharing an inferred root."""
        if self._standings.isEmpty():
            return self._links
        inferred = infer_links_from_bounds(self._standings)
        with_roots = self._standings.join(
            inferred.select("node", "root"), "node", "left"
        )
        # These upper bounds sum to 0 only when both texts have a root.
        bounds = with_roots.withColumn("ceiling", F.isnull("root").cast("long")).drop(
            "root"
        )
        bounds = materialize(bounds, "standings")
        return self._verify(self._verifier.summary, _SUMMARY_SCHEMA, bounds).union(
            inferred
        )

    def _grouped(self, edges: DataFrame) -> DataFrame:
        """Return duplicated or linked texts with ``n_links`` and class representative ``first``."""
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        linked = link_counts.join(
            connected_components(edges.select("node", "root")), "node"
        )

        sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "fingerprint")
        texts = self._texts.join(linked, "node", "left").select(
            "fingerprint",
            sort_key.alias("rank"),
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        texts = materialize(texts.filter(F.col("n_links") > 0), "members")
        representatives = texts.groupBy("component").agg(F.min("rank").alias("first"))
        grouped = skew_join(texts, representatives, "component").select(
            "fingerprint", "first", "n_links"
        )
        return materialize(grouped, "classes")
