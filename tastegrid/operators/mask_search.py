"""Top-k Jaccard similarity search, counting only the members encoded in each item's ``mask``.

These members have the largest baskets, so their item pairs are never enumerated. Items with equal
masks rank by size, so only a few candidates per mask are needed. Candidates are split into blocks
by ascending size. Each item searches only the blocks whose smallest candidate could meet its
``floor``, exits a block early once no remaining candidate can, and emits at most k pairs per block.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.limits import Limit
from tastegrid.operators.numbering import MAX_INT32, number_rows
from tastegrid.sources.sizes import choose_partition_count

_COLUMNS = ("number", "size", "mask")
_ITEMS_PER_BATCH = 128
_PARTNERS_PER_BATCH = 4096


def find_top_pairs_by_mask(items: DataFrame, k: int, min_overlap: int) -> DataFrame:
    """Return (``number``, ``partner``) pairs that include each item's top ``k`` by mask alone.

    Args:
        items: ``number``, an id where the smaller wins ties; ``size``; ``mask``; and ``floor``,
            the minimum similarity of a match. Scanned several times.
    """
    tile_rows = Limit.SEARCH_TILE_ROWS.of(items.sparkSession)
    num_partitions = choose_partition_count(items)
    num_bits = F.bit_count("mask")
    size = F.col("size")
    threshold = F.col("floor")
    items = items.select(*_COLUMNS, threshold).filter(num_bits >= min_overlap)
    eligible = items.filter(num_bits / size >= threshold)
    num_queries = eligible.count()
    if not num_queries:
        return items.selectExpr("number", "number AS partner").limit(0)
    num_buckets = max(
        math.ceil(num_queries / tile_rows),
        min(num_partitions, num_queries // _ITEMS_PER_BATCH),
    )

    # Keep k + 1 candidates per mask, because self-matches are excluded.
    rank = F.row_number().over(Window.partitionBy("mask").orderBy("size", "number"))
    candidates = items.withColumn("place", rank).filter(F.col("place") <= k + 1)
    candidates = number_rows(candidates.select(*_COLUMNS), ["size", "number"], "block")
    candidates = candidates.withColumn(
        "block", F.floor((F.col("block") - 1) / tile_rows).cast("int")
    )
    min_sizes = sorted(
        min_size for _, min_size in candidates.groupBy("block").min("size").collect()
    )

    eligible_blocks = F.filter(
        F.lit(min_sizes),
        lambda min_size: num_bits / (size + F.greatest(min_size, num_bits) - num_bits)
        >= threshold,
    )
    bucket = F.pmod("number", num_buckets).alias("lane")
    queries = eligible.select(
        "*", bucket, F.posexplode(eligible_blocks).alias("block", "least")
    )
    replicated = candidates.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    queries, replicated = (
        side.repartition(num_partitions, "block", "lane").groupBy("block", "lane")
        for side in (queries, replicated)
    )

    def search_block(query_rows: pa.Table, block: pa.Table) -> pa.Table:
        query_rows, block = query_rows.sort_by("size"), block.sort_by("size")
        batches = (
            query_rows[i : i + _ITEMS_PER_BATCH]
            for i in range(0, len(query_rows), _ITEMS_PER_BATCH)
        )
        results = [
            _top_pairs_in_block(batch, block, k, min_overlap) for batch in batches
        ]
        return pa.concat_tables(results) if results else pa.table({})

    return queries.cogroup(replicated).applyInArrow(
        search_block, "number int, partner int"
    )


def _top_pairs_in_block(
    items: pa.Table, block: pa.Table, k: int, min_overlap: int
) -> pa.Table:
    item_id, size, mask, min_score = (
        items[name].to_numpy()[:, None] for name in (*_COLUMNS, "floor")
    )
    num_bits = np.bitwise_count(mask)
    rows = np.arange(len(items))
    top_scores = np.full((len(items), k), -1.0)
    top_ids = np.zeros((len(items), k), np.int32)
    for batch in block.to_batches(_PARTNERS_PER_BATCH):
        batch_ids, batch_sizes, batch_masks = (
            batch[name].to_numpy() for name in _COLUMNS
        )
        threshold = np.maximum(min_score, top_scores[:, -1:])
        if (
            num_bits / (size + np.maximum(batch_sizes[0], num_bits) - num_bits)
            < threshold
        ).all():
            break
        overlap = np.bitwise_count(mask & batch_masks)
        jaccard = overlap / (size + batch_sizes - overlap)
        jaccard[
            (overlap < min_overlap) | (item_id == batch_ids) | (jaccard < threshold)
        ] = -1
        scores = np.hstack([top_scores, jaccard])
        ids = np.hstack([top_ids, np.broadcast_to(batch_ids, jaccard.shape)])
        for rank in range(k):
            best = np.where(
                scores == scores.max(axis=1, keepdims=True), ids, MAX_INT32
            ).argmin(1)
            top_scores[:, rank], top_ids[:, rank] = scores[rows, best], ids[rows, best]
            scores[rows, best] = -1
    is_match = top_scores >= 0
    return pa.table(
        {"number": item_id[np.nonzero(is_match)[0], 0], "partner": top_ids[is_match]}
    )
