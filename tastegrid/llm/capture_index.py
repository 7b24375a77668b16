"""Build a global index of archived captures with an external merge sort.

Each task sorts its captures into runs and range-partitions them at shared splitters. All run
segments in a range go to one task, which merges them with a loser tree. Splitters are full sort
keys, so a skewed URL, even one with a third of all captures, spans as many tasks as it needs.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tastegrid.llm.batches import lengths_to_offsets
from tastegrid.llm.columns import or_empty
from tastegrid.llm.loser_tree import merge_runs
from tastegrid.operators.numbering import number_rows
from tastegrid.session import get_shuffle_partitions, create_small_df
from tastegrid.sources.scratch import materialize

RANGE_ROWS = 100_000
RUN_ROWS = 100_000

_SAMPLES_PER_RANGE = 32
_URL_PARTS = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www[0-9]*\.)?"
    r"([^/?#]*?)\.?(:[0-9]*+)?(/[^?#]*+)?(?:\?([^#]*+))?(?:#|\z)"
)


def url_key(url: Column) -> Column:
    """Return a canonical key that matches equivalent URLs and sorts each site's URLs together.

    ``https://www.Example.com:443/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Values
    without a scheme and a host are only lowercased, and null becomes an empty string.
    """
    url = F.lower(or_empty(url))
    host, port, path, query = (
        F.regexp_extract(url, _URL_PARTS, n) for n in (1, 2, 3, 4)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    return F.when(host == "", url).otherwise(key)


def index_captures(
    captures: DataFrame, range_rows: int = RANGE_ROWS, run_rows: int = RUN_ROWS
) -> DataFrame:
    """Index the rows of ``read_archives`` by URL key and time to form capture histories.

    Adds or replaces ``url_key``, ``position`` (0-based, across the whole index), ``visit``
    (1-based, within a URL key) and ``changed`` (whether the payload differs from the previous
    visit; null for a first visit or an unknown digest). Null timestamps sort first. Ties are broken
    by ``page_id``, ``file`` and ``offset``, and duplicate rows get consecutive positions. All other
    columns pass through the shuffle, so it is best to drop payloads first.

    Args:
        range_rows: approximate maximum number of captures that a task merges at a time.
        run_rows: approximate maximum number of captures that a task sorts at a time.
    """
    captures = captures.drop("position", "visit", "changed")
    keyed = captures.withColumn("url_key", url_key(F.col("url")))
    entries = keyed.select(_sort_key().alias("key"), F.struct("*").alias("capture"))
    entries = materialize(entries, "captures")

    splitters = captures.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(entries, range_rows)
    )
    segments = entries.mapInArrow(
        partial(_partition_runs, splitters, run_rows),
        StructType().add("range", "integer").add("entries", ArrayType(entries.schema)),
    )
    merged_schema = StructType.fromDDL(
        "range int, place long, visit long, digest_before string"
    )
    merged_schema = merged_schema.add(entries.schema["capture"])
    merged = segments.groupBy("range").applyInArrow(
        lambda group: _merge_range(group).cast(to_arrow_schema(merged_schema)),
        merged_schema,
    )
    merged = materialize(merged, "index")

    is_first_key = F.col("visit") == F.col("place") + 1
    prev_digest = F.when(F.col("place") == 0, F.col("last_digest")).otherwise(
        F.col("digest_before")
    )
    return merged.join(F.broadcast(_compute_range_carryover(merged)), "range").select(
        "capture.*",
        (F.col("first_position") + F.col("place")).alias("position"),
        (F.col("visit") + F.when(is_first_key, F.col("visits")).otherwise(0)).alias(
            "visit"
        ),
        (F.col("capture.payload_digest") != prev_digest).alias("changed"),
    )


def _sort_key() -> Column:
    """Build an order-preserving binary sort key. A row id suffix keeps duplicate rows distinct."""

    def encode_long(value: Column) -> Column:
        unsigned = F.coalesce(value.cast("long").bitwiseXOR(-(2**63)), F.lit(0))
        return F.unhex(F.lpad(F.hex(unsigned), 16, "0"))

    def encode_string(col_name: str) -> Column:
        return F.concat(or_empty(col_name), F.lit("\0")).cast("binary")

    return F.concat(
        encode_string("url_key"),
        encode_long(F.unix_micros("captured_at")),
        encode_long(F.col("page_id")),
        encode_string("file"),
        encode_long(F.col("offset")),
        encode_long(F.monotonically_increasing_id()),
    )


def _sample_range_boundaries(entries: DataFrame, range_rows: int) -> list[bytes]:
    """Return the start key of every range but the first, evenly spaced over a key sample."""
    num_rows = max(entries.count(), 1)
    num_ranges = max(
        math.ceil(num_rows / range_rows), get_shuffle_partitions(entries.sparkSession)
    )
    is_sampled = F.pmod(F.xxhash64("key"), num_rows) < num_ranges * _SAMPLES_PER_RANGE
    sample = number_rows(entries.select("key").where(is_sampled), ["key"], "place")
    step = min(_SAMPLES_PER_RANGE, math.ceil(num_rows / num_ranges))
    return sorted(
        bytes(row.key) for row in sample.where(F.col("place") % step == 0).collect()
    )


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_rows:
            yield pa.Table.from_batches(buffer).sort_by("key")
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("key")


def _partition_runs(
    splitters: Broadcast, run_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted runs by range. Each segment is one row, so the shuffle preserves its order."""
    for run in _iter_sorted_runs(batches, run_rows):
        find_offset = partial(bisect_left, run["key"].to_pylist())
        offsets = np.array([0, *map(find_offset, splitters.value), len(run)], np.int32)
        range_ids = np.flatnonzero(np.diff(offsets)).astype(np.int32)
        entries = pa.ListArray.from_arrays(
            np.unique(offsets), run.to_struct_array().combine_chunks()
        )
        yield pa.record_batch({"range": range_ids, "entries": entries})


def _merge_range(segments: pa.Table) -> pa.Table:
    lists = segments["entries"].combine_chunks()
    entries = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    keys = entries.field("key").to_pylist()
    runs = [
        zip(keys[start:stop], range(start, stop))
        for start, stop in pairwise(offsets.tolist())
    ]
    captures = entries.field("capture").take([row for _, row in merge_runs(runs)])

    url_keys = captures.field("url_key").to_numpy(zero_copy_only=False)
    positions = np.arange(len(captures))
    is_first = np.append(True, url_keys[1:] != url_keys[:-1])
    prev_positions = pa.array(positions - 1, mask=is_first)
    return pa.table(
        {
            "range": pa.repeat(segments["range"][0], len(captures)),
            "place": positions,
            "visit": positions - np.maximum.accumulate(positions * is_first) + 1,
            "digest_before": captures.field("payload_digest").take(prev_positions),
            "capture": captures,
        }
    )


def _compute_range_carryover(merged: DataFrame) -> DataFrame:
    """Return each range's ``first_position`` and its first URL key's prior visits and digest."""
    entry = F.struct("place", "capture.url_key", "visit", "capture.payload_digest")
    range_bounds = merged.groupBy("range").agg(F.min("capture.url_key"), F.max(entry))
    rows = []
    position = 0
    prev_key = None
    visits = 0
    digest = None
    for range_id, first_key, last in sorted(range_bounds.collect()):
        if first_key != prev_key:
            visits, digest = 0, None
        rows.append(
            {
                "range": range_id,
                "first_position": position,
                "visits": visits,
                "last_digest": digest,
            }
        )
        visits = last.visit + (visits if last.url_key == first_key else 0)
        position = position + last.place + 1
        prev_key = last.url_key
        digest = last.payload_digest
    schema = "range int, first_position long, visits long, last_digest string"
    return create_small_df(merged.sparkSession, rows, schema)
