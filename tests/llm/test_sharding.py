"""Tests for Hilbert curve indexing, shard balance and data skipping on any dimension."""

import random
import zlib
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tastegrid.llm.hilbert import hilbert_index
from tastegrid.llm.queries import hilbert_shards
from tastegrid.llm.sharding import (
    quantile_cell,
    shard_by_curve,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import (
    collect_sorted,
    read_rows,
    has_python_udf,
    with_extra_columns,
)
from tests.support import create_df, rows_of


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    curve_indices = [
        row["curve_index"]
        for row in sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    grid = [(cell,) for cell in product(range(1 << bits), repeat=dimensions)]
    index = hilbert_index([F.col("cell")[axis] for axis in range(dimensions)], bits)
    ordered_cells = sorted(
        rows_of(create_df(spark, "cell array<int>", grid).select(index, "cell"))
    )
    assert [position for position, _ in ordered_cells] == list(range(len(grid)))
    for (_, cell), (_, next_cell) in pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_cells_match_exact_quantiles(either_session):
    rng = random.Random(6)
    values = [int(rng.paretovariate(0.5)) for _ in range(500)]
    df = create_df(either_session, "x long", [(value,) for value in [*values, None]])
    counts = Counter(values)
    expected = {
        value: (2 * sum(other < value for other in values) + count) * 16 // 1000
        for value, count in counts.items()
    }
    assert dict(rows_of(df.select("x", quantile_cell(df, "x", 4)))) == expected | {
        None: 0
    }


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "hex(id DIV 64) AS y"
    )
    write_shards(shard_by_curve(df, ["x", "y"], 16), str(tmp_path / "shards"))
    ranges = shard_ranges(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.n_rows for row in ranges] == [256] * 16
    assert sum(row.min_x <= 100 <= row.max_x for row in ranges) == 4
    assert sum(row.min_y <= "2A" <= row.max_y for row in ranges) == 4


@pytest.mark.parametrize("count", [0, 3, 100])
def test_handles_nulls_duplicates_column_collisions_and_small_input(spark, count):
    base_rows = [
        (None, None, None),
        (1, "é" * 9_000, date(2020, 1, 1)),
        (2, "", date(1, 1, 1)),
    ]
    df = create_df(
        spark, "doc_id long, lang string, day date", (base_rows * 40)[:count]
    )
    df = with_extra_columns(df, "shard", "slot", "value", "count", "_index_0")
    sharded = collect_sorted(
        shard_by_curve(df.repartition(4), ["lang", "day", "shard"], 7)
    )
    assert len(sharded) == count and all(row["_index_0"] == "extra" for row in sharded)
    assert_balanced_contiguous_shards(sharded, 7)


def test_sample_sharding_uses_no_python_udf_and_is_independent_of_partitioning(
    spark, huge, sample
):
    result = hilbert_shards(spark, sample)
    rows = collect_sorted(result)
    assert not has_python_udf(result) and rows == collect_sorted(
        hilbert_shards(huge, sample)
    )
    assert_balanced_contiguous_shards(rows, 40)
    texts = [doc["text"].encode() for doc in read_rows(sample, "documents")]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
