import random

import pytest
from pyspark.sql import functions as F

from tastegrid.operators.numbering import (
    MAX_INT32,
    add_numeric_id,
    number_rows,
    number_rows_by_group,
)
from tests.support import assert_same_rows, create_df, largest_share


def test_rows_are_numbered_in_code_point_order_with_nulls_first(either_session):
    keys = (
        [f"k{n}" for n in range(200)] + ["copy"] * 150 + ["", "K1", "～", "\U0001f355"]
    )
    rows = [(key,) for key in random.Random(1).sample([*keys, None], len(keys) + 1)]
    numbered_df = number_rows(
        create_df(either_session, "key string", rows).repartition(5), ["key"], "n"
    )
    assert_same_rows(
        numbered_df, [(key, n) for n, key in enumerate([None, *sorted(keys)], start=1)]
    )


def test_duplicate_keys_are_distributed_across_tasks(huge):
    duplicates_df = huge.range(0, 3000, numPartitions=12).select(
        (F.col("id") % 1).alias("key")
    )
    numbered_df = number_rows(duplicates_df, ["key"], "n")
    assert largest_share(numbered_df, F.input_file_name()) < 0.5
    assert_same_rows(numbered_df, [(0, n) for n in range(1, 3001)])


def test_row_numbers_start_at_one_per_group(either_session):
    group_sizes = {"large": 90, "single": 1, None: 3}
    rows = [
        (group, value) for group, size in group_sizes.items() for value in range(size)
    ]
    df = create_df(either_session, "group string, value int", rows)
    numbered_df = number_rows_by_group(df, ["group"], [F.desc("value")], "n")
    assert_same_rows(
        numbered_df,
        [(group, value, group_sizes[group] - value) for group, value in rows],
    )


def test_add_numeric_id_raises_on_int32_overflow(spark):
    boundary_df = add_numeric_id(spark.range(2), ["id"], "n", after=MAX_INT32 - 2)
    assert_same_rows(boundary_df, [(0, MAX_INT32 - 1), (1, MAX_INT32)])
    with pytest.raises(OverflowError, match="32-bit"):
        add_numeric_id(spark.range(3), ["id"], "n", after=MAX_INT32 - 2)
