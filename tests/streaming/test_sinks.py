import re

import pytest

from tastegrid.streaming import sinks
from tastegrid.streaming.sinks import COMPACT_AFTER, AppendTable, UpsertTable
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    create_df,
    physical_plan,
    stopping_before,
)

SCHEMA = "key int, value int"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_same_rows(table.read(), [])
    for batch_id in 0, 1, 1:
        table.write(create_df(spark, SCHEMA, [(7, batch_id)]), batch_id)
    assert_same_rows(table.read(), [(7, 0), (7, 1)])


def test_tiered_compaction_of_appends_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(13):
        batch_df = create_df(spark, SCHEMA, [(7, batch_id)])
        if batch_id == 8:
            with stopping_before("tier2", version=8), pytest.raises(
                SimulatedInterruption
            ):
                table.write(batch_df, batch_id)
        table.write(batch_df, batch_id)
        assert_same_rows(table.read(), [(7, n) for n in range(batch_id + 1)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_stored_rows_are_bloom_filtered_by_batch_keys_before_merge(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id, keys in enumerate([(1, 2, 3), (2,), (1, 2)]):
        table.write(
            create_df(spark, SCHEMA, [(key, batch_id) for key in keys]), batch_id
        )
    matched_df = table.read(
        before=2, among=create_df(spark, "key int", [(1,), (2,), (9,)])
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*_bits.*Union", physical_plan(matched_df), re.S
    )
    assert_same_rows(matched_df, [(1, 0), (2, 1)])


def test_upserts_are_compacted_into_snapshots_preserving_all_versions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected_versions = [{}]
    for batch_id in range(COMPACT_AFTER + 2):
        upserts = {None: batch_id, batch_id // 2: batch_id}
        table.write(create_df(spark, SCHEMA, upserts.items()).coalesce(1), batch_id)
        expected_versions.append(expected_versions[-1] | upserts)
    for before in 0, 3, COMPACT_AFTER + 1, COMPACT_AFTER + 2:
        assert_same_rows(table.read(before), expected_versions[before].items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
