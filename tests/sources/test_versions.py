import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastegrid.limits import Limit
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.versions import VersionedTable, VersionStore
from tests.support import assert_same_rows, create_df, session_with


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_reader_keeps_snapshot_after_derived_version_is_written(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2).withColumn("_note", F.lit("first")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])


def test_upserts_are_written_as_deltas_until_compaction_threshold(spark, tmp_path):
    session = session_with(spark, {Limit.LAYER_ROWS.setting: 4})
    table = VersionedTable(session, str(tmp_path))
    expected = dict.fromkeys(range(20), 0)
    written_counts = []
    table.replace(create_df(session, "id int, value int", expected.items()))
    for value, keys in enumerate([(1, 2), (2, 20), (3, 4), (1,)], start=1):
        upserts = dict.fromkeys(keys, value)
        upserts_df = create_df(
            session, "id int, value int", upserts.items()
        ).withColumn("_note", F.lit(1))
        table.amend(upserts_df, "id", table.read().filter(~F.col("id").isin(*keys)))
        expected |= upserts
        assert_same_rows(table.read(), expected.items())
        written_counts.append(session.read.parquet(table.versions.latest()[1]).count())
    assert written_counts == [2, 3, 21, 1]


def test_deleted_row_stays_hidden_until_key_is_reinserted(spark, tmp_path):
    session = session_with(spark, {Limit.LAYER_ROWS.setting: 4})
    table, expected, written_counts = (
        VersionedTable(session, str(tmp_path)),
        dict.fromkeys(range(20), 0),
        [],
    )
    table.replace(create_df(session, "id int, value int", expected.items()))
    steps = [([], [1, 2]), ([3], []), ([1], [3]), ([4], [5]), ([2], [])]
    for value, (upsert_keys, delete_keys) in enumerate(steps, start=1):
        upserts = dict.fromkeys(upsert_keys, value)
        upserts_df = create_df(session, "id int, value int", upserts.items())
        deletes_df = (
            create_df(session, "id int", zip(delete_keys)) if delete_keys else None
        )
        unchanged_df = table.read().filter(
            ~F.col("id").isin(*upsert_keys, *delete_keys)
        )
        result_df = table.amend(upserts_df, "id", unchanged_df, deletes_df)
        expected = {
            k: v for k, v in (expected | upserts).items() if k not in delete_keys
        }
        assert_same_rows(result_df, expected.items())
        assert_same_rows(table.read(), expected.items())
        written_counts.append(session.read.parquet(table.versions.latest()[1]).count())
    assert written_counts == [2, 3, 3, 17, 1]


def test_version_can_be_published_only_once(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest()
    for version in 2, 10:
        with store.publishing(version):
            assert version not in store.published()
    assert (store.latest()[0], store.latest(before=10)[0]) == (10, 2)
    with pytest.raises(FileExistsError), store.publishing(2):
        pass


def test_recent_versions_are_found_without_full_listing(spark, tmp_path, monkeypatch):
    store = VersionStore(spark, str(tmp_path))
    versions = range(0, 40_000, 150)
    for version in versions:
        with store.publishing(version):
            pass
    assert list(store.published()) == list(versions)

    listed_entries = []
    list_names = FileSystemPath.names
    monkeypatch.setattr(
        FileSystemPath,
        "names",
        lambda path: listed_entries.extend(list_names(path)) or list_names(path),
    )
    assert store.latest(before=10_001)[0] == 9_900
    assert len(listed_entries) < len(versions) * 0.6
    listed_entries.clear()
    assert list(store.published(after=39_700)) == [39_750, 39_900]
    assert len(listed_entries) < 100
