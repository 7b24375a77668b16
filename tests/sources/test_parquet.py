import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastegrid.sources.parquet import FILE_PER_TASK, repartition_for_write, write_table
from tests.support import assert_same_rows, parquet_files


@pytest.mark.parametrize("numbered_by", [None, "id"])
def test_write_defaults_to_ten_files_and_replaces_existing_table(
    spark, tmp_path, numbered_by
):
    write_table(repartition_for_write(spark.range(500), by=numbered_by), str(tmp_path))
    assert len(parquet_files(tmp_path)) == 10

    flagged_df = spark.range(40).withColumn("small", F.col("id") < 7)
    written_df, counts = write_table(
        repartition_for_write(flagged_df, 3, numbered_by), str(tmp_path), ["small"]
    )
    assert len(parquet_files(tmp_path)) == 3
    assert counts == {"rows": 40, "small": 7}
    assert_same_rows(written_df, [(n,) for n in range(40)])
    (backup_path,) = tmp_path.parent.glob(f"{tmp_path.name}.replaced-*")
    assert spark.read.parquet(str(backup_path)).count() == 500


def test_large_table_has_ten_files_unless_file_per_task_is_set(huge, tmp_path):
    df = huge.range(0, 500, numPartitions=14)
    write_table(repartition_for_write(df), f"{tmp_path}/default")
    write_table(repartition_for_write(df, FILE_PER_TASK), f"{tmp_path}/per task")
    assert [
        len(parquet_files(tmp_path / name)) for name in ("default", "per task")
    ] == [10, 14]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "with space")
    write_table(spark.range(2), path)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_table(failing_df, path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])
    assert [entry.name for entry in tmp_path.iterdir() if parquet_files(entry)] == [
        "with space"
    ]
    assert write_table(spark.range(3), path)[0].count() == 3


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_rejects_overwriting_input_path(spark, tmp_path):
    path = str(tmp_path / "with space")
    written_df, _ = write_table(spark.range(3), path)
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(written_df.filter("id > 0"), path)
    assert written_df.count() == 3
