import gzip

import pytest

from tastegrid.sources.lines import read_export, read_lines
from tests.support import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 30])
def test_lines_are_numbered_in_file_order_regardless_of_partitioning(
    spark, tmp_path, partitions
):
    files = {
        "a": ["é", "", "last"],
        "b": [f"line {n}" for n in range(3000)],
        "c": ["packed"],
    }
    (tmp_path / "a.json").write_text("\r\n".join(files["a"]), encoding="utf-8")
    (tmp_path / "b.json").write_text("\n".join(files["b"]) + "\n")
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(b"packed\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    lines_df = read_lines(session, str(tmp_path), partitions)
    assert_same_rows(lines_df, enumerate(files["a"] + files["b"] + files["c"], start=1))
    assert len(lines_df.inputFiles()) >= partitions
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_read_export_loads_only_existing_entity_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds none of"):
        read_export(spark, str(tmp_path))
    for name in "user", "tip", "notes":
        (tmp_path / f"{name}.json").write_text("{}\n")
    assert_same_rows(
        read_export(spark, str(tmp_path)), [(1, "{}", "user"), (1, "{}", "tip")]
    )
