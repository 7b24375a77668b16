"""Plain Parquet output for tables consumed by external tools."""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastegrid.sources.files import FileSystemPath, TemporaryFolder

log = logging.getLogger(__name__)

DEFAULT_FILES = 10
# Sentinel file count: write one file per task. Large tables need this or an explicit count.
FILE_PER_TASK = 0


def _normalize_uri(uri: str) -> PurePosixPath:
    parts = urlparse(uri)
    return PurePosixPath(f"/{parts.scheme}/{parts.netloc}/{unquote(parts.path)}")


def _has_existing_table(table_dir: FileSystemPath, df: DataFrame) -> bool:
    """Return whether there is a table to replace. Raise on other content, likely a mistyped path."""
    names = table_dir.names()
    if not names:
        return False
    for name in names:
        if not name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{table_dir.path} holds {name}, which is no part of a table"
            )
    target = _normalize_uri(table_dir.uri())
    if any(_normalize_uri(source).is_relative_to(target) for source in df.inputFiles()):
        raise FileExistsError(
            f"{table_dir.path} is an input of the table that would replace it"
        )
    return True


def _replace_table(table_dir: FileSystemPath, df: DataFrame) -> None:
    spark = df.sparkSession
    target_path = table_dir.absolute_path()
    staging = TemporaryFolder(spark, target_path.rpartition("/")[0])
    try:
        df.write.parquet(f"{staging.path}/table")
        backup_path = (
            f"{target_path}.replaced-{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
        )
        table_dir.move_to(backup_path)
        FileSystemPath(spark, f"{staging.path}/table").move_to(target_path)
    finally:
        staging.remove()
    log.info("kept the earlier table as %s", backup_path)


def repartition_for_write(
    df: DataFrame, num_files: int = DEFAULT_FILES, by: str | None = None
) -> DataFrame:
    """Repartition rows evenly across ``num_files`` output files, regardless of data size.

    Args:
        num_files: the file count, or ``FILE_PER_TASK`` to keep the partitioning and skip the shuffle.
        by: a numeric id column to partition by. Without one, Spark has to sort the rows first so
            that round-robin partitioning is deterministic across task retries.
    """
    if num_files == FILE_PER_TASK:
        return df
    if by is None:
        return df.repartition(num_files)
    return df.repartitionById(num_files, F.pmod(by, num_files).cast("int"))


def write_table(
    df: DataFrame, path: str, tallies: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Write or replace a Parquet table; return a DataFrame that reads it and its row counts.

    An existing table stays readable until the new one is complete, and is untouched if the write
    fails. Once replaced, it is kept as a backup at ``<path>.replaced-<time>``. The swap takes two
    renames, which object stores implement as copies; ``VersionedTable`` needs no renames.

    Args:
        tallies: boolean columns to count and omit from the output. ``rows`` is always counted.
    """
    table_dir = FileSystemPath(df.sparkSession, path)
    observation = Observation()
    count_exprs = [F.count_if(name).alias(name) for name in tallies]
    output = df.observe(observation, F.count("*").alias("rows"), *count_exprs).drop(
        *tallies
    )
    if _has_existing_table(table_dir, df):
        _replace_table(table_dir, output)
    else:
        output.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(output.schema).parquet(path), observation.get
