"""Shared test helpers for Spark sessions, DuckDB queries and result assertions."""

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.limits import Limit
from tastegrid.session import build_session, create_small_df
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.schemas import TABLE_SCHEMAS

# Thresholds low enough that a few hundred rows trigger the plans meant for very large tables.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    Limit.ROWS_PER_SAMPLE.setting: 1,
    Limit.SEARCH_BROADCAST_BYTES.setting: 1,
    Limit.SEARCH_TILE_ROWS.setting: 8,
    Limit.SEARCH_TILE_HITS.setting: 40,
    Limit.BLOCK_RATINGS.setting: 200,
    Limit.NEIGHBOUR_CELL_ROWS.setting: 2,
    Limit.FINAL_LINKS.setting: 5,
    Limit.BASKET_ITEMS.setting: 8,
    Limit.OVERLAP_ENTRIES.setting: 30,
    Limit.SIEVE_WORDS.setting: 3,
    Limit.SMALL_INPUT_BYTES.setting: 1,
}

DATASET_SQL = "reviews SEMI JOIN reviewers USING (user_id) SEMI JOIN businesses USING (business_id)"
HOLDOUT_CONDITION = "('0x' || md5(review_id)[:8])::BIGINT % 10 = 0"


def sample_folder(scale: str) -> str:
    """Return the path to the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local Spark session that checkpoints to ``checkpoint_dir``.

    The time zone is far from UTC and observes DST, to expose time zone dependent results.
    """
    spark = build_session(
        "tastegrid-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def session_with(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a new session with the given config overrides."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    return create_small_df(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of the given source table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_site(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all source tables to ``folder``, leaving those missing from ``tables`` empty."""
    for table in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table}.parquet" / "0.parquet", table, tables.get(table, [])
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    # Import lazily so that processes that only need a Spark session don't require DuckDB.
    import duckdb

    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def sql_rows(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``folder`` and return row tuples."""
    return rows_of(run_sql(sql, folder))


def to_vector_dict(factors: DataFrame | list[tuple]) -> dict[object, np.ndarray]:
    """Convert ``(id, features)`` rows to a dict of float64 vectors keyed by ID."""
    pairs = factors if isinstance(factors, list) else rows_of(factors)
    return {key: np.array(features, float) for key, features in pairs}


def read_ratings(folder: str, condition: str = "true") -> list[tuple[str, str, float]]:
    """Return ``(user_id, business_id, stars)`` for the ratings that match a SQL condition."""
    predicate = f"stars IS NOT NULL AND ({condition})"
    return sql_rows(
        f"SELECT user_id, business_id, stars FROM {DATASET_SQL} WHERE {predicate}",
        folder,
    )


def read_stored_vectors(folder: str, entity: str) -> dict[object, np.ndarray]:
    """Read the stored model's user or business factor vectors from ``folder``."""
    return to_vector_dict(
        sql_rows(f"SELECT {entity}_id, features FROM {entity}_factors", folder)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else rows_of(actual), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, folder)
    assert (
        actual.column_names == expected.column_names
    ), f"got columns {actual.column_names}"
    for field, sql_field in zip(actual.schema, expected.schema):
        both_timestamps = pa.types.is_timestamp(field.type) and pa.types.is_timestamp(
            sql_field.type
        )
        assert (
            both_timestamps or field.type == sql_field.type
        ), f"{field} is {sql_field.type} in SQL"
    assert_same_rows(rows_of(actual), rows_of(expected))


def physical_plan(result: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def watching_writes(inspect: Callable[[DataFrame, str], object]) -> Iterator[None]:
    """Call ``inspect`` with the DataFrame and output path before each Parquet write."""
    original_parquet = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, path: str) -> None:
        inspect(writer._df, path)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


class SimulatedInterruption(Exception):
    """A job failure injected by a test."""


@contextmanager
def stopping_before(folder: str, version: int) -> Iterator[None]:
    """Fail any job between writing and publishing ``version`` of a matching folder."""
    original_create = FileSystemPath.create

    def create_or_fail(location: FileSystemPath, text: str = "") -> None:
        if re.search(f"/{folder}/_published/.*/0*{version}-", location.path):
            raise SimulatedInterruption(location.path)
        original_create(location, text)

    with patch.object(FileSystemPath, "create", create_or_fail):
        yield


def largest_share(df: DataFrame, group_col: Column) -> float:
    """Return the fraction of rows in the largest group, such as a partition or a file."""
    group_sizes = Counter(rows_of(df.select(group_col)))
    return max(group_sizes.values()) / group_sizes.total()


def parquet_files(folder: Path | str) -> list[Path]:
    """List the Parquet files in a table directory, sorted by path."""
    return sorted(Path(folder).glob("*.parquet"))
