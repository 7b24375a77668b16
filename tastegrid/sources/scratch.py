"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application directory under ``spark.checkpoint.dir``, the cluster's
shared checkpoint location. Only local sessions can run without a checkpoint directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    cache_key = spark.sparkContext.applicationId, configured_dir
    with _lock:
        if cache_key not in _application_folders:
            app_dir = TemporaryFolder(
                spark, configured_dir or _default_scratch_root(spark)
            )
            _application_folders[cache_key] = app_dir.path
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared storage path, valid until the application or ``scratch_scope`` ends."""
    scratch_dir = _scope_folder.get() or _application_folder(spark)
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in streaming jobs."""
    scope_dir = TemporaryFolder(spark, _application_folder(spark))
    token = _scope_folder.set(scope_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory if unset; MLlib uses it to truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_application_folder(spark)}/checkpoints")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, and also gives downstream plans column pruning and
    accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, label: str, **tallies: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame, collecting row counts during the write to avoid an extra scan.

    Args:
        tallies: named predicates whose matching rows are counted. ``rows`` is always counted.
    """
    observation = Observation()
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in tallies.items()
    )
    materialized = materialize(
        df.observe(observation, F.count("*").alias("rows"), *count_exprs), label
    )
    return materialized, observation.get
