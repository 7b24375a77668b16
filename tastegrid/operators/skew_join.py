"""Join a large, skewed fact table to dimension tables that have few rows per key.

A dimension within the session's broadcast threshold is broadcast. Any other join shuffles, which
would send all rows of a hot key to a single task. Hot keys are therefore detected by sampling:
their fact rows are salted across all tasks, and their dimension rows are replicated for each salt.
The sample only affects partitioning, so the result always matches that of a plain join.
"""

import copy
import threading
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.limits import Limit
from tastegrid.session import get_shuffle_partitions
from tastegrid.sources.sizes import fits_broadcast

SAMPLED = "_sampled"

# Keys sampled fewer times than this may be sampling noise, and are too small to cause skew.
_MIN_SAMPLED = 4
_JOIN_TYPES = ("inner", "left", "semi", "anti")

Keys = tuple[str, ...]


def mark_sample(rows: DataFrame) -> DataFrame:
    """Add the ``SAMPLED`` flag, so that an existing scan can draw the sample for ``hot_keys``."""
    fraction = 1 / Limit.ROWS_PER_SAMPLE.of(rows.sparkSession)
    return rows.withColumn(SAMPLED, F.rand(seed=0) < fraction)


def hot_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> list[int]:
    """Return the hashes of keys, including null, that hold over half an average task's rows.

    There are at most ``2 * tasks`` such keys. If ``rows`` went through ``mark_sample``, only the
    flagged rows are needed.
    """
    key_hash = F.xxhash64(*keys).alias("key")
    if SAMPLED in rows.columns:
        sample = rows.filter(SAMPLED).select(key_hash)
    else:
        fraction = 1 / Limit.ROWS_PER_SAMPLE.of(rows.sparkSession)
        # The seed is ignored unless the fraction is also passed as a keyword argument.
        sample = rows.select(key_hash).sample(fraction=fraction, seed=0)
    counts = sample.rollup("key").count().orderBy(F.desc("count"), "key")
    top_counts = dict(counts.limit(2 * tasks + 1).collect())
    threshold = top_counts.pop(None, 0) / tasks / 2
    return [
        key
        for key, count in top_counts.items()
        if count > threshold and count >= _MIN_SAMPLED
    ]


def align_key_types(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast the key columns of ``df`` to their types in ``rows``, so that they hash identically."""
    source_types = dict(df.dtypes)
    target_types = dict(rows.dtypes)
    mismatched = (key for key in keys if source_types[key] != target_types[key])
    return df.withColumns(
        {key: F.col(key).try_cast(target_types[key]) for key in mismatched}
    )


def _as_keys(on: str | Sequence[str]) -> Keys:
    return (on,) if isinstance(on, str) else tuple(on)


class HotKeys:
    """Thread-safe cache of a DataFrame's hot keys, sampled once per set of key columns."""

    def __init__(self, rows: DataFrame, tasks: int | None = None) -> None:
        self._rows = rows
        self._tasks = tasks or get_shuffle_partitions(rows.sparkSession)
        self._found: dict[Keys, list[int]] = {}
        self._lock = threading.Lock()

    def of(self, keys: Keys) -> list[int]:
        with self._lock:
            if keys not in self._found:
                self._found[keys] = hot_keys(self._rows, keys, self._tasks)
            return self._found[keys]


class _Salt(NamedTuple):
    """A salt column of the fact table and the hot-key condition used to build it."""

    name: str
    is_hot: Column


class FactTable:
    """A fact table that supports chained, skew-aware joins. Safe to share between threads.

    Each join returns a new table. Hot keys are sampled at most once per join key, from the rows
    before any join, and consecutive joins on the same key share one shuffle. Streams are joined
    per micro-batch, so that hot keys are detected for each batch.

    Args:
        sample_from: a DataFrame with the same skew, to sample when ``rows`` is expensive.
        tasks: the number of partitions to use; defaults to the session's shuffle partitions.
        hot: a hot-key cache shared with other tables, used instead of sampling this one.
    """

    def __init__(
        self,
        rows: DataFrame,
        sample_from: DataFrame | None = None,
        tasks: int | None = None,
        hot: HotKeys | None = None,
    ) -> None:
        self._rows = rows
        self._tasks = tasks or get_shuffle_partitions(rows.sparkSession)
        self._hot_keys = hot or HotKeys(
            rows if sample_from is None else sample_from, self._tasks
        )
        self._salts: dict[Keys, _Salt] = {}
        self._cached_by: Keys | None = None

    @property
    def rows(self) -> DataFrame:
        """The result of the joins so far, without salt columns."""
        return self._rows.drop(*(salt.name for salt in self._salts.values()))

    def join(
        self, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> "FactTable":
        """Join a dimension, like ``DataFrame.join``; ``how`` is inner, left, semi or anti."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"the join type must be one of {_JOIN_TYPES}, not {how!r}")
        keys = _as_keys(on)
        if keys == self._cached_by:
            dimension = dimension.hint("merge")
        elif fits_broadcast(dimension):
            return self._with(self._rows.join(F.broadcast(dimension), list(keys), how))
        facts = self._salted(keys)
        if salt := facts._salts.get(keys):
            max_salt = F.when(salt.is_hot, self._tasks - 1).otherwise(0)
            salts = F.explode(F.sequence(F.lit(0), max_salt))
            dimension = align_key_types(dimension, self._rows, keys).withColumn(
                salt.name, salts
            )
        return facts._with(facts._rows.join(dimension, facts._join_columns(keys), how))

    def spread_by(self, on: str | Sequence[str]) -> "FactTable":
        """Repartition by the salted join key into ``tasks`` partitions, regardless of data size."""
        keys = _as_keys(on)
        facts = self._salted(keys)
        return facts._with(
            facts._rows.repartition(self._tasks, *facts._join_columns(keys))
        )

    def cache_by(self, on: str | Sequence[str]) -> "FactTable":
        """Cache the rows partitioned and sorted by join key, to avoid a shuffle on each join."""
        keys = _as_keys(on)
        facts = self._salted(keys)
        columns = facts._join_columns(keys)
        partitioned = facts._rows.repartition(
            self._tasks, *columns
        ).sortWithinPartitions(*columns)
        # The planner only uses a cache's partitioning and ordering once it is materialised.
        partitioned.persist().count()
        facts = facts._with(partitioned)
        facts._cached_by = keys
        return facts

    def unpersist(self) -> None:
        """Release the cache created by ``cache_by``."""
        self._rows.unpersist()

    def is_hot(self, on: str | Sequence[str]) -> Column | None:
        """Return a condition matching rows with a hot key, or None if there are no hot keys."""
        keys = _as_keys(on)
        hashes = self._hot_keys.of(keys)
        return F.xxhash64(*keys).isin(hashes) if hashes else None

    def _with(self, rows: DataFrame) -> "FactTable":
        facts = copy.copy(self)
        facts._rows = rows
        return facts

    def _join_columns(self, keys: Keys) -> list[str]:
        return [*keys, self._salts[keys].name] if keys in self._salts else list(keys)

    def _salted(self, keys: Keys) -> "FactTable":
        is_hot = self.is_hot(keys)
        if keys in self._salts or is_hot is None:
            return self
        # Salt by partition id: unlike a random number, it is stable across task retries, and
        # unlike a row hash, it can differ between duplicate rows.
        salt = F.when(is_hot, F.spark_partition_id() % self._tasks).otherwise(0)
        salt_col = unique_column_name(self._rows, "salt")
        facts = self._with(self._rows.withColumn(salt_col, salt))
        facts._salts = {**self._salts, keys: _Salt(salt_col, is_hot)}
        return facts


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a single dimension with skew handling; see ``FactTable``."""
    return FactTable(facts, sample_from).join(dimension, on, how).rows
