"""Idempotent micro-batch table sinks: writing the same batch again has no effect."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.operators.latest import get_latest_records
from tastegrid.operators.sieve import split_by_bloom_filter
from tastegrid.session import create_small_df
from tastegrid.sources.versions import VersionStore

# Number of batches to accumulate before compacting them into one directory.
COMPACT_AFTER = 16
_COMPACTION_TIERS = 5


class _BatchTable:
    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._batches = VersionStore(spark, f"{folder}/batches")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Commit one batch idempotently and return its stored rows."""
        if path := self._batches.folder_of(batch_id):
            # Stateful operators commit their state only when the batch is computed.
            rows.write.format("noop").mode("append").save()
        else:
            with self._batches.publishing(batch_id) as path:
                rows.select(self._schema.names).write.parquet(path)
        return self._scan(path)

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(_BatchTable):
    """An append-only table with tiered compaction.

    Batches are compacted into progressively larger directories, so readers open only a few
    regardless of how long the stream has run, and each row is rewritten only once per tier.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, folder, schema)
        compacted_tiers = (
            VersionStore(spark, f"{folder}/tier{n}")
            for n in range(1, _COMPACTION_TIERS)
        )
        self._tiers = [self._batches, *compacted_tiers]

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append one batch, compact any full tiers, and return the batch's stored rows."""
        appended_df = super().write(rows, batch_id)
        uncompacted = self._unfolded()
        for tier, next_tier in pairwise(self._tiers):
            if len(paths := uncompacted[tier]) >= COMPACT_AFTER:
                with next_tier.publishing(max(paths)) as compacted_path:
                    self._scan(*paths.values()).write.parquet(compacted_path)
                uncompacted[next_tier][max(paths)] = compacted_path
        return appended_df

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        tier_paths = self._unfolded().values()
        return self._scan(*(path for paths in tier_paths for path in paths.values()))

    def _unfolded(self) -> dict[VersionStore, dict[int, str]]:
        """Return each tier's paths not yet compacted into a higher tier, keyed by last batch ID."""
        uncompacted, last_batch_id = {}, -1
        for tier in reversed(self._tiers):
            uncompacted[tier] = tier.published(after=last_batch_id)
            last_batch_id = max(uncompacted[tier], default=last_batch_id)
        return uncompacted


class UpsertTable(_BatchTable):
    """A table that upserts each batch by ``key``, whose columns may contain nulls.

    Uses merge-on-read: a batch writes only its own rows, and readers take the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
    ) -> None:
        super().__init__(spark, folder, schema)
        self._key = list(key)
        self._snapshots = VersionStore(spark, f"{folder}/snapshots")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch, which must have at most one row per key, and return its stored rows."""
        changes_df = super().write(rows, batch_id)
        if len(self._layers(batch_id + 1)) > COMPACT_AFTER:
            with self._snapshots.publishing(batch_id) as snapshot_path:
                self.read(before=batch_id + 1).write.parquet(snapshot_path)
        return changes_df

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``.

        Args:
            among: values for a subset of the key columns. A Bloom filter drops most other values,
                with all their rows, before any shuffle. False positives may remain.
        """
        paths = self._layers(before)
        layer_dfs = [
            self._scan(path).withColumn("_layer", F.lit(n))
            for n, path in enumerate(paths)
        ]
        df = reduce(DataFrame.union, layer_dfs) if layer_dfs else self._scan()
        if paths and among is not None:
            df, _ = split_by_bloom_filter(df, among)
        if len(paths) > 1:
            df = get_latest_records(df, self._key, "_layer")
        return df.select(self._schema.names)

    def _layers(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot and subsequent batches, oldest first."""
        snapshot_batch_id, snapshot_path = self._snapshots.newest(before)
        batch_paths = list(
            self._batches.published(before, after=snapshot_batch_id).values()
        )
        return batch_paths if snapshot_path is None else [snapshot_path, *batch_paths]
