"""Streaming sources and query execution."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastegrid.limits import Limit
from tastegrid.session import temporary_settings
from tastegrid.sources.schemas import TABLE_SCHEMAS
from tastegrid.sources.scratch import scratch_scope
from tastegrid.sources.site import Site

# State without a watermark outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source and its trigger interval.

    Attributes:
        rows: a streaming DataFrame from any replayable source.
        interval: the processing-time trigger interval, such as ``"1 minute"``. If omitted, the
            job stops after processing all available data.
    """

    rows: DataFrame
    interval: str | None = None

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> "Feed":
        """Stream the Parquet files at ``path``, oldest first, in micro-batches of bounded size."""
        reader = spark.readStream.schema(schema)
        if files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", Limit.BATCH_BYTES.of(spark))
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can also be a single file.
        parent_dir, separator, name = path.rstrip("/").rpartition("/")
        return cls(reader.parquet(f"{parent_dir}{separator}{{{name}}}"), interval)

    @classmethod
    def of_table(cls, site: Site, table: str, interval: str | None = None) -> "Feed":
        """Stream one of the site's tables as files are added to it."""
        return cls.of_files(
            site.spark, site.path(table), TABLE_SCHEMAS[table], interval
        )

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output_dir: str,
    ) -> None:
        """Call ``batch_handler`` with each micro-batch of ``stream_df`` and its batch ID.

        ``stream_df`` must derive from ``rows``. The checkpoint is stored under ``output_dir``.
        After a restart, the last batch may be replayed with the same ID and rows.
        """
        spark = stream_df.sparkSession

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(run_batch)
            .outputMode("update")
            .trigger(**trigger)
        )
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            query = writer.option(
                "checkpointLocation", f"{output_dir}/progress"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
