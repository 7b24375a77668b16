"""Versioned storage with atomic commits.

Each write goes to a new directory and is then published by creating an empty marker file. This
needs no atomic rename, so it also works on object stores. An interrupted job leaves an
unpublished directory that readers ignore. Only one writer at a time is supported, and nothing is
ever deleted: retention of old versions is left to the storage owner.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.limits import Limit
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.scratch import materialize_with_counts

_DELTA_METADATA_FILE = "_amends.json"
# True for delta rows that mark their key as deleted.
_TOMBSTONE = "_removed"
_VERSION_DIGITS = 10
# Markers are nested by version prefixes of these lengths, 100 per directory. Finding the latest
# version then takes three small listings, even after a stream has written millions of versions.
_DIR_PREFIX_LENGTHS = (6, 8)


class VersionStore:
    """A store of numbered versions under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def exist(self) -> bool:
        """Return whether any version has been published."""
        return any(self._newest_first())

    def published(self, before: int | None = None, after: int = -1) -> dict[int, str]:
        """Map published versions within the exclusive bounds to their directories, oldest first."""
        return dict(sorted(self._newest_first(before, after)))

    def folder_of(self, version: int) -> str | None:
        """Return a version's directory, or None if it has not been published."""
        return self.published(version + 1, version - 1).get(version)

    def newest(self, before: int | None = None) -> tuple[int, str | None]:
        """Return the latest published version and its directory, or ``(-1, None)`` if none exists."""
        return next(self._newest_first(before), (-1, None))

    def latest(self, before: int | None = None) -> tuple[int, str]:
        """Like ``newest``, but raise ``FileNotFoundError`` if no version exists."""
        version, version_dir = self.newest(before)
        if version_dir is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version, version_dir

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version directory to write to, and publish it if the block succeeds."""
        if version is None:
            version = self.newest()[0] + 1
        elif self.folder_of(version):
            raise FileExistsError(
                f"version {version} of {self.root} is already published"
            )
        name = f"{version:0{_VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        marker_dir = "/".join(name[:length] for length in _DIR_PREFIX_LENGTHS)
        FileSystemPath(
            self.spark, f"{self.root}/_published/{marker_dir}/{name}"
        ).create()

    def _newest_first(
        self, before: int | None = None, after: int = -1, marker_dir: str = "_published"
    ) -> Iterator[tuple[int, str]]:
        def parse_version_range(name: str) -> tuple[int, int, str]:
            digits = name.partition("-")[0]
            return (
                int(digits.ljust(_VERSION_DIGITS, "9")),
                int(digits.ljust(_VERSION_DIGITS, "0")),
                name,
            )

        names = FileSystemPath(self.spark, f"{self.root}/{marker_dir}").names()
        for max_version, min_version, name in sorted(
            map(parse_version_range, names), reverse=True
        ):
            if max_version <= after or (before is not None and min_version >= before):
                continue
            if min_version == max_version:
                yield min_version, f"{self.root}/{name}"
            else:
                yield from self._newest_first(before, after, f"{marker_dir}/{name}")


class VersionedTable:
    """A table whose versions are either full snapshots or merge-on-read deltas.

    Columns whose names start with an underscore are per-version writer metadata, not part of
    the records.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.versions = VersionStore(spark, root)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.versions.exist()

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid after a newer one is published."""
        _, version_dir = self.versions.latest()
        df = self._records(version_dir)
        if delta_metadata := self._amends(version_dir):
            return self._overlay(df, **delta_metadata)
        return df

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the current version, or return ``default`` if none has been published."""
        return self.read() if self.exists() else default

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a full snapshot and read it back. It may depend on the current version."""
        with self.versions.publishing() as version_dir:
            df.write.parquet(version_dir)
        return self.versions.spark.read.schema(df.schema).parquet(version_dir)

    def amend(
        self,
        changes: DataFrame,
        key: str,
        unchanged: DataFrame,
        deletes: DataFrame | None = None,
        num_changes: int | None = None,
    ) -> DataFrame:
        """Apply upserts and deletes, usually without rewriting the unchanged rows.

        All changes since the last full snapshot are published as one cumulative delta. Readers merge
        it with that snapshot, which must therefore be retained. Once the delta has too many keys to
        broadcast, the table is compacted into a new snapshot.

        Args:
            changes: the rows to upsert by ``key``.
            unchanged: all current rows that are neither updated nor deleted.
            deletes: the keys of the rows to delete.
            num_changes: the number of upserted and deleted rows, if the caller has already
                materialized them. If omitted, they are materialized and counted first.
        """
        spark, (_, latest_dir) = self.versions.spark, self.versions.latest()
        if deletes is not None:
            tombstones = deletes.select(key, F.lit(True).alias(_TOMBSTONE))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if num_changes is None:
            changes, counts = materialize_with_counts(changes, "changed")
            num_changes = counts["rows"]
        delta = changes
        if delta_metadata := self._amends(latest_dir):
            previous_changes = self._records(latest_dir).join(changes, key, "anti")
            delta = changes.unionByName(previous_changes, allowMissingColumns=True)
            num_changes += previous_changes.count()
        if num_changes > Limit.LAYER_ROWS.of(spark):
            return self.replace(
                _drop_tombstones(changes).unionByName(
                    unchanged, allowMissingColumns=True
                )
            )

        delta_metadata = delta_metadata or {
            "base": latest_dir.rpartition("/")[2],
            "key": key,
        }
        with self.versions.publishing() as version_dir:
            delta.write.parquet(version_dir)
            FileSystemPath(spark, f"{version_dir}/{_DELTA_METADATA_FILE}").create(
                json.dumps(delta_metadata)
            )
        return self._overlay(
            spark.read.schema(delta.schema).parquet(version_dir), **delta_metadata
        )

    def _records(self, version_dir: str) -> DataFrame:
        df = self.versions.spark.read.parquet(version_dir)
        return df.drop(
            *({name for name in df.columns if name.startswith("_")} - {_TOMBSTONE})
        )

    def _amends(self, version_dir: str) -> dict[str, str] | None:
        """Read a delta's ``base`` version and ``key``, or return None for a full snapshot."""
        metadata_file = FileSystemPath(
            self.versions.spark, f"{version_dir}/{_DELTA_METADATA_FILE}"
        )
        return json.loads(metadata_file.read()) if metadata_file.exists() else None

    def _overlay(self, delta: DataFrame, base: str, key: str) -> DataFrame:
        snapshot = self._records(f"{self.versions.root}/{base}")
        unchanged = snapshot.join(F.broadcast(delta.select(key)), key, "anti")
        return _drop_tombstones(delta).unionByName(unchanged, allowMissingColumns=True)


def _drop_tombstones(delta: DataFrame) -> DataFrame:
    return (
        delta.filter(F.isnull(_TOMBSTONE)).drop(_TOMBSTONE)
        if _TOMBSTONE in delta.columns
        else delta
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the versioned table at ``path``, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
