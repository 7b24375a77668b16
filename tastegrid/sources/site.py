"""Readers for the review site's tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.schemas import BUSINESS, TABLE_SCHEMAS, USER, Entity
from tastegrid.sources.versions import VersionedTable, read_table

_TABLE_ALIASES = {USER.table: "users"}
_ID_MAPPED_ENTITIES = {entity.table: entity for entity in (USER, BUSINESS)}


def select_id_mapping(ids: DataFrame, entity: Entity) -> DataFrame:
    """Select an entity's key and ``<key>_numeric`` from ``(entity, id, id_numeric)`` rows."""
    entity_ids = ids.filter(F.col("entity") == entity.name).select("id", "id_numeric")
    return entity_ids.toDF(entity.key, f"{entity.key}_numeric")


def _table(name: str) -> cached_property:
    return cached_property(lambda site: site.read(name))


class Site:
    """The tables in a data directory, exposed as DataFrames.

    Source tables are read from ``<table>.parquet``, a file or a directory. If that path is missing,
    the conversion or merge output at ``<table>`` is read instead, including its numeric ids.
    """

    businesses = _table("businesses")
    users = _table("reviewers")
    reviews = _table("reviews")
    checkins = _table("checkins")
    tips = _table("tips")
    photos = _table("photos")
    export = _table("export_lines")
    requests = _table("rec_requests")
    user_factors = _table("user_factors")
    business_factors = _table("business_factors")

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir
        self.model_folder = f"{data_dir}/model"

    def path(self, table: str) -> str:
        """Return the Parquet path of a source table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table using its declared schema."""
        if not FileSystemPath(self.spark, self.path(table)).exists():
            for name in table, _TABLE_ALIASES.get(table, table):
                if FileSystemPath(self.spark, f"{self.folder}/{name}").exists():
                    return self._as_declared(
                        read_table(self.spark, f"{self.folder}/{name}"), table
                    )
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def _as_declared(self, df: DataFrame, table: str) -> DataFrame:
        columns = []
        for field in TABLE_SCHEMAS[table]:
            if field.name not in df.columns:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            elif all(
                isinstance(f.dataType, AtomicType)
                for f in (field, df.schema[field.name])
            ):
                columns.append(
                    F.col(field.name).try_cast(field.dataType).alias(field.name)
                )
            else:
                columns.append(field.name)
        df = df.select(*columns, *(c for c in df.columns if c.endswith("_id_numeric")))
        id_table = VersionedTable(self.spark, f"{self.folder}/ids")
        entity = _ID_MAPPED_ENTITIES.get(table)
        if entity and id_table.exists():
            return df.join(select_id_mapping(id_table.read(), entity), entity.key)
        return df
