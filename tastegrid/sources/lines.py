"""Readers for JSON Lines input, represented as DataFrames of ``line_id`` and ``line``.

``line_id`` increases in file order. An *export* combines several files, identified by ``entity``.
"""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType, VariantType

from tastegrid.functions.json_values import as_number, as_string, is_blank, parse_record
from tastegrid.session import create_small_df, temporary_settings
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.schemas import ENTITIES, Entity
from tastegrid.sources.scratch import materialize
from tastegrid.sources.sizes import repartition_if_small

DEFAULT_INPUT_PARTITIONS = 100

_SPLIT_COLUMNS = ["file_path", "file_block_start"]
_OFFSETS_SCHEMA = "file_path string, file_block_start bigint, shift bigint"


def read_lines(
    spark: SparkSession, path: str, min_partitions: int = DEFAULT_INPUT_PARTITIONS
) -> DataFrame:
    """Read the text files at ``path``, numbering their lines from 1 in file name order.

    The text is read once, in roughly ``min_partitions`` splits or more. Each line number is the
    line's position in its split plus the line count of all preceding splits. This avoids shuffling
    the text: only one row per split is collected and broadcast.
    """
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions}):
        raw_lines = spark.read.text(path).select(
            *(f"_metadata.{name}" for name in _SPLIT_COLUMNS),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        lines = materialize(raw_lines, "lines")
    split_stats = lines.groupBy(_SPLIT_COLUMNS).agg(F.count("*"), F.max("place"))
    offsets, cumulative_count = [], 0
    for file_path, block_start, line_count, max_position in sorted(
        split_stats.collect()
    ):
        cumulative_count += line_count
        offset = cumulative_count - max_position
        offsets.append(
            {"file_path": file_path, "file_block_start": block_start, "shift": offset}
        )
    with_offsets = lines.join(
        F.broadcast(create_small_df(spark, offsets, _OFFSETS_SCHEMA)), _SPLIT_COLUMNS
    )
    return with_offsets.select(
        (F.col("place") + F.col("shift")).alias("line_id"), "line"
    )


def read_export(
    spark: SparkSession, export_dir: str, min_partitions: int = DEFAULT_INPUT_PARTITIONS
) -> DataFrame:
    """Read an export from a directory of entity files (``business.json``, ``user.json``, ...)."""
    file_names = FileSystemPath(spark, export_dir).names()
    entity_dfs = [
        read_lines(spark, f"{export_dir}/{name}.json", min_partitions).withColumn(
            "entity", F.lit(name)
        )
        for name in ENTITIES
        if f"{name}.json" in file_names
    ]
    if not entity_dfs:
        raise FileNotFoundError(
            f"{export_dir} holds none of {', '.join(ENTITIES)} (.json)"
        )
    return reduce(DataFrame.unionByName, entity_dfs)


def get_entity_lines(export: DataFrame, entity: Entity) -> DataFrame:
    """Return the export's non-blank lines for one entity."""
    predicate = (F.col("entity") == entity.name) & ~is_blank(F.col("line"))
    return export.filter(predicate).select("line_id", "line")


def with_variants(
    schema: StructType, strict_fields: Collection[str] = ()
) -> StructType:
    """Return a parsing schema that uses ``VariantType`` for numeric fields and ``strict_fields``."""
    return StructType(
        [
            (
                StructField(field.name, VariantType())
                if field.name in strict_fields
                or isinstance(field.dataType, NumericType)
                else field
            )
            for field in schema
        ]
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a parsed ``record`` column, which is null unless the line is exactly one JSON object."""
    record = parse_record(F.col("line"), schema)
    # Use a generator (explode) so the optimizer does not repeat the parse in downstream filters.
    return repartition_if_small(lines, "line_id").select(
        "*", F.explode(F.array(record)).alias("record")
    )


def typed_fields(
    record: Column, schema: Iterable[StructField], strict_fields: Collection[str] = ()
) -> list[Column]:
    """Cast the fields of a record parsed using ``with_variants`` to their declared types.

    Non-numeric values in numeric fields become null, as do non-string values in string fields
    listed in ``strict_fields``. Other string fields accept the text of any JSON value.
    """
    columns = []
    for field in schema:
        value = record[field.name]
        if isinstance(field.dataType, NumericType):
            value = as_number(value, field.dataType)
        elif field.name in strict_fields:
            value = as_string(value)
        columns.append(value.alias(field.name))
    return columns


def read_records(
    export: DataFrame, entity: Entity, fields: Iterable[str] | None = None
) -> DataFrame:
    """Parse an entity's records into ``line_id`` and ``fields`` (all schema fields by default).

    Records whose key is not a JSON string are dropped.
    """
    schema = StructType([entity.schema[name] for name in fields or entity.schema.names])
    return (
        parse_lines(
            get_entity_lines(export, entity), with_variants(schema, [entity.key])
        )
        .select("line_id", *typed_fields(F.col("record"), schema, [entity.key]))
        .filter(F.col(entity.key).isNotNull())
    )


def read_keys(export: DataFrame, entities: Collection[Entity]) -> DataFrame:
    """Read ``entity``, ``line_id`` and ``key`` for the records of several entities in one pass.

    A key is null unless it is a JSON string.
    """
    record = F.col("record")
    entity_col = F.col("entity")
    key_names = sorted({entity.key for entity in entities})
    schema = StructType([StructField(name, VariantType()) for name in key_names])
    key = F.coalesce(
        *(F.when(entity_col == entity.name, record[entity.key]) for entity in entities)
    )
    return (
        parse_lines(
            export.filter(entity_col.isin([entity.name for entity in entities])), schema
        )
        .filter(record.isNotNull())
        .select("entity", "line_id", as_string(key).alias("key"))
    )
