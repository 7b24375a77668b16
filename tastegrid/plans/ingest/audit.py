"""Data quality checks on a raw export, run before id assignment and joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.json_values import is_blank, is_record
from tastegrid.sources.lines import read_keys
from tastegrid.sources.schemas import Entity
from tastegrid.sources.sizes import repartition_if_small


def count_lines(export: DataFrame) -> DataFrame:
    """Count total lines, blank lines, non-blank records and corrupt records per entity."""
    line, blank = F.col("line"), F.col("blank")
    return (
        repartition_if_small(export, "line_id")
        .select("entity", is_blank(line).alias("blank"), is_record(line).alias("sound"))
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(blank).alias("n_blank"),
            F.count_if(~blank).alias("n_records"),
            F.count_if(~blank & ~F.col("sound")).alias("n_corrupt"),
        )
    )


def audit_keys(export: DataFrame, tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count missing keys, duplicate keys and keys absent from the existing table, per entity."""
    all_keys = read_keys(export, tables).select(
        "entity", "key", F.lit(True).alias("delivered")
    )
    for entity, table in tables.items():
        all_keys = all_keys.union(
            table.select(F.lit(entity.name), entity.key, F.lit(False))
        )
    n_records = F.col("n")
    has_key = F.col("key").isNotNull()
    return (
        all_keys.groupBy("entity", "key")
        .agg(F.count_if("delivered").alias("n"), F.bool_and("delivered").alias("new"))
        .filter(n_records > 0)
        .groupBy("entity")
        .agg(
            F.sum(n_records).alias("n_records"),
            F.sum(F.when(has_key, 0).otherwise(n_records)).alias("missing_keys"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(has_key & (n_records > 1)).alias("repeated_keys"),
            F.max(F.when(has_key, n_records).otherwise(0)).alias("max_versions"),
            F.count_if(has_key & F.col("new")).alias("new_keys"),
        )
    )
