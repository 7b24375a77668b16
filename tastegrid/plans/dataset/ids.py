"""Mappings from string ids to the consecutive integers required for matrix factorisation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.numbering import add_numeric_id
from tastegrid.session import in_parallel
from tastegrid.sources.schemas import Entity


def build_id_mapping(table: DataFrame, key: str) -> DataFrame:
    """Return one row per id, with ``key`` and ``<key>_numeric``.

    A converted table already has numeric ids, and a duplicate key takes the one from its last
    line. Any other table must have unique keys, which are numbered from 1 in ascending order.
    """
    numeric_key = f"{key}_numeric"
    non_null_rows = table.filter(F.col(key).isNotNull())
    if numeric_key in table.columns:
        return non_null_rows.groupBy(key).agg(F.max(numeric_key).alias(numeric_key))
    return add_numeric_id(non_null_rows.select(key), [key], numeric_key)


def build_id_mappings(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Number each entity's distinct ids from 1 in ascending order, with counts in ``n_rows``."""

    def build_entity_mapping(entity: Entity) -> DataFrame:
        ids = (
            tables[entity]
            .select(F.col(entity.key).alias("id"))
            .filter(F.col("id").isNotNull())
        )
        id_counts = ids.groupBy("id").agg(F.count("*").alias("n_rows"))
        indexed = add_numeric_id(id_counts, ["id"], "id_numeric")
        return indexed.select(
            F.lit(entity.name).alias("entity"), "id", "id_numeric", "n_rows"
        )

    spark = next(iter(tables.values())).sparkSession
    return reduce(
        DataFrame.unionByName, in_parallel(spark, build_entity_mapping, tables)
    )
