"""Profile the fields of JSON lines at any depth: their paths, value types and non-null counts.

Records are first grouped by schema hash. One example per schema is then traversed breadth-first
in the JVM, so traversal cost scales with the number of distinct schemas rather than of records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.json_values import STRING_BODY, record_schema_hash
from tastegrid.sources.sizes import repartition_if_small

# A node holds a ``path`` and the ``text`` of its value. The parser strips quotes from strings, so
# every key and string is prefixed with ``s`` beforehand to distinguish it from other types.
_MEMBERS_SQL = """
    transform(
        array(map_entries(from_json(node.text, 'map<string, string>'))),
        members -> transform(
            filter(members, (member, n) -> !array_contains(
                slice(members, n + 2, size(members)).key, member.key)),
            member -> struct(
                concat(node.path, array(substr(member.key, 2))) AS path, member.value AS text))
    )[0]"""
_ELEMENTS_SQL = """
    transform(
        array_distinct(from_json(node.text, 'array<string>')),
        element -> struct(concat(node.path, array(string(NULL))) AS path, element AS text))"""
# The number of opening brackets bounds the nesting depth. Duplicate keys keep their last value.
_NODES_SQL = f"""
    aggregate(
        sequence(1, regexp_count(marked, '[{{]|\\\\[') + 1),
        struct(array(root) AS level, slice(array(root), 1, 0) AS earlier),
        (walk, bracket) -> if(size(walk.level) = 0, walk, struct(
            flatten(transform(walk.level, node -> CASE left(node.text, 1)
                WHEN '{{' THEN {_MEMBERS_SQL} WHEN '[' THEN {_ELEMENTS_SQL} ELSE array() END)) AS level,
            concat(walk.earlier, walk.level) AS earlier)),
        walk -> slice(walk.earlier, 2, size(walk.earlier)))"""
_KIND_SQL = """
    CASE WHEN text LIKE 's%' THEN 'string'
         WHEN text LIKE '{%' THEN 'struct'
         WHEN text LIKE '[%' THEN 'array'
         WHEN text IN ('true', 'false') THEN 'boolean'
         WHEN try_cast(text AS bigint) IS NOT NULL THEN 'long'
         WHEN text IS NOT NULL THEN 'double' END"""


def _explode_fields(schemas: DataFrame) -> DataFrame:
    """Explode each ``example`` record into rows with the ``path`` and ``kind`` of its values."""
    record = F.ltrim("example", F.lit(" \t\r\n"))
    return (
        schemas.withColumn(
            "marked", F.regexp_replace(record, f'"({STRING_BODY})"', '"s$1"')
        )
        .selectExpr(
            "*",
            "struct(CAST(array() AS array<string>) AS path, marked AS text) AS root",
        )
        .selectExpr("*", f"inline({_NODES_SQL})")
        .selectExpr("*", f"{_KIND_SQL} AS kind")
    )


def profile_fields(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile the JSON records in ``line``, returning one row per ``by`` group and field.

    Returns:
        The ``by`` columns; ``path``, the keys leading to the field, with null marking an array
        element; ``kinds``, the types of its non-null values; and ``n_filled``, the number of
        records in which it is not null (for fields outside arrays).
    """
    line = F.col("line")
    schemas = (
        repartition_if_small(lines, "line_id")
        .withColumn("shape", record_schema_hash(line))
        .groupBy(*by, "shape")
        .agg(F.any_value(line).alias("example"), F.count("shape").alias("records"))
        .filter(F.col("records") > 0)
    )
    non_null_count = F.when(F.col("kind").isNotNull(), F.col("records")).otherwise(0)
    return (
        _explode_fields(schemas)
        .groupBy(*by, "path")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.sum(non_null_count).alias("n_filled"),
        )
    )


def common_type(types: Column) -> Column:
    """Widen a field's distinct types to one, using string if they conflict or there are none."""
    return (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(F.array_sort(types) == F.lit(["double", "long"]), "double")
        .otherwise("string")
    )
