"""Schema inference for JSON lines, based on a full scan of the records."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tastegrid.limits import Limit
from tastegrid.operators.field_census import common_type, profile_fields
from tastegrid.operators.skew_join import skew_join
from tastegrid.sources.scratch import materialize

_SCALAR_TYPES = {"long": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def infer_schema(lines: DataFrame, declared: StructType | None = None) -> StructType:
    """Infer a schema with all fields sorted by name; ``declared`` types take precedence.

    Mixed-type fields, all-null fields and empty objects fall back to string.

    Raises:
        ValueError: if the field count exceeds the limit, e.g. when ids are used as field names.
    """
    max_fields = Limit.SCHEMA_FIELDS.of(lines.sparkSession)
    field_types = (
        profile_fields(lines)
        .select("path", common_type(F.col("kinds")))
        .take(max_fields + 1)
    )
    if len(field_types) > max_fields:
        raise ValueError(
            f"over {max_fields:,} different fields; see {Limit.SCHEMA_FIELDS.setting}"
        )
    types_by_parent = defaultdict(dict)
    for (*parent, name), type_name in field_types:
        types_by_parent[tuple(parent)][name] = type_name

    def build_struct(path: tuple, override: StructType | None) -> StructType:
        inferred = types_by_parent[path]
        overrides = {field.name: field.dataType for field in override or ()}
        struct = StructType()
        for name in sorted({*inferred, *overrides} - {None}):
            struct.add(
                name,
                resolve_type((*path, name), inferred.get(name), overrides.get(name)),
            )
        return struct

    def resolve_type(
        path: tuple, type_name: str | None, override: DataType | None
    ) -> DataType:
        if isinstance(override, StructType) or (
            override is None and type_name == "struct"
        ):
            return build_struct(path, override) or StringType()
        if override is None and type_name == "array":
            return ArrayType(
                resolve_type((*path, None), types_by_parent[path].get(None), None)
            )
        return override or _SCALAR_TYPES.get(type_name, StringType())

    return build_struct((), declared)


def resolve_case_collisions(
    data_type: DataType, reserved: Iterable[str] = ()
) -> DataType:
    """Add numeric suffixes to field names that differ only in case, so the type can be written.

    The lowercase field keeps its name, unless that name is ``reserved``.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved}
    renames = {}
    for name in sorted(data_type.names, key=lambda name: name != name.lower()):
        candidates = chain([name], (f"{name}_{n}" for n in count(2)))
        renames[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(renames[name].lower())
    return StructType(
        [
            StructField(renames[f.name], resolve_case_collisions(f.dataType))
            for f in data_type
        ]
    )


def describe_fields(export: DataFrame) -> DataFrame:
    """Return each ``field_path`` per entity, with its ``field_type`` and populated record count.

    Nested fields are listed only under fields that are always objects, not arrays or mixed types.
    """
    path = F.col("path")
    profile = profile_fields(export, by=["entity"]).filter(F.forall(path, F.isnotnull))
    fields = materialize(profile, "fields")
    non_struct_fields = fields.filter(common_type(F.col("kinds")) != "struct")
    ancestors = F.transform(path, lambda _, depth: F.slice(path, 1, depth))
    excluded_fields = skew_join(
        fields.select("entity", "path", F.explode(ancestors).alias("ancestor")),
        non_struct_fields.select("entity", path.alias("ancestor")),
        ["entity", "ancestor"],
        "semi",
    )
    # A name containing a dot can share a path with a nested field; the two are reported together.
    observed_types = F.array_distinct(F.flatten(F.collect_set("kinds")))
    return (
        fields.join(excluded_fields, ["entity", "path"], "anti")
        .groupBy("entity", F.array_join(path, ".").alias("field_path"))
        .agg(
            common_type(observed_types).alias("field_type"),
            F.sum("n_filled").alias("n_filled"),
        )
    )
