"""Strict parsing of JSON Lines records and their values.

A *record* is a line containing exactly one JSON object. Values whose JSON type matters are parsed
as variants, which distinguish ``4`` from ``"4"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# By default Spark accepts single quotes and NaN, and never reads a field named _corrupt_record.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "(no such field)",
}
_END_SENTINEL = "__end_of_line"

STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = rf'\G((?:"{STRING_BODY}"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches every number Spark would reformat as a string (e.g. 1.50, 1e3), with some false positives.
_REFORMATTED_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0\b(?!\.)|-?(?:\d[\d.]*+[eE]|\d++\.\d+0\b|\d{8,}+\.|0\.000|[\d.]{17}))"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.startswith("{") & ~line.rlike(r"(?U)\S")


def is_record(line: Column) -> Column:
    """Check whether a line is exactly one JSON object.

    Spark's parsers ignore anything after the first value, so two concatenated records would be
    accepted as one. To detect this, the line is parsed inside an array, followed by a sentinel
    containing its hash. The line is valid only if the sentinel is the second and last element.
    """
    sentinel, wrapped = _append_sentinel(line)
    sentinels = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: string>>", _STRICT_JSON
    )[_END_SENTINEL]
    return _starts_with_brace(line) & F.slice(sentinels, 2, 2).eqNullSafe(
        F.array(sentinel)
    )


def record_schema_hash(line: Column) -> Column:
    """Return a hash of a record's field names and types, or null if the line is not a record.

    A single parse validates the line and infers its schema. A record that cannot be parsed as a
    variant, such as one with duplicate keys, is revalidated and hashed by its raw text.
    """
    sentinel, wrapped = _append_sentinel(line)

    def infer_schema(parsed: Column) -> Column:
        has_sentinel = (
            F.try_variant_get(parsed, f"$[1].{_END_SENTINEL}", "string") == sentinel
        )
        schema = F.schema_of_variant(F.variant_get(parsed, "$[0]", "variant"))
        return F.when(has_sentinel, schema).when(
            parsed.isNull() & is_record(line), line
        )

    schemas = F.transform(F.array(F.try_parse_json(wrapped)), infer_schema)
    return F.when(_starts_with_brace(line), F.md5(schemas[0]))


def _append_sentinel(line: Column) -> tuple[Column, Column]:
    sentinel = F.xxhash64(line).cast("string")
    return sentinel, F.concat(
        F.lit("["), line, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )


def _starts_with_brace(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r\n")).startswith("{")


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct, or return null if the line is not a record.

    The line is validated separately because this parse skips unreadable fields and would miss
    syntax errors inside them. Numbers in string fields keep their original formatting: the few
    lines where Spark might reformat one are parsed again with their numbers quoted.
    """
    parsed = F.from_json(line, schema, _STRICT_JSON)
    quoted = F.regexp_replace(line, _NEXT_NUMBER_PATTERN, '$1"$2"')
    preserved = F.zip_with(
        F.array(parsed),
        F.array(F.from_json(quoted, _to_string_schema(schema), _STRICT_JSON)),
        lambda values, texts: _preserve_number_literals(values, texts, schema),
    )
    return F.when(
        is_record(line),
        F.when(line.rlike(_REFORMATTED_NUMBER_PATTERN), preserved[0]).otherwise(parsed),
    )


def _to_string_schema(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [StructField(f.name, _to_string_schema(f.dataType)) for f in dtype]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_to_string_schema(dtype.elementType))
    return StringType()


def _preserve_number_literals(value: Column, text: Column, dtype: DataType) -> Column:
    """Restore numbers in the string fields of ``value`` to their original form in ``text``."""
    if isinstance(dtype, StructType):
        # Access fields by position, since their names may differ only in case.
        positional_schema = StructType(
            [StructField(str(i), f.dataType) for i, f in enumerate(dtype)]
        )
        values = value.cast(positional_schema)
        texts = text.cast(_to_string_schema(positional_schema))
        fields = (
            _preserve_number_literals(values[f.name], texts[f.name], f.dataType)
            for f in positional_schema
        )
        return F.when(value.isNotNull(), F.struct(*fields).cast(dtype))
    if isinstance(dtype, ArrayType):
        return F.zip_with(
            value, text, lambda v, t: _preserve_number_literals(v, t, dtype.elementType)
        )
    if isinstance(dtype, StringType):
        return F.when(value.rlike(r"^[{\[]"), value).otherwise(text)
    return value


def is_missing(value: Column) -> Column:
    """Check whether a variant is SQL NULL or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_integer(value: Column) -> Column:
    """Check whether a variant is a 64-bit integer written without a fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other variant."""
    return F.when(is_string(value), value.try_cast("string"))


def as_number(value: Column, target_type: NumericType) -> Column:
    """Cast a variant to ``target_type``; return null if it is not a JSON number or does not fit."""
    # Strings keep their quotes when serialized to JSON, so only numbers cast successfully.
    json_text = F.to_json(value)
    if isinstance(target_type, IntegralType):
        return F.when(
            json_text.try_cast("double") % 1 == 0, value.try_cast(target_type)
        )
    return json_text.try_cast(target_type)
