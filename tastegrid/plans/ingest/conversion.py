"""Convert JSON lines to a Parquet table."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tastegrid.functions.json_values import is_blank, is_missing, is_record
from tastegrid.functions.times import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    parse_date,
    parse_timestamp,
)
from tastegrid.operators.numbering import KeyRanges
from tastegrid.plans.ingest.inference import infer_schema, resolve_case_collisions
from tastegrid.session import get_shuffle_partitions, run_concurrently
from tastegrid.sources.lines import (
    get_entity_lines,
    parse_lines,
    typed_fields,
    with_variants,
)
from tastegrid.sources.parquet import (
    DEFAULT_FILES,
    FILE_PER_TASK,
    repartition_for_write,
    write_table,
)
from tastegrid.sources.schemas import Entity

log = logging.getLogger(__name__)

CORRUPT_RECORD = "corrupt_record"
TYPE_MISMATCHES = "misfit_values"

_LINE_ID = "_line_id"
# No downstream job depends on the types of these fields, so they are inferred from the data.
_INFERRED_FIELDS = {
    "postal_code",
    "is_open",
    "categories",
    "hours",
    "fans",
    "useful",
    "funny",
    "cool",
}


@dataclass(frozen=True)
class ConversionResult:
    """The output table and the metrics collected while writing it.

    Attributes:
        records: total row count, including ``corrupt`` rows.
        misfits: number of records with a value that does not match its declared type.
        unparsed: number of parse failures per date or timestamp column.
    """

    table: DataFrame
    records: int
    corrupt: int
    misfits: int
    unparsed: dict[str, int]


def _parse_in_place(
    frame: DataFrame,
    column: str,
    parser: Callable[[Column, str], Column],
    layout: str,
    flag: str,
) -> DataFrame:
    text = F.col(f"`{column}`").cast("string")
    parsed = parser(text, layout)
    return frame.withColumns({column: parsed, flag: text.isNotNull() & parsed.isNull()})


def with_date(
    frame: DataFrame, column: str, layout: str = DATE_FORMAT, flag: str = "failed"
) -> DataFrame:
    """Parse a string column as dates and add a ``flag`` column marking parse failures."""
    return _parse_in_place(frame, column, parse_date, layout, flag)


def with_timestamp(
    frame: DataFrame, column: str, layout: str = TIMESTAMP_FORMAT, flag: str = "failed"
) -> DataFrame:
    """Parse a string column as timestamps and add a ``flag`` column marking parse failures."""
    return _parse_in_place(frame, column, parse_timestamp, layout, flag)


def _type_mismatches(record: Column, declared: Mapping[StructField, str]) -> Column:
    """Map each field with a type mismatch to its JSON text, or return null if there are none.

    Args:
        declared: the fields to type-check, mapped to their names in ``record``.
    """
    mismatches = []
    for field, name in declared.items():
        (typed,) = typed_fields(record, [StructField(name, field.dataType)])
        value = record[name]
        if not isinstance(field.dataType, NumericType):
            value = F.from_json("line", StructType().add(field.name, VariantType()))[
                field.name
            ]
        mismatches.append(F.when(typed.isNull() & ~is_missing(value), F.to_json(value)))
    by_name = F.map_from_arrays(
        F.lit([field.name for field in declared]), F.array(*mismatches)
    )
    has_mismatch = record.isNotNull() & F.coalesce(*mismatches).isNotNull()
    return F.when(has_mismatch, F.map_filter(by_name, lambda _, text: text.isNotNull()))


def _parse_records(
    lines: DataFrame,
    schema: StructType,
    declared: Collection[str],
    reserved: Sequence[str],
) -> DataFrame:
    """Parse each line into typed fields, corrupt record text, type mismatches and a line id."""
    strict_fields = [
        f
        for f in schema
        if f.name in declared and not isinstance(f.dataType, StringType)
    ]
    output_schema = resolve_case_collisions(
        schema, reserved=[CORRUPT_RECORD, TYPE_MISMATCHES, _LINE_ID, *reserved]
    )
    record = F.col("record")
    error_cols = [F.when(record.isNull(), F.col("line")).alias(CORRUPT_RECORD)]
    if strict_fields:
        output_names = dict(zip(schema.names, output_schema.names))
        error_cols.append(
            _type_mismatches(
                record, {f: output_names[f.name] for f in strict_fields}
            ).alias(TYPE_MISMATCHES)
        )
    return (
        parse_lines(lines, with_variants(schema))
        .withColumn("record", record.cast(with_variants(output_schema)))
        .select(
            *typed_fields(record, output_schema),
            *error_cols,
            F.col("line_id").alias(_LINE_ID),
        )
    )


def convert(
    lines: DataFrame,
    output: str,
    *,
    declared: StructType | None = None,
    id_column: str | None = None,
    dates: Mapping[str, str] | None = None,
    timestamps: Mapping[str, str] | None = None,
    drop_corrupt: bool = False,
    files: int = DEFAULT_FILES,
) -> ConversionResult:
    """Parse JSON lines and write all fields to a table, overwriting any existing one.

    Blank lines are dropped. A line that is not exactly one JSON object is kept, with its raw text
    in ``corrupt_record``, unless ``drop_corrupt`` is set.

    Args:
        declared: types that override schema inference, so that a single ``"n/a"`` does not widen
            a numeric column to string. A mismatched value is set to null, and its JSON text is
            stored under the field name in the ``misfit_values`` map.
        id_column: if set, add ``<id_column>_numeric``, a 1-based row number in line order.
        dates: columns to parse as dates, mapped to their formats.
        timestamps: columns to parse as timestamps, mapped to their formats.
        files: number of output files; see ``repartition_for_write``.
    """
    lines = lines.select("line_id", "line").filter(~is_blank(F.col("line")))
    if drop_corrupt:
        lines = lines.filter(is_record(F.col("line")))
    spark = lines.sparkSession
    numeric_id_col = id_column and f"{id_column}_numeric"
    num_partitions = get_shuffle_partitions(spark) if files == FILE_PER_TASK else files
    key_ranges, schema = run_concurrently(
        spark,
        lambda: numeric_id_col and KeyRanges(lines.select("line_id"), num_partitions),
        lambda: infer_schema(lines, declared),
    )
    dates, timestamps = dates or {}, timestamps or {}
    flags = {column: f"_unparsed_{n}" for n, column in enumerate([*dates, *timestamps])}
    metric_cols = ["_corrupt", "_misfit", *flags.values()]
    reserved = [*metric_cols, numeric_id_col] if numeric_id_col else metric_cols
    df = _parse_records(lines, schema, declared.names if declared else (), reserved)
    for parser, formats in (with_date, dates), (with_timestamp, timestamps):
        for column, fmt in formats.items():
            df = parser(df, column, fmt, flags[column])
    if numeric_id_col:
        df = key_ranges.number(df, _LINE_ID, numeric_id_col).drop(_LINE_ID)
    else:
        df = repartition_for_write(df.drop(_LINE_ID), files)
    has_mismatch = (
        F.isnotnull(TYPE_MISMATCHES) if TYPE_MISMATCHES in df.columns else F.lit(False)
    )
    df = df.withColumns(
        {"_corrupt": F.isnotnull(CORRUPT_RECORD), "_misfit": has_mismatch}
    )
    table, counts = write_table(df, output, metric_cols)

    totals = counts["rows"], counts["_corrupt"], counts["_misfit"]
    log.info(
        "wrote %d records, %d corrupt and %d with misfit values, to %s", *totals, output
    )
    parse_failures = {column: counts[flag] for column, flag in flags.items()}
    for column, failure_count in parse_failures.items():
        log.info(
            "%d values of %s did not fit the layout and are null", failure_count, column
        )
    return ConversionResult(table, *totals, parse_failures)


def convert_entity(
    export: DataFrame, entity: Entity, output: str, files: int = DEFAULT_FILES
) -> ConversionResult:
    """Convert one export file with the types downstream jobs need and, if keyed, a numeric id."""
    return convert(
        get_entity_lines(export, entity),
        output,
        declared=StructType(
            [f for f in entity.schema if f.name not in _INFERRED_FIELDS]
        ),
        id_column=entity.key if entity.identified else None,
        files=files,
    )
