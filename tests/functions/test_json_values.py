import json
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tastegrid.functions.json_values import (
    as_number,
    as_string,
    is_blank,
    is_record,
    parse_record,
    record_schema_hash,
)
from tests.support import create_df, rows_of

VALID_RECORDS = [
    "{}",
    ' {"a": [1, {"b": null}]}\t',
    '{"a": 1, "a": 2}',
    '{"__end_of_line": 5}',
]
# Synthetic, intentionally malformed records.
INVALID_RECORDS = [
    *[
        "",
        "null",
        "7",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ],
    *["{}{}", "{},{}", "{} x", "{}]", "{},", '{},{"__end_of_line": "0"}]'],
]


def evaluate_columns(spark, lines, *columns):
    df = create_df(spark, "line string", [(line,) for line in lines]).select(
        "line", *columns
    )
    return {line: values for line, *values in rows_of(df)}


def test_valid_record_is_exactly_one_json_object(spark):
    checks = is_record(F.col("line")), record_schema_hash(F.col("line")).isNotNull()
    results = evaluate_columns(spark, VALID_RECORDS + INVALID_RECORDS, *checks)
    assert results == {
        line: [line in VALID_RECORDS] * 2 for line in VALID_RECORDS + INVALID_RECORDS
    }


def loads_as_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_mutated_line_validity_matches_python_json_parser(spark):
    # Mutate a synthetic record by deleting or replacing each substring in turn.
    valid_line = json.dumps(
        {"a": -1.5, "b": {"c": [True, None]}, "d": 'é"\\', "e": "é"}
    )
    spans = [
        (start, stop)
        for stop in range(len(valid_line) + 1)
        for start in range(stop + 1)
    ]
    replacements = ["", *'{}[]",:\\\t0']
    lines = {
        valid_line[:a] + replacement + valid_line[b:]
        for (a, b), replacement in product(spans, replacements)
    }
    schema = StructType.fromDDL("a variant, b struct<c: string>, d string, e string")
    columns = parse_record(F.col("line"), schema), record_schema_hash(F.col("line"))
    results = evaluate_columns(spark, lines, *map(F.isnotnull, columns))
    assert [
        line for line in lines if results[line] != [loads_as_object(line)] * 2
    ] == []


def test_is_blank_matches_empty_and_whitespace_only_lines(spark):
    lines = ["", " \t", " 　", " x", "{}"]
    assert evaluate_columns(spark, lines, is_blank(F.col("line"))) == {
        x: [not x.strip()] for x in lines
    }


def test_conversions_return_null_on_type_mismatch(spark):
    value = F.parse_json("line")
    expected = {
        "4": [4.0, 4, None],
        "4.0": [4.0, 4, None],
        "4.5": [4.5, None, None],
        "1e2": [100.0, 100, None],
        "9007199254740993": [9007199254740992.0, 9007199254740993, None],
        "1e30": [1e30, None, None],
        '"4"': [None, None, "4"],
        "true": [None, None, None],
        "[4]": [None, None, None],
        "null": [None, None, None],
    }
    conversions = (
        as_number(value, DoubleType()),
        as_number(value, LongType()),
        as_string(value),
    )
    assert evaluate_columns(spark, expected, *conversions) == expected
