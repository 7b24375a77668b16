"""Tests for JSON-to-Parquet conversion. All input lines, including corrupt ones, are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.operators.field_census import profile_fields
from tastegrid.plans.ingest.conversion import convert, convert_entity
from tastegrid.plans.ingest.inference import infer_schema
from tastegrid.plans.ingest.validation import load_validated_reviews
from tastegrid.sources.schemas import BUSINESS, REVIEW
from tests.support import (
    assert_same_rows,
    create_df,
    parquet_files,
    physical_plan,
    watching_writes,
)


def make_lines_df(spark, *lines):
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return create_df(spark, "line_id bigint, line string", enumerate(texts, start=1))


def test_inferred_schema_matches_spark_json_reader(spark, tmp_path):
    records = [
        {
            "count": 1,
            "stars": 4,
            "zip": 1234,
            "never": None,
            "tags": [],
            "hours": {"mon": "9-5"},
        },
        {
            "stars": 4.5,
            "zip": "A1",
            "tags": [{"id": 1}],
            "hours": {"sun": {"open": False}},
        },
        {"tags": [{"id": 2.5, "grid": [[1], []]}], "hours": None, "rare": True},
    ]
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records)))
    assert (
        infer_schema(make_lines_df(spark, *records))
        == spark.read.json(str(tmp_path)).schema
    )


def test_round_trip_preserves_all_fields(either_session, tmp_path):
    records = [
        {
            "id": f"r{n}",
            "text": 'a "b"\n\\ 最高 \U0001f600' * n**3,
            "a.b": n / 7,
            "c": {"d": [n]},
        }
        for n in range(40)
    ]
    lines = make_lines_df(either_session, "", *records[:9], " ", *records[9:])
    assert convert(lines, str(tmp_path), id_column="id", files=4).records == 40
    assert len(parquet_files(tmp_path)) == 4
    assert pq.read_table(tmp_path).sort_by("id_numeric").to_pylist() == [
        record | {"id_numeric": n, "corrupt_record": None}
        for n, record in enumerate(records, 1)
    ]


def test_corrupt_records_are_kept_and_counted_unless_dropped(spark, tmp_path):
    lines = make_lines_df(spark, {"id": "a"}, '{"id": "cut', {"id": "a"})
    with_corrupt = convert(lines, str(tmp_path), id_column="id", files=1)
    assert (with_corrupt.records, with_corrupt.corrupt) == (3, 1)
    assert_same_rows(
        with_corrupt.table, [("a", None, 1), (None, '{"id": "cut', 2), ("a", None, 3)]
    )
    without_corrupt = convert(
        lines, str(tmp_path), id_column="id", drop_corrupt=True, files=1
    )
    assert_same_rows(without_corrupt.table, [("a", None, 1), ("a", None, 2)])


def test_values_not_matching_declared_type_or_format_become_null(spark, tmp_path):
    lines = make_lines_df(
        spark,
        {"at": "2020-01-02 03", "day": "02/01/2020", "n": 4},
        {"day": "soon", "n": "n/a"},
    )
    result = convert(
        lines,
        str(tmp_path),
        declared=StructType.fromDDL("n bigint"),
        dates={"day": "dd/MM/yyyy"},
        timestamps={"at": "yyyy-MM-dd HH"},
    )
    assert result.unparsed == {"day": 1, "at": 0}
    parsed = datetime(2020, 1, 2, 3), date(2020, 1, 2), 4, None, None
    assert_same_rows(result.table, [parsed, (*[None] * 4, [("n", '"n/a"')])])


def test_type_mismatches_are_recorded_per_row_and_counted(spark, tmp_path):
    records = (
        {"attributes": "None"},
        {"attributes": [1], "stars": True},
        {"attributes": None},
        "{",
    )
    export = make_lines_df(spark, *records).withColumn("entity", F.lit("business"))
    result = convert_entity(export, BUSINESS, str(tmp_path))
    mismatches = [
        row.misfit_values for row in result.table.sort("business_id_numeric").collect()
    ]
    assert mismatches == [
        {"attributes": '"None"'},
        {"attributes": "[1]", "stars": "true"},
        None,
        None,
    ]
    assert (result.misfits, result.corrupt) == (2, 1)


def test_numeric_literals_in_string_fields_are_preserved(spark, tmp_path):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "0.00001",
        "12345678.5",
        "0.1234567890123456789",
        "4.0",
        "7",
    ]
    template = '{{"name": {0}, "attributes": {{"wifi":{0}}}, "city": "\\" 1.50", "stars": {0}}}'
    export = make_lines_df(spark, *map(template.format, literals)).withColumn(
        "entity", F.lit("business")
    )
    table = convert_entity(export, BUSINESS, str(tmp_path)).table
    expected = [(number, number, '" 1.50', float(number)) for number in literals]
    assert_same_rows(table.select("name", "attributes.wifi", "city", "stars"), expected)


def test_last_duplicate_key_determines_type_at_any_depth(spark):
    lines = make_lines_df(
        spark, '\t {"a": "x", "a": 1, "b": {"c": 1, "c": [1e999]}, "d": "true"}'
    )
    expected = "a long, b struct<c: array<double>>, d string"
    assert infer_schema(lines) == StructType.fromDDL(expected)


def test_conversion_with_ids_shuffles_once_without_python_udfs(huge, tmp_path):
    lines = make_lines_df(huge, *({"text": "x" * n} for n in range(50)))
    plans = {}
    with watching_writes(lambda df, path: plans.update({path: physical_plan(df)})):
        convert(lines, str(tmp_path), id_column="id")
    assert (
        plans[str(tmp_path)].count("Exchange") == 1
        and "Join" not in plans[str(tmp_path)]
    )
    assert "Python" not in physical_plan(profile_fields(lines))
    assert [pq.read_metadata(file).num_rows for file in parquet_files(tmp_path)] == [
        5
    ] * 10


def test_stars_stay_numeric_and_votes_keep_raw_values(spark, tmp_path):
    lines = make_lines_df(
        spark, {"stars": 4, "useful": 2}, {"stars": "five", "useful": "many"}
    )
    table = convert_entity(
        lines.withColumn("entity", F.lit("review")), REVIEW, str(tmp_path)
    ).table
    assert_same_rows(table.select("stars", "useful"), [(4.0, "2"), (None, "many")])


def test_colliding_column_names_get_numeric_suffixes(spark, tmp_path):
    lines = make_lines_df(spark, {"name": "a", "Name": "b", "corrupt_record": "c"})
    written = convert(lines, str(tmp_path)).table.first().asDict()
    assert written == {
        "name": "a",
        "Name_2": "b",
        "corrupt_record_2": "c",
        "corrupt_record": None,
    }


def test_fields_with_special_or_reserved_names_are_preserved(spark, tmp_path):
    names = [
        "",
        "a`b",
        "line",
        "record",
        "_corrupt",
        "_corrupt_record",
        "__end_of_line",
    ]
    lines = make_lines_df(spark, {name: n for n, name in enumerate(names)})
    assert set(convert(lines, str(tmp_path)).table.first()) == {
        *range(len(names)),
        None,
    }


def test_lines_without_fields_still_produce_rows(spark, tmp_path):
    table = convert(
        make_lines_df(spark, "{}", "oops"), str(tmp_path), id_column="id"
    ).table
    assert_same_rows(table, [(None, 1), ("oops", 2)])


def test_rejected_reviews_are_quarantined_unchanged_with_their_reason(spark, tmp_path):
    ids = dict.fromkeys(["review_id", "user_id", "business_id"], "x")
    valid_review = ids | {"stars": 4, "date": "2020-01-02 03:04:05"}
    rejected = {
        "malformed": " {oops ",
        "wrong_type": json.dumps(valid_review | {"useful": "3", "user_id": ""}),
        "missing_id": json.dumps(valid_review | {"user_id": "", "stars": 0}),
        "bad_stars": json.dumps(valid_review | {"stars": 5.5, "date": None}),
        "bad_date": json.dumps(valid_review | {"date": "2020-01-02"}),
    }
    lines = make_lines_df(spark, *rejected.values(), "", valid_review, valid_review)
    result = load_validated_reviews(
        lines, f"{tmp_path}/reviews", f"{tmp_path}/quarantine"
    )
    assert result.counts == {"ok": 2} | dict.fromkeys(rejected, 1)
    assert_same_rows(
        result.quarantine, [(n, *line) for n, line in enumerate(rejected.items(), 1)]
    )
    assert_same_rows(result.accepted.select("line_id", "stars"), [(7, 4.0), (8, 4.0)])
