from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tastegrid.functions.times import day_of, parse_date, parse_timestamp
from tests.support import create_df, rows_of


def parse_texts(spark, parse, texts, *format_args):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(rows_of(df.select("text", parse(F.col("text"), *format_args))))


def test_parse_date_requires_valid_date_in_exact_format(spark):
    valid = {"2016-02-29": date(2016, 2, 29), "1582-10-10": date(1582, 10, 10)}
    invalid = [
        None,
        "",
        "2015-02-29",
        "2015-6-7",
        "2015-06-07 ",
        "2015-06-07 10:00:00",
        "٢٠١٥-06-07",
    ]
    assert parse_texts(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_timestamp_uses_utc_during_session_dst_gap(spark):
    valid = {"2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)}
    invalid = [
        "2021-03-14",
        "2021-03-14T02:30:00",
        "2021-03-14 24:00:00",
        "2021-03-14 02:30:00\n",
    ]
    assert parse_texts(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "parse, layout, text, expected",
    [
        (parse_date, "dd/MM/yyyy", "07/06/2015", date(2015, 6, 7)),
        (
            parse_timestamp,
            "dd.MM.yyyy HH:mm",
            "07.06.2015 10:05",
            datetime(2015, 6, 7, 10, 5),
        ),
        (
            parse_timestamp,
            "yyyy-MM-dd'T'HH'Z'",
            "2015-06-07T10Z",
            datetime(2015, 6, 7, 10),
        ),
        (
            parse_timestamp,
            "yyyy-MM-dd HHXXX",
            "2015-06-07 10+02:00",
            datetime(2015, 6, 7, 8),
        ),
    ],
)
def test_parses_custom_formats(spark, parse, layout, text, expected):
    invalid = [f"{text} and more", "unknown", ""]
    result = parse_texts(spark, parse, [text, *invalid], layout)
    assert result == {text: expected} | dict.fromkeys(invalid)


def test_day_of_ignores_session_time_zone(spark):
    expected = {
        "2020-12-31 23:59:59": date(2020, 12, 31),
        "2021-01-01 00:00:00": date(2021, 1, 1),
        "2021-01-01": None,
    }
    assert parse_texts(spark, day_of, expected) == expected
