"""Strict date and timestamp parsing. Malformed input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Datetime formats used in the source data, and their equivalent regexes.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: Column, layout: str = DATE_FORMAT) -> Column:
    """Parse a date, returning null unless it is valid and exactly matches ``layout``."""
    if layout == DATE_FORMAT:
        return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")
    return F.try_to_date(text, layout)


def parse_timestamp(text: Column, layout: str = TIMESTAMP_FORMAT) -> Column:
    """Parse a timestamp, returning null unless it is valid and exactly matches ``layout``.

    Formats without a time zone are parsed as UTC, regardless of the session time zone.
    """
    if layout == TIMESTAMP_FORMAT:
        return F.concat(
            _null_unless_matches(text, _TIMESTAMP_PATTERN), F.lit("Z")
        ).try_cast("timestamp")
    pattern_letters = "".join(layout.split("'")[::2])
    if set(pattern_letters) & set("VzOXxZ"):
        return F.try_to_timestamp(text, F.lit(layout))
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{layout} X"))


def day_of(text: Column) -> Column:
    """Extract the date from a string in ``TIMESTAMP_FORMAT``, or return null if it is invalid."""
    return (
        _null_unless_matches(text, _TIMESTAMP_PATTERN)
        .try_cast("timestamp_ntz")
        .cast("date")
    )
