"""Validate and load reviews against their declared schema, quarantining invalid lines."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tastegrid.functions.json_values import (
    is_blank,
    is_integer,
    is_missing,
    is_number,
    is_string,
)
from tastegrid.functions.times import parse_timestamp
from tastegrid.session import run_concurrently
from tastegrid.sources.lines import parse_lines, with_variants
from tastegrid.sources.parquet import write_table
from tastegrid.sources.schemas import REVIEW
from tastegrid.sources.scratch import materialize

log = logging.getLogger(__name__)

REJECTION_REASONS = ("malformed", "wrong_type", "missing_id", "bad_stars", "bad_date")

_TYPE_CHECKS = {
    StringType(): is_string,
    DoubleType(): is_number,
    LongType(): is_integer,
}


@dataclass(frozen=True)
class ValidatedLoadResult:
    """The accepted and quarantine tables, and the line count per status."""

    accepted: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def validate_reviews(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its typed fields, ``reviewed_at`` and a ``status``.

    The status is the first matching entry in ``REJECTION_REASONS``, otherwise ``ok``. Field values
    of rejected lines are not meaningful, and extra fields are ignored.
    """
    schema, record = REVIEW.schema, F.col("record")
    type_mismatches = (
        ~is_missing(record[field.name])
        & ~_TYPE_CHECKS[field.dataType](record[field.name])
        for field in schema
    )
    missing_ids = (
        F.coalesce(key, F.lit("")) == ""
        for key in ("review_id", "user_id", "business_id")
    )
    schema_error = F.when(record.isNull(), "malformed").when(
        reduce(or_, type_mismatches), "wrong_type"
    )
    value_error = (
        F.when(reduce(or_, missing_ids), "missing_id")
        .when(F.col("stars").isNull() | ~F.col("stars").between(1, 5), "bad_stars")
        .when(F.col("reviewed_at").isNull(), "bad_date")
    )
    fields = (
        record[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    )
    return (
        parse_lines(
            lines.filter(~is_blank(F.col("line"))), with_variants(schema, schema.names)
        )
        .select("line_id", "line", schema_error.alias("status"), *fields)
        .withColumn("reviewed_at", parse_timestamp(F.col("date")))
        .withColumn("status", F.coalesce("status", value_error, F.lit("ok")))
    )


def load_validated_reviews(
    lines: DataFrame, output: str, quarantine: str
) -> ValidatedLoadResult:
    """Write valid reviews to ``output`` and rejected lines, unchanged, to ``quarantine``."""
    is_valid = F.col("status") == "ok"
    validated = validate_reviews(lines).withColumn(
        "line", F.when(~is_valid, F.col("line"))
    )
    validated = materialize(validated, "checked")
    valid = validated.filter(is_valid).drop("line", "status")
    reason_flags = [
        (F.col("status") == reason).alias(reason) for reason in REJECTION_REASONS
    ]
    invalid = validated.filter(~is_valid).select(
        "line_id", "status", "line", *reason_flags
    )

    (accepted, accepted_counts), (rejected, rejected_counts) = run_concurrently(
        lines.sparkSession,
        lambda: write_table(valid, output),
        lambda: write_table(invalid, quarantine, tallies=REJECTION_REASONS),
    )
    counts = {
        "ok": accepted_counts["rows"],
        **{reason: rejected_counts[reason] for reason in REJECTION_REASONS},
    }
    log.info("review lines per status: %s", counts)
    return ValidatedLoadResult(accepted, rejected, counts)
