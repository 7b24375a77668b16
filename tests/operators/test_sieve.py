import pytest

from tastegrid.limits import Limit
from tastegrid.operators.sieve import split_by_bloom_filter
from tests.support import assert_same_rows, create_df, rows_of, session_with

SCHEMA = "user string, hour int"
ROWS = [(f"u{n}", n % 24) for n in range(5000)] + [(None, 1), ("", None), ("u0", 0)]
KEYS = [*ROWS[::10], ("absent", 3)]


@pytest.mark.parametrize(
    "words, most_passing", [(1, len(ROWS)), (100, 650), (1 << 20, 505)]
)
def test_no_false_negatives_and_larger_filter_reduces_false_positives(
    spark, words, most_passing
):
    session = session_with(spark, {Limit.SIEVE_WORDS.setting: words})
    split_dfs = split_by_bloom_filter(
        create_df(session, SCHEMA, ROWS), create_df(session, SCHEMA, KEYS * 2)
    )
    candidate_rows, unmatched_rows = map(rows_of, split_dfs)
    assert_same_rows(candidate_rows + unmatched_rows, ROWS)
    assert set(unmatched_rows).isdisjoint(KEYS)
    assert len(candidate_rows) <= most_passing


def test_keys_match_across_int_and_bigint(spark):
    candidates_df, _ = split_by_bloom_filter(
        create_df(spark, SCHEMA, ROWS),
        create_df(spark, "hour bigint", [(3,), (2**40,)]),
    )
    assert_same_rows(
        candidates_df.dropna(subset="hour"), [row for row in ROWS if row[1] == 3]
    )


def test_filter_size_scales_with_key_count(spark):
    num_keys, num_unmatched = 8_000_000, 500_000
    candidates_df, _ = split_by_bloom_filter(
        spark.range(num_keys - 1_000, num_keys + num_unmatched), spark.range(num_keys)
    )
    assert 1_000 <= candidates_df.count() < 1_000 + num_unmatched / 1_000


def test_empty_key_set_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        create_df(spark, SCHEMA, ROWS), create_df(spark, SCHEMA, [])
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, len(ROWS))
