"""Test that each micro-batch is read and parsed once, regardless of the number of output tables."""

from datetime import datetime

import pytest

from tastegrid.streaming import queries
from tastegrid.streaming.feed import Feed
from tests.support import (
    assert_same_rows,
    with_read_counter,
    watching_writes,
    write_rows,
    write_site,
)


@pytest.fixture
def reads(monkeypatch):
    """Record the number of rows read in each micro-batch."""
    counts, original_run = [], Feed.run

    def run_with_counter(feed, changes, handle_batch, folder):
        def handle_with_counter(batch_df, batch):
            batch_df, read_counter = with_read_counter(batch_df)
            handle_batch(batch_df, batch)
            counts.append(read_counter.value)

        original_run(feed, changes, handle_with_counter, folder)

    monkeypatch.setattr(Feed, "run", run_with_counter)
    return counts


def review(review_id, user_id, business_id, stars, year):
    ids = {"review_id": review_id, "user_id": user_id, "business_id": business_id}
    return ids | {"stars": stars, "date": year and f"{year}-01-01 00:00:00"}


def run_rating_batches(session, path, batches):
    site_dir = write_site(
        path,
        {
            "businesses": [
                {"business_id": business_id} for business_id in (*"aab", None)
            ]
        },
    )
    for batch_id, rows in enumerate(batches):
        write_rows(path / "reviews.parquet" / f"{batch_id}.parquet", "reviews", rows)
        ratings_df = queries.stream_business_ratings(
            session, site_dir, f"{site_dir}/output"
        )
    return ratings_df


def test_business_ratings_read_each_batch_once(spark, tmp_path, reads):
    batches = [
        [review(f"r{year}-{n}", f"u{n}", "a", stars, year) for n in range(10)]
        for stars, year in [(1.0, 2020), (4.0, 2022), (2.0, 2021)]
    ]
    ratings_df = run_rating_batches(spark, tmp_path, batches)
    assert_same_rows(ratings_df, [("a", 10, 4.0, datetime(2022, 1, 1))])
    assert reads == [10, 10, 10]


def test_business_ratings_handle_nulls_duplicates_and_empty_batches(
    either_session, tmp_path
):
    invalid_batch = [
        *[review("x1", None, "a", 5.0, 2024), review("x2", "u", None, 5.0, 2024)],
        *[review("x3", "u", "a", None, 2024), review("x4", "u", "a", 5.0, None)],
        review("x5", "u", "unlisted", 5.0, 2024),
    ]
    first_batch = [
        review("r1", "u", "a", 1.0, 2021),
        review(None, "", "b", 1.0, 2020),
    ] * 2
    later_batch = [review("r2", "u", "a", 5.0, 2020), review("r1", "", "b", 3.0, 2020)]
    ratings_df = run_rating_batches(
        either_session,
        tmp_path,
        [[], first_batch, invalid_batch, later_batch + first_batch],
    )
    expected = [
        ("a", 1, 1.0, datetime(2021, 1, 1)),
        ("b", 1, 3.0, datetime(2020, 1, 1)),
    ]
    assert_same_rows(ratings_df, expected)


def test_export_lines_are_parsed_once_and_cached_for_later_writes(either_session, odd):
    cache_loaded = []

    def record_cache_state(df, path):
        cache = (
            df._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .head()
            .cacheBuilder()
        )
        cache_loaded.append(cache.isCachedColumnBuffersLoaded())

    with watching_writes(record_cache_state):
        queries.stream_ingest_export(either_session, odd)
    assert cache_loaded == [False] + [True] * 6


def test_export_without_businesses_retains_invalid_and_duplicate_lines(
    spark, tmp_path, reads
):
    # The blank and malformed lines are synthetic test data.
    lines = [
        *[(1, "tip", '{"user_id": "u"}')] * 2,
        *[
            (2, "user", '{"user_id": null}'),
            (3, "user", '{"user_id": "cut'),
            (4, None, "{}"),
        ],
        *[(5, "photo", ""), (6, "photo", None), (None, "review", "{}")],
    ]
    export_rows = [dict(zip(("line_id", "entity", "line"), line)) for line in lines]
    assert_same_rows(
        queries.stream_ingest_export(
            spark, write_site(tmp_path, {"export_lines": export_rows})
        ),
        [
            *[(1, "tip", False, "u")] * 2,
            *[(2, "user", False, None), (3, "user", True, None), (4, None, True, None)],
            # A record without a line id is both stored and quarantined.
            *[(None, "review", False, None), (None, "review", True, None)],
        ],
    )
    assert reads == [len(lines)]
