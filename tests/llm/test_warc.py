"""WARC archives round-trip their records, and the merged capture index matches a global sort."""

import gzip
import hashlib
import random
import shutil
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm.capture_index import index_captures, url_key
from tastegrid.llm.loser_tree import merge_runs
from tastegrid.llm.queries import archived_captures
from tastegrid.llm.warc import list_archives, read_archives, write_archives
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df, rows_of, session_with

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURES_SCHEMA = (
    "page_id long, url string, captured_at timestamp, payload_digest string"
)
START = datetime(2024, 3, 10, 5, tzinfo=timezone.utc)


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com:443/a?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://ann@blog.example.org.:8080": "org,example,blog:8080)/",
        "http://example.org?": "org,example)/",
        "No URL": "no url",
        None: "",
    }
    urls = create_df(spark, "url string", [(url,) for url in expected])
    assert dict(rows_of(urls.select("url", url_key(F.col("url"))))) == expected


def test_edge_case_pages_round_trip_and_are_seekable(spark, tmp_path):
    # Crafted inputs that mimic a record terminator and an extra WARC header.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(900_000, 1),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: é",
        *["http://example.org/"] * 9,
    ]
    pages = create_df(spark, PAGES_SCHEMA, zip(range(-1, 11), urls, htmls)).withColumn(
        "at", F.lit(START)
    )
    archive_dir = tmp_path / "web archives"
    pages = with_extra_columns(pages, "payload", "digest", "id")
    files = write_archives(
        pages.coalesce(2), str(archive_dir), time="at", file_bytes=600
    )
    rows = collect_sorted(read_archives(files), "page_id")

    assert files.count() > 2
    assert [row["payload"] for row in rows] == [(html or "").encode() for html in htmls]
    assert [row["url"] for row in rows[:2]] == ["about:invalid"] * 2
    assert rows[2]["url"] == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert {row["captured_at"] for row in rows} == {START}
    for row in rows:
        gzip_member = (archive_dir / Path(row["file"]).name).read_bytes()[
            row["offset"] :
        ][: row["length"]]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(b"\r\n\r\n" + row["payload"] + b"\r\n\r\n")


def test_duplicate_payloads_become_revisit_records_referring_to_smallest_id(
    either_session, tmp_path
):
    large, small = "é" * 50, "x" * 99
    pages = [
        (3, large),
        (3, large),
        (None, large),
        (1, small),
        (2, small),
        (0, None),
        (4, ""),
    ]
    revisits = [(page_id, large) for page_id in range(10, 60)]
    rows = [
        (page_id, "http://example.org/", html) for page_id, html in [*revisits, *pages]
    ]
    records = read_archives(
        write_archives(create_df(either_session, PAGES_SCHEMA, rows), str(tmp_path))
    )
    assert_same_rows(
        records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ),
        [
            (n, len((html or "").encode()), digest(html), "response", None)
            for n, html in pages
        ]
        + [(n, 100, digest(large), "revisit", 3) for n, _ in revisits],
    )
    stored_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert stored_bytes.count(large.encode()) == 3


def test_ignores_orphaned_files_and_reports_truncation(spark, tmp_path):
    pages = create_df(
        spark, PAGES_SCHEMA, [(1, "http://example.org/", generate_text(99, 1))]
    )
    write_archives(pages, str(tmp_path))
    (archive,) = tmp_path.glob("*.warc.gz")
    shutil.copy(archive, tmp_path / "left-by-a-lost-executor.warc.gz")
    assert read_archives(list_archives(spark, str(tmp_path))).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))
    # Truncate the archive to simulate corruption.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(Exception, match=f"byte 0 of .*{archive.name} is cut short"):
        read_archives(list_archives(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("count", [0, 1, 2_000])
def test_capture_index_matches_global_sort_across_ranges(spark, count):
    rng = random.Random(7)
    hosts = ["hot"] * 60 + [f"site{n}" for n in range(120)]
    rows = [
        (
            n,
            f"http://{rng.choice(hosts)}.org/",
            START + timedelta(n % 9 - 4),
            rng.choice("ab"),
        )
        for n in range(-5, count - 5)
    ]
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    captures = create_df(session, CAPTURES_SCHEMA, rows).withColumns(
        {"file": F.lit("f"), "offset": F.lit(0)}
    )
    index = index_captures(
        with_extra_columns(captures, "visit", "key", "range"), 100, run_rows=100
    )

    expected = []
    visit_counts = Counter()
    last_digests = {}
    for page_id, url, _, payload_digest in sorted(
        rows, key=lambda row: (row[1], row[2], row[0])
    ):
        visit_counts[url] += 1
        changed = last_digests[url] != payload_digest if url in last_digests else None
        expected.append((page_id, len(expected), visit_counts[url], changed, "extra"))
        last_digests[url] = payload_digest
    assert_same_rows(
        index.select("page_id", "position", "visit", "changed", "key"), expected
    )


def test_indexes_null_and_duplicate_captures(spark):
    rows = [(None,) * 6] * 40 + [(1, None, START, "a", "f", 0)]
    index = index_captures(
        create_df(spark, f"{CAPTURES_SCHEMA}, file string, offset long", rows), 5
    )
    assert_same_rows(
        index.select("page_id", "position", "visit", "changed"),
        [(row[0], position, position + 1, None) for position, row in enumerate(rows)],
    )


def test_sample_captures_match_pages_and_are_ordered_by_url_key(spark, sample):
    rows = collect_sorted(archived_captures(spark, sample), "page_id")
    assert [
        (row["page_id"], row["payload_bytes"], row["payload_digest"]) for row in rows
    ] == [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in read_rows(sample, "pages")
    ]
    sorted_rows = sorted(rows, key=lambda row: row["url_key"])
    assert [row["position"] for row in sorted_rows] == list(range(len(rows)))
