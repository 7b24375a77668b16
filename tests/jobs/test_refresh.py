"""Tests for the ratings refresh: scan counts, edge-case rows, and skewed keys."""

import json

import pytest

from tastegrid.limits import Limit
from tastegrid.plans.upkeep.queries import ratings_refresh
from tastegrid.plans.upkeep.refresh import extend_ids, refresh_ratings
from tastegrid.sources.site import Site
from tastegrid.sources.versions import VersionedTable
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    with_read_counter,
    create_df,
    physical_plan,
    session_with,
    watching_writes,
    write_site,
)

COLUMNS = ["review_id", "user_id", "business_id", "stars"]
STORED_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, "
    "user_id_numeric int, business_id_numeric int"
)


def run_refresh(site, table, reviews):
    id_table = VersionedTable(site.spark, f"{table.versions.root}/ids")
    ids = extend_ids(id_table, site.users, site.businesses, site.export)
    return refresh_ratings(
        table, reviews, site.users, site.businesses, site.export, ids
    )


def test_reviews_are_scanned_once_per_batch_and_once_for_initial_build(
    huge, odd, tmp_path
):
    site = Site(huge, odd)
    table = VersionedTable(huge, str(tmp_path))
    reviews, rows_read = with_read_counter(site.reviews)
    run_refresh(site, table, reviews)
    assert rows_read.value == 2 * site.reviews.count()
    assert run_refresh(site, table, reviews).isEmpty()
    assert rows_read.value == 3 * site.reviews.count()


@pytest.mark.parametrize(("layer_rows", "passes"), [(1000, 1), (1, 2)])
def test_stored_ratings_are_rescanned_only_on_rewrite(
    spark, odd, tmp_path, monkeypatch, layer_rows, passes
):
    session = session_with(spark, {Limit.LAYER_ROWS.setting: layer_rows})
    site = Site(session, odd)
    table = VersionedTable(session, str(tmp_path))
    ratings = [(f"r{n}", "u0", "b0", 1.0, 1, 1) for n in range(600)]
    stored, rows_read = with_read_counter(
        table.replace(create_df(session, STORED_SCHEMA, ratings))
    )
    monkeypatch.setattr(table, "read", lambda: stored)
    monkeypatch.setattr(
        type(stored), "count", lambda _: pytest.fail("a scan only to count rows")
    )
    run_refresh(site, table, site.reviews)
    assert rows_read.value == passes * len(ratings)


def test_skewed_business_key_is_salted_even_when_absent_from_batch(spark, tmp_path):
    session = session_with(
        spark, LARGE_INPUT_SETTINGS | {Limit.ROWS_PER_SAMPLE.setting: 50}
    )
    reviews = [
        {"review_id": f"r{n}", "user_id": f"u{n}", "business_id": "b"}
        for n in range(1000)
    ]
    folder = write_site(tmp_path, {"reviews": reviews})
    plans = {}
    with watching_writes(lambda df, path: plans.update({path: physical_plan(df)})):
        ratings_refresh(session, folder, f"{folder}/ratings")
    (build_plan,) = (
        plan for path, plan in plans.items() if "/ratings/0000000000-" in path
    )
    assert "_salt_0#" in build_plan and "_salt_1#" not in build_plan


@pytest.mark.parametrize("layer_rows", [1, 100])
def test_handles_null_keys_and_duplicate_ids(spark, tmp_path, layer_rows):
    reviews = [
        *[("copied", "new", "b", 2.0)] * 3,
        *[("twice", "u", "b", 1.0), ("twice", "u", "b", 5.0)],
        *[
            (None, "u", "b", 3.0),
            ("no user", None, "b", 4.0),
            ("no business", "new", None, 4.0),
        ],
        *[("leaves", "u", "b", None), ("stays", "u", "b", None)],
    ]
    updates = [
        ("twice", "u", "b", 5.0),
        ("leaves", None, "b", 1.0),
        (None, "u", "b", 1.0),
    ]
    lines = [("review", json.dumps(dict(zip(COLUMNS, row)))) for row in updates * 2]
    # The empty and truncated lines are synthetic test data.
    lines += [
        ("user", '{"user_id": "new"}'),
        ("review", ""),
        ("review", '{"review_id": "stays"'),
    ]
    tables = {
        "reviews": [dict(zip(COLUMNS, row)) for row in reviews],
        "reviewers": [{"user_id": key} for key in ("u", "u", None)],
        "businesses": [{"business_id": key} for key in ("b", "b", None)],
        "export_lines": [
            {"line_id": n, "entity": entity, "line": line}
            for n, (entity, line) in enumerate(lines)
        ],
    }
    session = session_with(
        spark, LARGE_INPUT_SETTINGS | {Limit.LAYER_ROWS.setting: layer_rows}
    )
    folder = write_site(tmp_path, tables)
    assert_same_rows(
        ratings_refresh(session, folder, f"{folder}/ratings"),
        [
            ("copied", "added", "new", "b", 2.0),
            ("twice", "changed", "u", "b", 5.0),
            ("leaves", "removed", "u", "b", None),
        ],
    )
    assert_same_rows(
        VersionedTable(session, f"{folder}/ratings")
        .read()
        .select("review_id", "stars"),
        [("copied", 2.0), ("twice", 5.0), (None, 3.0), ("stays", None)],
    )
