import json
from collections import Counter

import pytest
from tastegrid.plans.upkeep.store import Store
from tastegrid.sources.schemas import BUSINESS, USER
from tastegrid.sources.site import Site, select_id_mapping
from tests.brute_force import rank_top_k, rmse
from tests.support import (
    SimulatedInterruption,
    assert_same_rows,
    create_df,
    rows_of,
    stopping_before,
)


def snapshot_store(store):
    tables = store.businesses, store.users, store.reviews, store.ratings, store.ids
    return [Counter(map(repr, rows_of(table.read()))) for table in tables]


def make_late_dimension_export(spark, entity):
    """Build an export with a late-arriving user or business that reviews already reference."""
    line = 1, entity, json.dumps({f"{entity}_id": "ghost"})
    return create_df(spark, "line_id bigint, entity string, line string", [line])


def assert_ratings_match_rebuild(store):
    ratings = store.ratings.read()
    known_user_reviews = store.reviews.read().join(
        store.users.read(), "user_id", "semi"
    )
    rebuilt = known_user_reviews.join(store.businesses.read(), "business_id", "semi")
    for entity in USER, BUSINESS:
        rebuilt = rebuilt.join(select_id_mapping(store.ids.read(), entity), entity.key)
    assert ratings.columns[-2:] == ["user_id_numeric", "business_id_numeric"]
    assert_same_rows(ratings, rows_of(rebuilt.select(ratings.columns)))


def test_apply_is_resumable_idempotent_and_handles_late_dimensions(
    spark, odd, tmp_path
):
    site = Site(spark, odd)
    store = Store(site, str(tmp_path))
    with stopping_before("ratings", version=1), pytest.raises(SimulatedInterruption):
        store.apply(site.export)
    assert store.apply(site.export)["ratings"].keys() == {"added", "changed", "removed"}
    assert_ratings_match_rebuild(store)

    snapshot = snapshot_store(store)
    assert store.apply(site.export)["ratings"] == {}
    assert snapshot_store(store) == snapshot

    existing_ids = set(rows_of(store.ids.read()))
    assert store.apply(make_late_dimension_export(spark, "user"))["ratings"].keys() == {
        "added"
    }
    assert_ratings_match_rebuild(store)
    next_id = 1 + sum(entity == "user" for entity, *_ in existing_ids)
    assert set(rows_of(store.ids.read())) == existing_ids | {("user", "ghost", next_id)}

    with stopping_before("users", version=3), pytest.raises(SimulatedInterruption):
        store.apply(make_late_dimension_export(spark, "business"))
    store.apply(make_late_dimension_export(spark, "business"))
    assert_ratings_match_rebuild(store)
