"""Test that streaming queries behave consistently as their history grows."""

import re

import pytest
from tastegrid.streaming import queries
from tests.odd_site import generate_edge_case_tables
from tests.support import physical_plan, watching_writes, write_rows, write_site


def review(index, business_id):
    ids = {
        "review_id": f"late {index}",
        "user_id": f"u{index % 30}",
        "business_id": business_id,
    }
    return ids | {"stars": 4.0}


@pytest.mark.parametrize(
    "job", [queries.stream_ratings_build, queries.stream_user_factors]
)
def test_business_key_is_salted_only_in_skewed_batch(huge, tmp_path, job):
    uniform_reviews = [review(n, f"b{n % 20}") for n in range(600)]
    site_dir = write_site(
        tmp_path, generate_edge_case_tables() | {"reviews": uniform_reviews}
    )
    salted_flags = []

    def record_salting(df, path):
        if re.search("/(dataset|equations)/batches/", path):
            salted_flags.append("_salt_0#" in physical_plan(df))

    with watching_writes(record_salting):
        job(huge, site_dir, f"{site_dir}/output")
        skewed_reviews = [review(n, "b3") for n in range(600, 630)]
        write_rows(
            tmp_path / "reviews.parquet" / "rush.parquet", "reviews", skewed_reviews
        )
        job(huge, site_dir, f"{site_dir}/output")
    assert salted_flags == [False, True]
