"""Test that queries match their reference SQL, if any, and avoid unscalable plan operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastegrid.catalog import discover_queries, get_reference_sql
from tests.support import assert_matches_sql, physical_plan, watching_writes

QUERIES = discover_queries()
# (data folder, Spark session) pairs, given as fixture names.
SCENARIOS = [("sample", "spark"), ("odd", "spark"), ("odd", "huge"), ("empty", "spark")]
QUERY_TEST_CASES = [
    (name, folder, session)
    for folder, session in SCENARIOS
    for name, query in QUERIES.items()
    if get_reference_sql(query) or folder == "empty"
]
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin"
    # Row-at-a-time Python UDFs, with or without Arrow serialization.
    r"|BatchEvalPython|ArrowEvalPython .*, 101\n"
    r"|Window \[.*\n.*Sort .*\n.*Exchange SinglePartition"
)


def assert_scalable(rows, what):
    assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(rows)), what


def check(name, folder, session):
    result_df = QUERIES[name](session, folder)
    assert_scalable(result_df, name)
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected cases concurrently, since running them serially leaves most cores idle."""
    tests = [item for item in request.session.items if item.function is test_query]
    with watching_writes(assert_scalable), ThreadPoolExecutor(6) as pool:
        yield {
            (name, *scenario): pool.submit(
                check, name, *map(request.getfixturevalue, scenario)
            )
            for name, *scenario in (test.callspec.params["case"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def test_pattern_detects_unscalable_plans(spark):
    df = spark.range(9)
    udf_columns = [F.udf(str, useArrow=use_arrow)("id") for use_arrow in (False, True)]
    for column in *udf_columns, F.row_number().over(Window.orderBy(F.desc("id"))):
        assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(df.select(column)))
    assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(df.crossJoin(df)))


@pytest.mark.parametrize("case", QUERY_TEST_CASES, ids="-".join)
def test_query(case, checks):
    checks[case].result()
