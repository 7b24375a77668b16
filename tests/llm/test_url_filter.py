"""URL verdicts match a Python reference, and the filter cascade is exact despite per-level false positives."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tastegrid.catalog import get_reference_sql
from tastegrid.llm.cascade import FilterCascade
from tastegrid.llm.queries import URL_RULES, url_verdicts
from tastegrid.llm.url_filter import classify_urls
from tests.llm.corpus import collect_sorted, run_sql, has_python_udf, with_extra_columns
from tests.support import assert_same_rows, create_df, physical_plan, rows_of

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    *URL_RULES,
    ("a.example.org", "", "allow"),
    ("example.org", "/x", "block"),
    ("example.org", "/x", "allow"),
    ("é.example.com", "/ü/", "block"),
]
HOSTS = "net .net cabinet example.net A.Example.NET notexample.net example.net:80 example.com"
HOSTS += (
    " É.example.com é.example.com a.example.org u@bad.example.org www.bad.example.org"
)
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/de/x?y",
    "/fr/#a",
    "?/en/",
    "#/",
    "/x",
    "/ü/\n",
]
URLS = [None, "", "example.net/en/", "://", "a/b://net/", "http:///en/", "x://y://net/"]
URLS += [f"https://{host}{path}" for host, path in product(HOSTS.split(), PATHS)]
URLS += [f"http://{'a.' * 50_000}example.net/en/{'b' * 100_000}"]


def reference_verdict(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    is_blocklisted = f".{host}".endswith(".bad.example.org")
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return host, path, rule, verdict, is_blocklisted


def test_cascade_is_exact_for_known_keys(spark):
    universe = spark.range(300_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_listed = F.col("id") % 100 == 0
    cascade = FilterCascade.build(
        universe.filter(is_listed).select("key"), universe.drop("id"), 1
    )
    assert len(cascade.levels) >= 3
    assert (
        universe.filter(cascade.levels[0].accepts(F.col("key")) & ~is_listed).count()
        > 100
    )
    assert universe.filter(cascade.contains(F.col("key")) != is_listed).isEmpty()
    assert sum(len(level.bits) for level in cascade.levels) < 3 * 3_000


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 16])
def test_single_and_multi_pass_verdicts_match_reference(spark, max_filter_bytes):
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    rules = create_df(spark, RULES_SCHEMA, [*RULES, *RULES, *invalid_rules])
    blocklist = create_df(spark, "host string", [("BAD.example.org",), (None,)])
    pages = create_df(spark, "page_id long, url string", enumerate(URLS))
    result = classify_urls(pages, rules, blocklist, max_filter_bytes=max_filter_bytes)
    assert_same_rows(
        result, [(n, url, *reference_verdict(url)) for n, url in enumerate(URLS)]
    )


def test_handles_column_collisions_duplicates_and_empty_input(spark):
    rules = create_df(spark, RULES_SCHEMA, RULES)
    pages = create_df(spark, "page_id long, url string", [(None, "http://a.net/")] * 2)
    pages = with_extra_columns(pages, "verdict", "key", "_found_0")
    rows = collect_sorted(classify_urls(pages, rules), "page_id")
    assert [(row["verdict"], row["key"], row["_found_0"]) for row in rows] == [
        ("block", "extra", "extra")
    ] * 2
    assert classify_urls(pages.limit(0), rules).isEmpty()
    unmatched_df = classify_urls(pages, rules.limit(0), default="block")
    assert rows_of(unmatched_df.select("rule", "verdict")) == [(None, "block")] * 2


def test_sample_matches_reference_sql_without_python_udf_join_or_shuffle(spark, sample):
    result = url_verdicts(spark, sample)
    assert not has_python_udf(result) and not re.search(
        "Join|Exchange", physical_plan(result)
    )
    assert_same_rows(result, rows_of(run_sql(get_reference_sql(url_verdicts), sample)))
