"""Allow or block URLs by host and path rules, using only built-in functions and no join.

Each URL is expanded into candidate rule keys: its host suffixes paired with its path prefixes.
The candidates of all URLs form the universe of a filter cascade, which gives an exact membership
test against the rules. Pages are never shuffled, so heavily skewed hosts add no cost.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.llm.cascade import FilterCascade, build_first_level
from tastegrid.llm.columns import let, or_empty, with_struct_fields
from tastegrid.sources.scratch import materialize

VERDICTS = ("allow", "block")
MAX_FILTER_BYTES = 8 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    default: str = "allow",
    url: str = "url",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` columns.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    Duplicate rows are preserved. ``pages`` is scanned repeatedly, so its URLs must be deterministic.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
            subdomains by path prefix; a null path is treated as empty. The longest match wins and
            is returned as host plus path. Ties go to block, then to the lexicographically last
            rule. Rules with no host or any other verdict are ignored.
        blocklist: a DataFrame with a ``host`` column. These hosts and their subdomains are flagged
            as ``listed``, and are blocked if no rule matches.
        default: the verdict for all other URLs.
        max_filter_bytes: size limit for the largest filter sent to tasks. Lists that exceed it
            (many millions of entries) are applied in multiple passes, with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}, not {default!r}")
    entries = materialize(_build_rule_entries(rules, blocklist), "url-rules")
    rule_shapes = sorted(
        map(tuple, entries.select("kind", "labels", "path_chars").distinct().collect())
    )

    parts_col = unique_column_name(pages, "parts")
    matches_col = unique_column_name(pages, "found")
    pages = pages.withColumns(
        {
            parts_col: _split_url(F.col(url)),
            matches_col: F.array().cast("array<string>"),
        }
    )
    candidates = let(
        F.col(parts_col), lambda url_parts: _candidate_keys(url_parts, rule_shapes)
    )
    universe = pages.select(F.explode_outer(candidates).alias("key")).dropna()
    universe_size = pages.count() * len(rule_shapes)
    num_passes = math.ceil(
        8 * build_first_level(entries.count(), universe_size).words / max_filter_bytes
    )

    def match_bucket(bucket: int) -> Column:
        def in_bucket(key: Column) -> Column:
            return F.pmod(F.hash(key), num_passes) == bucket

        bucket_entries, bucket_universe = (
            df.filter(in_bucket(F.col("key"))) for df in (entries, universe)
        )
        cascade = FilterCascade.build(
            bucket_entries.select("key"), bucket_universe, universe_size // num_passes
        )
        return F.filter(candidates, lambda key: in_bucket(key) & cascade.contains(key))

    for bucket in range(num_passes):
        pages = materialize(pages, "url-pass") if bucket else pages
        pages = pages.withColumn(
            matches_col, F.concat(matches_col, match_bucket(bucket))
        )
    outcome = let(
        F.col(matches_col), lambda keys: _outcome(F.col(parts_col), keys, default)
    )
    return with_struct_fields(pages, outcome).drop(parts_col, matches_col)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _split_url(url: Column) -> Column:
    host, path = (
        F.regexp_extract(or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _key(kind: Column, host: Column, path: Column) -> Column:
    """Build a lookup key delimited by ``#``, which cannot occur in a URL's host or path."""
    return F.concat_ws("#", kind, host, path)


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    entries = rules.filter(F.col("verdict").isin(*VERDICTS)).select(
        "verdict", "host", "path"
    )
    if blocklist is not None:
        entries = entries.union(blocklist.select(F.lit("listed"), "host", F.lit("")))
    host = _ascii_lower(F.col("host"))
    path = or_empty("path")
    return entries.filter(F.col("host") != "").select(
        _key(F.col("verdict"), host, path).alias("key"),
        F.col("verdict").alias("kind"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_chars"),
    )


def _candidate_keys(
    url_parts: Column, rule_shapes: list[tuple[str, int, int]]
) -> Column:
    """Build a candidate key for each (kind, host label count, path length) among the entries."""
    structs = ", ".join(
        f"struct('{kind}', {labels}, {chars})" for kind, labels, chars in rule_shapes
    )
    shape_array = F.expr(f"array({structs})").cast(
        "array<struct<kind: string, labels: int, chars: int>>"
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", url_parts["host"], F.lit("."), -shape["labels"]
        )
        return _key(shape["kind"], domain, F.left(url_parts["path"], shape["chars"]))

    return F.array_distinct(F.transform(shape_array, build_key))


def _outcome(url_parts: Column, matched_keys: Column, default: str) -> Column:
    def rank_match(key: Column) -> Column:
        verdict, host, path = (
            F.split_part(key, F.lit("#"), F.lit(n)) for n in (1, 2, 3)
        )
        rule = F.concat(host, path)
        rank = F.struct(
            F.length(rule).alias("chars"), verdict.alias("verdict"), rule.alias("rule")
        )
        return F.when(verdict != "listed", rank)

    best_match = F.array_max(F.transform(matched_keys, rank_match))
    is_listed = F.exists(matched_keys, lambda key: key.startswith("listed#"))
    return F.struct(
        url_parts["host"].alias("host"),
        url_parts["path"].alias("path"),
        best_match["rule"].alias("rule"),
        F.coalesce(
            best_match["verdict"], F.when(is_listed, "block"), F.lit(default)
        ).alias("verdict"),
        is_listed.alias("listed"),
    )
