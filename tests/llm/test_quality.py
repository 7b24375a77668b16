"""Quality counts match a Python reference, and compression ratio bands reject junk but not prose."""

import base64
import random
import re
from collections import Counter

import pytest
import zstandard

from tastegrid.llm.quality import QualityRules, assess_quality, drop_low_quality
from tastegrid.llm.queries import compression_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def collect_counts(df):
    return [tuple(row[name] for name in COUNT_COLUMNS) for row in collect_sorted(df)]


def random_base64(size):
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", " \n"], k=n)) for n in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        generate_text(900_000, 1),
        *[generate_text(50, 2)] * 2,
    ]
    assert collect_counts(assess_quality(documents(spark, texts))) == list(
        map(plain_counts, texts)
    )


def test_retains_high_quality_sample_documents(spark, sample):
    result = compression_quality(spark, sample)
    docs = read_rows(sample, "documents")
    assert collect_counts(result) == [plain_counts(doc["text"]) for doc in docs]
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"]
    }
    for row in collect_sorted(result):
        assert not (row["kept"] and row["base_failed"])
        assert (
            row["kept"] or row["base_failed"] or row["doc_id"] not in high_quality_ids
        )


def test_rejects_low_quality_texts_with_expected_reason(spark):
    template = " ".join(f"item number {n} is available now" for n in range(400))
    expected = [
        (generate_text(30, 1), None),
        (generate_text(20_000, 2), None),
        (None, "too_short"),
        (generate_text(19, 3), "too_short"),
        (generate_text(20, 3), None),
        (" ".join([generate_text(40, 4)] * 2), "repeated_words"),
        (template, "repetitive"),
        (random_base64(9_000), "incompressible"),
        (
            f"{template[:4000]} {random_base64(3_000)} {generate_text(900, 5)}",
            "junk_chunks",
        ),
        (f"{generate_text(3_000, 6)} {random_base64(1_000)}", None),
    ]
    rows = collect_sorted(
        assess_quality(documents(spark, [text for text, _ in expected]))
    )
    assert [row["reason"] for row in rows] == [reason for _, reason in expected]
    assert [row["kept"] for row in rows] == [reason is None for _, reason in expected]
    size = len(expected[1][0])
    assert (
        rows[1]["ratio"] == len(zstandard.compress(expected[1][0].encode(), 3)) / size
    )
    assert rows[2]["ratio"] is None


def test_ratio_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=[(500, 0.0, 1.0), (20_000, 0.9, 1.0)], max_junk_share=1.0
    )
    rows = collect_sorted(
        assess_quality(
            documents(spark, [generate_text(100, 1), generate_text(5_000, 1)]), rules
        )
    )
    assert [row["reason"] for row in rows] == [None, "repetitive"]


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_column_collisions_duplicates_and_empty_input(spark, copies):
    base_df = with_extra_columns(
        documents(spark, [generate_text(50, 1), ""]), "KEPT", "_fields_0"
    )
    docs = base_df.union(base_df) if copies else base_df.limit(0)
    assessed = collect_sorted(assess_quality(docs))
    assert [row["kept"] for row in assessed] == [True] * copies + [False] * copies
    assert all(row["_fields_0"] == "extra" for row in assessed)
    assert collect_sorted(drop_low_quality(docs)) == collect_sorted(docs)[:copies]


def test_filter_on_kept_column_evaluates_udf_once(spark, sample):
    plan = physical_plan(compression_quality(spark, sample).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan
