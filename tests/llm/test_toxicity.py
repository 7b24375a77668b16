"""Toxicity segments match brute force, and held-out documents are classified accurately.

The insults here are synthetic test data.
"""

import random
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegrid.llm.queries import read_table, toxic_passages
from tastegrid.llm.segments import find_maximal_segments
from tastegrid.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    with_extra_columns,
)
from tests.support import create_df, rows_of, sample_folder

INSULTS = ["zogface", "quuxhead", "jyxlings", "jyxlery", "jyxloid"]


def brute_force_segments(scores, start=0):
    """Select the highest-scoring segment, the shortest on ties, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not any(score > 0 for score in scores):
        return []
    a, b = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    best = (start + a, start + b - 1, sum(scores[a:b]))
    return [
        *brute_force_segments(scores[:a], start),
        best,
        *brute_force_segments(scores[b:], start + b),
    ]


def insulting(seed):
    rng = random.Random(seed)
    words = generate_text(150, seed).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        replace_random_words(f"harmless {insulting(0)}", 2, seed) for seed in range(100)
    ]
    toxic_texts = [
        *map(insulting, range(1, 60)),
        *near_duplicates,
        *[f"innocent {insulting(60)}"] * 50,
    ]
    texts = [
        *toxic_texts,
        *(generate_text(150, seed) for seed in range(100, 400)),
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    edge_case_labels = [(None, 1), (300, None), (10**6, 1), (0, 0), *label_rows[:5]]
    docs = with_extra_columns(documents(spark, texts), "toxic", "id", "hash")
    return fit_toxicity(docs, labels(spark, [*label_rows, *edge_case_labels]))


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1]) for i in positive_indices
    )
    spans = [
        (positive_indices[s.first], positive_indices[s.last], s.after - s.before)
        for s in segments
    ]
    assert spans == brute_force_segments(scores)


def test_duplicate_documents_do_not_bias_lexicon(model):
    assert {*INSULTS} <= model.lexicon.log_odds.keys()
    assert not {"harmless", "innocent"} & model.lexicon.log_odds.keys()
    assert model.lexicon.other < 0


def test_locates_every_toxic_passage_in_long_text(spark, model):
    first = "ZOGFACE, quuxhead and jyxlery"
    second = "jyxlish zogface/quuxhead"
    text = (
        f"é🙂 {generate_text(30_000, 1)} {first} {generate_text(30_000, 2)} {second}!"
    )
    toxic, clean = collect_sorted(
        model.score(documents(spark, [text, generate_text(300_000, 3)]))
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in toxic["passages"]
    ] == [first, second]
    assert all(passage["e_value"] < 0.05 for passage in toxic["passages"])
    assert toxic["score"] > 0.9 and clean["score"] < 0.1 and not clean["passages"]


def test_handles_edge_case_texts_column_collisions_duplicates_and_empty_input(
    spark, model
):
    base_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, insulting(999)]), "score", "row", "_scan_0"
    )
    docs = base_df.union(base_df)
    scores = [row["score"] for row in collect_sorted(model.score(docs))]
    assert (
        all(0 <= score < 0.1 for score in scores[:-2])
        and 0.9 < scores[-1] == scores[-2] <= 1
    )
    assert collect_sorted(model.drop_toxic(docs)) == collect_sorted(docs)[:-2]
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("marks", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_empty_or_single_class_labels_give_zero_scores(spark, marks):
    docs = documents(spark, [insulting(1), insulting(2)])
    scored = fit_toxicity(docs, labels(spark, marks)).score(docs)
    assert rows_of(scored.select("score", "passages")) == [(0.0, [])] * 2


def test_held_out_precision_and_recall(spark):
    sample_dir = sample_folder("sf0.1")
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    rows = collect_sorted(toxic_passages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in ground_truth
    ]
    true_positives = sum(
        row["predicted"] * ground_truth[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives >= 0.9 * sum(
        ground_truth[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives >= 0.97 * sum(row["predicted"] for row in held_out_rows)


def test_scores_ignore_held_out_labels_and_metadata(spark, sample, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, sample, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = with_extra_columns(read_table(spark, sample, "documents"), "lang", "source")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(toxic_passages(spark, str(tmp_path))) == collect_sorted(
        toxic_passages(spark, sample)
    )
