"""Tests for the corpus pipeline stages and for empty-input handling in all jobs."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tastegrid.llm import __main__ as command_line
from tastegrid.llm import queries
from tastegrid.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tastegrid.session import in_parallel
from tastegrid.sources.scratch import materialize
from tests.llm.corpus import TABLES, replace_random_words, generate_text
from tests.support import create_df, rows_of

JOBS = [*queries.JOBS, corpus_pipeline.run]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_filters_or_masks_expected_documents(spark, sample):
    # The insults and the email address are synthetic test data.
    texts = [
        generate_text(200, 1),
        generate_text(200, 1),
        replace_random_words(generate_text(200, 1), 2, 1),
        f"{generate_text(90, 2)} ann@example.org",
        f"{generate_text(40, 3)} you stupid worthless idiot {generate_text(40, 4)}",
        "again and " * 200,
        None,
        generate_text(2_000, 5),
    ]
    rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts)]
    docs, doc_ids_by_stage = create_df(spark, DOCUMENTS_SCHEMA, rows), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result = materialize(stage(spark, docs, sample), name)
        assert result.dtypes == docs.dtypes
        docs, doc_ids_by_stage[name] = result, sorted(
            row.doc_id for row in result.collect()
        )

    assert doc_ids_by_stage == {
        "toxicity": [0, 1, 2, 3, 5, 6, 7],
        "quality": [0, 1, 2, 3, 7],
        "near_duplicates": [0, 3, 7],
        "pii": [0, 3, 7],
    }
    masked = f"{generate_text(90, 2)} <EMAIL>"
    assert sorted(rows_of(docs)) == [
        rows[0],
        (3, masked, "en", None, len(masked)),
        rows[7],
    ]
    assert {row.doc_id for row in packing_stage(spark, docs, sample).collect()} == {
        0,
        3,
        7,
    }


def test_pipeline_retains_most_sample_documents(spark, sample):
    packed_doc_count = (
        corpus_pipeline.run(spark, sample).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < packed_doc_count / queries.read_table(spark, sample, "documents").count()
        < 0.85
    )


def test_failed_run_resumes_and_sequences_match_documents(spark, sample, tmp_path):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    def publish_with_failures(*failing_names):
        stages = [
            (name, failing_stage if name in failing_names else stage)
            for name, stage in corpus_pipeline.STAGES
        ]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.publish(spark, sample, str(tmp_path))

    with pytest.raises(PySparkException, match="stopped"):
        publish_with_failures("pii")
    row_counts = publish_with_failures("toxicity", "quality", "near_duplicates")
    assert (
        row_counts["toxicity"]
        > row_counts["quality"]
        > row_counts["near_duplicates"]
        == row_counts["pii"]
        > 0
    )

    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.TOKENIZER_FILE, None)
    )
    tokenizer.encode_special_tokens = True
    expected = []
    actual = []
    capacity = queries.SEQUENCE_TOKENS
    for doc in pq.read_table(tmp_path / "pii").to_pylist():
        ids = [
            *tokenizer.encode(doc["text"], add_special_tokens=False).ids,
            queries.END_ID,
        ]
        ends = range(len(ids), 0, -capacity)
        expected += [(doc["doc_id"], ids[max(end - capacity, 0) : end]) for end in ends]
    for sequence in pq.read_table(tmp_path / "sequences").to_pylist():
        ids = np.frombuffer(sequence["ids"], ID_TYPE)
        assert len(ids) <= capacity
        chunks = np.split(ids, sequence["offsets"][1:])
        actual += zip(sequence["doc_id"], map(np.ndarray.tolist, chunks))
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("session", ["spark", "huge"])
def test_empty_tables_give_empty_results(request, session, sample, tmp_path):
    spark = request.getfixturevalue(session)
    for table in TABLES:
        schema = pq.read_schema(f"{sample}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    results = in_parallel(spark, lambda job: job(spark, str(tmp_path)).collect(), JOBS)
    assert results == [[]] * len(JOBS)


def test_job_runs_from_command_line(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["url_verdicts", sample, str(tmp_path)])
    assert len(pq.read_table(tmp_path)) == len(pq.read_table(f"{sample}/pages.parquet"))
