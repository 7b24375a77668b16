"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the data directory. All but the last preserve the columns of ``documents``.
``run`` returns the sequence placement of every chunk. ``publish`` writes the cleaned documents and
the token sequences themselves:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.jaccard_join import JaccardJoin
from tastegrid.llm.pii import redact_personal_data
from tastegrid.llm.quality import drop_low_quality
from tastegrid.llm.queries import (
    pack_documents,
    read_table,
    token_sequences,
    toxicity_model,
)
from tastegrid.session import build_session
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.parquet import write_table
from tastegrid.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return JaccardJoin(docs).representatives()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack_sequences``, but return one row per sequence with its token ids."""
    return token_sequences(docs)


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each cleaning stage's output, then the ``sequences``, to ``<output>/<name>``.

    Tables completed by an earlier run are skipped, so repeating the call resumes an interrupted
    run. Different input data therefore needs a different output directory. A stage's scratch
    tables are deleted as soon as its output is written.

    Returns:
        The row count of each table.
    """
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in [*STAGES[:-1], ("sequences", fill_sequences)]:
        path = f"{output}/{name}"
        if not FileSystemPath(spark, f"{path}/_SUCCESS").exists():
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the results, or that of a stopped run"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    for name, row_count in publish(spark, args.data, args.output).items():
        print(f"{name}: {row_count:,} rows")


if __name__ == "__main__":
    main()
