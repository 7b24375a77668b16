"""Toxicity detection by maximal-scoring segment search.

Tokens are scored by their log-odds, and one scan finds every maximal-scoring segment of a text. A
segment is a toxic passage if its score is unlikely in a clean text of the same length, so a short
toxic span in a long text is not averaged away, and length alone does not inflate the score. The
surprisal of the segments is summed and converted to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.llm.batches import map_values, broadcast_with_code, iter_slices
from tastegrid.llm.columns import with_struct_fields
from tastegrid.llm.lexicon import SCAN_TYPE, Lexicon, count_terms
from tastegrid.llm.minhash import Banding
from tastegrid.llm.segments import ExtremeValues
from tastegrid.session import in_parallel
from tastegrid.sources.scratch import materialize

THRESHOLD = 0.7
MAX_EXAMPLES = 500_000
MAX_TERMS = 100_000
# A passage is significant if under 5% of clean texts of that length have one scoring as high.
SIGNIFICANT_SURPRISAL = 3.0

_FOLDS = 5
# Permissive enough to match the least similar members of a near-duplicate cluster.
_DEDUP_BANDING = Banding(bands=16, rows=3)
_DEDUP_NGRAM_WIDTH = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration curve."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability that the text is toxic, and its ``passages``.

        A passage has a ``start`` and an exclusive ``end`` in code points, its ``log_odds``, and
        an ``e_value``: the expected number of segments scoring at least as high in a clean text of
        this length. Each text is scanned in full and scored independently. Null and empty texts
        score as clean, duplicate rows are preserved, and no shuffle is needed.
        """
        scan_col = unique_column_name(docs, "scan")
        scan = F.col(scan_col)

        def with_e_value(segment: Column) -> Column:
            surprisal = self.chance.surprise(segment["log_odds"], scan["n_tokens"])
            passage = segment.withField("e_value", F.exp(-surprisal))
            return F.when(surprisal >= SIGNIFICANT_SURPRISAL, passage)

        passages = F.array_compact(F.transform(scan["segments"], with_e_value))
        score = 1 / (
            1 + F.exp(-self.intercept - self.slope * _evidence_score(scan, self.chance))
        )
        prediction = F.struct(score.alias("score"), passages.alias("passages"))
        lexicon_bc = broadcast_with_code(docs.sparkSession, self.lexicon)
        scan_result = map_values(
            lambda texts: lexicon_bc.value.scan(texts),
            F.make_valid_utf8(text_col),
            SCAN_TYPE,
        )
        return with_struct_fields(
            docs.withColumn(scan_col, scan_result), prediction
        ).drop(scan_col)

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored = self.score(docs.select(F.struct("*").alias("row")), f"row.{text_col}")
        return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    The null distribution and calibration curve are fitted on out-of-fold scans. Null labels and
    ids are ignored, and a text with conflicting labels is treated as toxic. Exact and near
    duplicates count once. If no term discriminates between the classes, every text scores 0.

    Args:
        max_examples: if more documents are labelled, about this many are sampled by a hash of their
            ids. This limits the size of the training set and of the broadcast labels.
        max_terms: limits the size of the lexicon, which is broadcast.
    """
    examples = _build_training_examples(
        docs.select(id_col, F.make_valid_utf8(text_col)), labels, id_col, max_examples
    )
    counts = materialize(count_terms(examples, _FOLDS), "term-counts")
    lexicons = in_parallel(
        docs.sparkSession,
        lambda held_out: Lexicon.learn(
            counts, set(range(_FOLDS)) - {held_out}, max_terms
        ),
        range(_FOLDS + 1),
    )
    lexicon = lexicons.pop()
    if not lexicon.log_odds:
        return ToxicityModel(lexicon, ExtremeValues.fit(0, 0, 0), -np.inf, 0.0)

    scans = materialize(_scan_out_of_fold(examples, lexicons), "scans")
    null_dist = _fit_null_distribution(scans.filter(~F.col("toxic")))
    evidence = F.round(_evidence_score(F.col("scan"), null_dist), 2)
    histogram = scans.groupBy(evidence, "toxic").count().collect()
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_logistic_regression(*np.array(sorted(histogram), float).T),
    )


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, id_col: str, max_examples: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``fold``, deduplicated to avoid inflating term counts."""
    labels = (
        labels.select(id_col, F.col("toxic").cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    is_sampled = F.pmod(F.xxhash64("id"), max(labels.count(), 1)) < max_examples
    labels = labels.filter(is_sampled).groupBy("id").agg(F.max("toxic").alias("toxic"))
    examples = texts.toDF("id", "text").join(F.broadcast(labels), "id")
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(examples.withColumn("hash", F.xxhash64("text")), "examples")

    bucketed = examples.select(
        "hash",
        _DEDUP_BANDING.buckets(F.col("text"), _DEDUP_NGRAM_WIDTH).alias("buckets"),
    )
    entries = bucketed.select("hash", F.explode("buckets").alias("bucket"))
    bucket_minima = (
        entries.groupBy("bucket")
        .agg(F.min("hash").alias("hash"))
        .groupBy("hash")
        .count()
    )
    canonical = materialize(
        bucket_minima.filter(F.col("count") == _DEDUP_BANDING.bands), "originals"
    )
    fold = F.pmod("hash", _FOLDS).cast("int").alias("fold")
    return examples.join(F.broadcast(canonical), "hash", "semi").select(
        "text", "toxic", fold
    )


def _scan_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return each example's ``toxic`` label and ``scan`` by the lexicon that excludes its fold."""
    lexicons_bc = broadcast_with_code(examples.sparkSession, lexicons)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            for fold, lexicon in enumerate(lexicons_bc.value):
                held_out = chunk.filter(pc.equal(chunk["fold"], fold))
                yield pa.record_batch(
                    {"toxic": held_out["toxic"], "scan": lexicon.scan(held_out["text"])}
                )

    return examples.mapInArrow(scan_batches, f"toxic boolean, scan struct<{SCAN_TYPE}>")


def _evidence_score(scan: Column, null_dist: ExtremeValues) -> Column:
    """Return ``log1p`` of the sum of positive segment surprisals."""

    def add_surprisal(acc: Column, log_odds: Column) -> Column:
        return acc + F.greatest(
            null_dist.surprise(log_odds, scan["n_tokens"]), F.lit(0.0)
        )

    return F.log1p(F.aggregate(scan["segments"]["log_odds"], F.lit(0.0), add_surprisal))


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValues:
    scores = F.col("scan.segments.log_odds")
    # Cast to decimal so the sum does not depend on row order.
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x).cast(
        "decimal(24, 6)"
    )
    sums = clean_scans.agg(F.sum(F.size(scores)), F.sum(total), F.sum("scan.n_tokens"))
    n_segments, total_score, n_tokens = (value or 0 for value in sums.first())
    return ExtremeValues.fit(n_segments, float(total_score), n_tokens)


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit by Newton's method; weak L2 regularization keeps weights finite on separable classes."""
    features = np.column_stack([np.ones_like(evidence), evidence])
    penalty = 0.01 * np.eye(2)
    weights = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (predicted - labels)) + penalty @ weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted)) @ features + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), max(float(weights[1]), 0.0)
