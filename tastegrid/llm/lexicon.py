"""Log-odds of tokens in toxic versus clean text, with Dirichlet priors (Monroe et al., 2008).

A token's terms are the word itself and its prefixes, so that inflected and compound forms share
counts. A term is counted once per document and word, since repetition adds no evidence.
"""

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import lengths_to_offsets, flatten_bytes, iter_slices
from tastegrid.llm.segments import find_maximal_segments
from tastegrid.llm.words import WHITE_SPACE, Words

STEM_LETTERS = (4, 5, 6, 7)
# Marks a term as a stem. On its own, it is the term that holds the total word count.
SUFFIX_WILDCARD = "*"
SCAN_TYPE = (
    "n_tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
)

# A term gets its own log-odds only if it occurs at least _MIN_COUNT times in toxic texts and its
# odds ratio exceeds _MIN_ODDS_RATIO with a log-likelihood ratio of at least _MIN_EVIDENCE.
_MIN_COUNT = 3
_MIN_ODDS_RATIO = 4
_MIN_EVIDENCE = 4.0
# Weight of the Dirichlet prior, as a pseudocount per term.
_PRIOR_COUNT = 1.0

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_OTHER_PUNCTUATION = "«»„“”‘’¡¿…–—"
_SEGMENT = pa.struct({"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()})


def _extract_terms(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield vocabulary indices and their terms, for whole words and then for each stem length."""
    words = pc.utf8_trim(
        pc.utf8_lower(vocabulary.cast(pa.string())), _OTHER_PUNCTUATION
    )
    yield np.arange(len(words)), words
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in STEM_LETTERS:
        indices = np.flatnonzero(lengths > stem_length)
        stems = pc.utf8_slice_codeunits(words.take(indices), 0, stem_length)
        yield indices, pc.binary_join_element_wise(stems, SUFFIX_WILDCARD, "")


def count_terms(examples: DataFrame, num_folds: int) -> DataFrame:
    """Return the ``toxic`` and ``clean`` counts of each ``term``, as arrays indexed by fold.

    ``examples`` must have ``text``, ``fold`` and ``toxic`` columns. Terms that are too rare in
    toxic texts to qualify for a lexicon are dropped.
    """
    label_cols = {
        label: [f"{label}_{fold}" for fold in range(num_folds)]
        for label in ("clean", "toxic")
    }
    count_cols = label_cols["clean"] + label_cols["toxic"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield from _count_terms(batch[rows], count_cols).to_batches()

    col_index = (F.col("fold") + num_folds * F.col("toxic").cast("int")).alias("column")
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    grouped = (
        examples.select("text", col_index)
        .mapInArrow(count_partition, schema)
        .groupBy("term")
    )
    totals = grouped.agg(
        *(F.array(*map(F.sum, cols)).alias(label) for label, cols in label_cols.items())
    )
    return totals.filter(_sum_over_folds("toxic", range(num_folds)) >= _MIN_COUNT)


def _sum_over_folds(label: str, folds: Iterable[int]) -> Column:
    return sum(F.col(label)[fold] for fold in folds)


def _count_terms(examples: pa.RecordBatch, count_cols: list[str]) -> pa.Table:
    words = Words.of(examples["text"], _SEPARATORS)
    vocab_size = max(len(words.vocabulary), 1)
    pair_keys = np.sort(words.owners() * vocab_size + words.ids)
    doc_indices, word_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
    )
    flat_indices = examples["column"].to_numpy()[doc_indices] * vocab_size + word_ids
    word_counts = np.bincount(
        flat_indices, minlength=len(count_cols) * vocab_size
    ).reshape(-1, vocab_size)

    tables = [
        pa.table(
            [[SUFFIX_WILDCARD], *word_counts.sum(axis=1, keepdims=True)],
            ["term", *count_cols],
        )
    ]
    for indices, terms in _extract_terms(words.vocabulary):
        terms = terms.dictionary_encode()
        sums = (
            np.bincount(terms.indices, counts[indices]).astype(np.int64)
            for counts in word_counts
        )
        tables.append(pa.table([terms.dictionary, *sums], schema=tables[0].schema))
    return pa.concat_tables(tables)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of terms that indicate toxic text, with a pooled value for all ``other`` tokens."""

    log_odds: Mapping[str, float]
    other: float

    @classmethod
    def learn(cls, counts: DataFrame, folds: set[int], max_terms: int) -> "Lexicon":
        """Learn the ``max_terms`` best-supported terms from the given folds of ``count_terms``.

        The log-odds of rare words are noisy, and the noise would accumulate over a text. Pooling
        them gives ordinary text the slight negative drift that the segment search requires.
        """
        terms = counts.select(
            "term", *(_sum_over_folds(c, folds).alias(c) for c in ("toxic", "clean"))
        )
        totals = terms.filter(F.col("term") == SUFFIX_WILDCARD)
        total_toxic, total_clean = totals.groupBy().sum("toxic", "clean").first()
        if not total_toxic or not total_clean:
            return cls({}, 0.0)
        base_rate = total_toxic / (total_toxic + total_clean)
        min_rate = (
            _MIN_ODDS_RATIO
            * total_toxic
            / (_MIN_ODDS_RATIO * total_toxic + total_clean)
        )

        toxic, clean = F.col("toxic"), F.col("clean")
        term_count = toxic + clean
        evidence = sum(
            F.when(
                count > 0, count * F.log(count / (term_count * expected_rate))
            ).otherwise(0)
            for count, expected_rate in ((toxic, min_rate), (clean, 1 - min_rate))
        )
        log_odds = F.log1p(toxic / (_PRIOR_COUNT * base_rate))
        log_odds -= F.log1p(clean / (_PRIOR_COUNT * (1 - base_rate)))
        toxic_terms = terms.filter(
            (toxic > min_rate * term_count) & (evidence >= _MIN_EVIDENCE)
        )
        top_terms = toxic_terms.orderBy(evidence.desc(), "term").limit(max_terms)
        rows = top_terms.withColumn("log_odds", log_odds).collect()

        word_rows = [row for row in rows if not row.term.endswith(SUFFIX_WILDCARD)]
        other_toxic = 1 - (sum(row.toxic for row in word_rows) + 1) / (total_toxic + 2)
        other_clean = 1 - sum(row.clean for row in word_rows) / (total_clean + 1)
        return cls(
            {row.term: row.log_odds for row in rows},
            math.log(other_toxic / other_clean),
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count and maximal-scoring segments, as ``SCAN_TYPE``."""
        words = Words.of(texts, _SEPARATORS)
        scores = self._word_scores(words.vocabulary)[words.ids]
        data, text_bounds = flatten_bytes(texts)
        candidate_docs = (
            np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1
        )

        doc_segments = [[] for _ in range(len(texts))]
        for i in np.unique(candidate_docs):
            tokens, text_start = slice(*words.bounds[i : i + 2]), text_bounds[i]
            prefix_sums = np.append(0, np.cumsum(scores[tokens]))
            positive = np.flatnonzero(scores[tokens] > 0)
            segments = find_maximal_segments(
                zip(prefix_sums[positive].tolist(), prefix_sums[positive + 1].tolist())
            )
            # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a code point.
            char_offsets = lengths_to_offsets(
                data[text_start : text_bounds[i + 1]] >> 6 != 2
            )
            starts, ends = (
                char_offsets[pos[tokens][positive] - text_start]
                for pos in (words.starts, words.ends)
            )
            doc_segments[i] = [
                (starts[s.first], ends[s.last], s.after - s.before) for s in segments
            ]
        columns = [pa.array(words.counts()), pa.array(doc_segments, pa.list_(_SEGMENT))]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "segments"])

    @cached_property
    def _table(self) -> tuple[pa.Array, pa.Array]:
        values = pa.array(list(self.log_odds.values()), pa.float64())
        return pa.array(list(self.log_odds), pa.string()), values

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word with the highest log-odds among its terms."""
        known_terms, log_odds = self._table
        scores = np.full(len(vocabulary), self.other)
        for indices, terms in _extract_terms(vocabulary):
            term_scores = log_odds.take(pc.index_in(terms, known_terms)).fill_null(
                self.other
            )
            scores[indices] = np.maximum(scores[indices], term_scores.to_numpy())
        return scores
