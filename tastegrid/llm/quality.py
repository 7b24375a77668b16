"""Document quality filtering based on compression ratio bands.

Prose compresses to a ratio that depends mostly on its length. Text far below that ratio is
repetitive, and text far above it is encoded data or noise. Measuring whole documents detects
long-range repetition, while measuring fixed-size chunks detects junk that would be averaged out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.batches import flatten_bytes, isin_bytes, map_values, segment_sums
from tastegrid.llm.columns import with_struct_fields
from tastegrid.llm.words import Words, window_hashes

# Expected compressed size per byte of prose, as (length in bytes, min ratio, max ratio).
PROSE_BANDS = (
    (32, 0.60, 1.50),
    (64, 0.45, 1.25),
    (128, 0.36, 1.08),
    (256, 0.30, 0.92),
    (512, 0.26, 0.82),
    (1_024, 0.23, 0.74),
    (4_096, 0.19, 0.68),
    (16_384, 0.16, 0.64),
    (65_536, 0.14, 0.62),
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, reason string, ratio double, "
    "repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        bands: (length in bytes, min ratio, max ratio) tuples in ascending order of length. Limits
            between them are interpolated. Text shorter than the first length is not checked.
        chunk_bytes: the chunk size. A text's last chunk uses the limits for its actual length.
        max_junk_share: the maximum fraction of a text's bytes in chunks outside their band.
        level: the zstandard compression level that the bands are calibrated for.
        min_words, max_repeat_percent: the base rules, which are applied before the bands.
    """

    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_junk_share: float = 0.3
    level: int = 3
    min_words: int = 20
    max_repeat_percent: int = 30

    def sides(
        self, sizes: np.ndarray, compressed_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the texts whose ratio is below and above the band for their size."""
        lengths, min_ratios, max_ratios = np.transpose(self.bands)
        interpolate = partial(np.interp, np.log1p(sizes), np.log1p(lengths))
        ratios = np.where(
            sizes >= lengths[0], compressed_sizes / np.maximum(sizes, 1), np.nan
        )
        return ratios < interpolate(min_ratios), ratios > interpolate(max_ratios)


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and a pass/fail result to every row, without a shuffle.

    Adds or replaces these columns:

    * ``n_words``, split on ASCII whitespace, and ``word_chars``, the code points in those words;
    * ``n_symbols``, the number of characters that are in ``SYMBOLS``;
    * ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``, the number of words in 8-grams that occur more than once in the text;
    * ``base_failed``, whether there are too few words or too many repeated words;
    * ``kept``, whether the document passes, and ``reason``, the first rule it failed, if any;
    * ``ratio``, the compression ratio of the whole text, and ``repetitive_share`` and
      ``incompressible_share``, the fractions of its bytes in chunks below and above their band.

    Null text is treated as empty: its counts are 0, its ratio is null and it is ``too_short``.
    Texts are never truncated, limits are inclusive, and duplicate rows are kept.
    """
    return with_struct_fields(
        docs, map_values(partial(_build_report, rules), F.col(text_col), _REPORT_SCHEMA)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, without adding columns."""
    return docs.filter(
        map_values(partial(_build_report, rules), F.col(text_col), _REPORT_SCHEMA)[
            "kept"
        ]
    )


def _build_report(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    counts = _base_counts(texts)
    data, bounds = flatten_bytes(texts)
    sizes = np.diff(bounds)
    compressed_sizes = _compressed_sizes(data, bounds, rules.level)
    repetitive, incompressible = rules.sides(sizes, compressed_sizes)
    repetitive_share, incompressible_share = _out_of_band_fractions(data, bounds, rules)
    failures = {
        "too_short": counts["n_words"] < rules.min_words,
        "repeated_words": (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        ),
        "repetitive": repetitive,
        "incompressible": incompressible,
        "junk_chunks": repetitive_share + incompressible_share > rules.max_junk_share,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    report = {
        **counts,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "reason": pa.array(reasons, mask=reasons == ""),
        "ratio": pa.array(compressed_sizes / np.maximum(sizes, 1), mask=sizes == 0),
        "repetitive_share": repetitive_share,
        "incompressible_share": incompressible_share,
    }
    return pa.record_batch(report).to_struct_array()


def _compressed_sizes(data: np.ndarray, bounds: np.ndarray, level: int) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level).compress
    view = memoryview(data)
    return np.array(
        [len(compress(view[a:b])) for a, b in pairwise(bounds.tolist())], np.int64
    )


def _out_of_band_fractions(
    data: np.ndarray, bounds: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    """Return the fractions of each text's bytes in chunks below and above their band."""
    starts = (
        pos
        for a, b in pairwise(bounds.tolist())
        for pos in range(a, b, rules.chunk_bytes)
    )
    chunk_bounds = np.array([*starts, len(data)])
    sizes = np.diff(chunk_bounds)
    out_of_band_masks = rules.sides(
        sizes, _compressed_sizes(data, chunk_bounds, rules.level)
    )
    first_chunks = np.searchsorted(chunk_bounds, bounds)
    totals = np.maximum(np.diff(bounds), 1)
    return [
        segment_sums(sizes * mask, first_chunks) / totals for mask in out_of_band_masks
    ]


def _base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    data, bounds = flatten_bytes(texts)
    whitespace_counts = np.diff(bounds) - segment_sums(
        words.ends - words.starts, words.bounds
    )
    return {
        "n_words": words.counts(),
        "word_chars": pc.utf8_length(texts).fill_null(0).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(isin_bytes(data, SYMBOLS)), bounds)
        ),
        "n_dup_lines": _count_duplicate_lines(Words.of(texts, b"\n"), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: Words, words: Words) -> np.ndarray:
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = first_word < next_word
    _, first_indices = np.unique(
        lines.owners() * len(lines.vocabulary) + lines.ids, return_index=True
    )
    is_duplicate[first_indices] = False
    return segment_sums(is_duplicate, lines.bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams, finding candidates by hash and comparing them exactly."""
    hashes, window_starts = window_hashes(
        words.ids.astype(np.uint64), words.bounds, REPEAT_WINDOW
    )
    doc_indices = words.owners()
    hashes += doc_indices[window_starts].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    candidates = window_starts[is_candidate.to_numpy(zero_copy_only=False)]

    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    windows = np.column_stack(
        [doc_indices[candidates].astype(np.int32), words.ids[positions]]
    )
    window_bytes = windows.view(f"V{windows.itemsize * windows.shape[1]}").ravel()
    _, window_ids, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[positions[counts[window_ids] > 1]] = True
    return segment_sums(is_repeated, words.bounds)
