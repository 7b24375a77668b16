"""Detect and redact personal data (PII) using only built-in functions and no shuffle.

Regular expressions find candidate spans, checksums validate them, and context words adjust their
scores. Each text is processed within its own row, so no rows are exploded or regrouped.
"""

import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import let, prefix_scan
from tastegrid.llm.recognizers import RECOGNIZERS, PiiRecognizer

THRESHOLD = 50
CONTEXT_CHARS = 40
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20

# Indexing by code point scans a string from the start, so long texts are split into blocks.
_BLOCK_CHARS = 1024


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    threshold: int = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Spans scoring at least ``threshold`` are ordered by recognizer, then by start. Positions are
    zero-based code point offsets with an exclusive end. Spans of different kinds may overlap.
    Null and empty texts have no spans, long texts are not truncated, and duplicate rows are kept.
    """
    return docs.withColumn(
        "spans", _find_spans(F.col(text_col), recognizers, threshold)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
    threshold: int = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the earliest span, or the shortest on
    a tie. Texts without spans (including nulls) and all other columns are unchanged.
    """
    spans = _find_spans(F.col(text_col), recognizers, threshold)
    masked = let(
        spans,
        lambda matches: F.when(
            F.size(matches) > 0, _mask_spans(F.col(text_col), matches)
        ),
    )
    return docs.withColumn(text_col, F.coalesce(masked, text_col))


def _find_spans(
    text: Column, recognizers: Sequence[PiiRecognizer], threshold: int
) -> Column:
    cues = list(dict.fromkeys(recognizer.cue for recognizer in recognizers))

    def run_recognizers(cue_matches: Column) -> Column:
        return F.array(
            *(
                F.when(cue_matches[cues.index(r.cue)], _find_validated_spans(text, r))
                for r in recognizers
            )
        )

    spans = let(F.array(*map(text.rlike, cues)), run_recognizers)
    return F.filter(
        F.flatten(F.array_compact(spans)), lambda span: span["score"] >= threshold
    )


def _find_validated_spans(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return one recognizer's spans, with null for each invalid match, or null if nothing matched.

    No built-in function returns all match positions. The matches and the gaps between them make up
    the whole text, so their cumulative length gives the positions and the gaps give the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return (
                F.when(recognizer.confirm(matches[i]), span)
                if recognizer.confirm
                else span
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            F.slice(prefix_scan(lengths, operator.add), 2, F.size(matches)), build_span
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score(recognizer: PiiRecognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        "\n", F.right(before, context_size), F.left(after, context_size)
    )

    def score_keywords(keywords: Sequence[str], weight: int) -> Column:
        if not keywords:
            return F.lit(0)
        pattern = (
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
        )
        return F.when(context.rlike(pattern), weight).otherwise(0)

    bonus = score_keywords(recognizer.supporting, CONTEXT_BONUS)
    penalty = score_keywords(recognizer.opposing, CONTEXT_PENALTY)
    return F.least(recognizer.score + bonus - penalty, F.lit(100))


def _mask_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = ((pos / _BLOCK_CHARS).cast("int") for pos in (start, end))
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)

        def render_span(span: Column, i: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            prefix = slice_text(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(prefix, placeholder))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, render_span), ""), suffix)

    def mask_sorted_spans(spans: Column) -> Column:
        blocks_expr = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0
        )
        ends_expr = prefix_scan(spans["end"], F.greatest)
        return let(
            ends_expr,
            lambda ends: let(
                blocks_expr, lambda blocks: rebuild_text(spans, ends, blocks)
            ),
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("start", "end", "kind"))
        )

    return let(F.sort_array(F.transform(spans, to_sort_key)), mask_sorted_spans)
