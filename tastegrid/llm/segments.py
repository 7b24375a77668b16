"""Maximal-scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """A segment's first and last positive item, and the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(
    cumulative_scores: Iterable[tuple[float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    A segment is maximal if it scores higher than all its proper subsegments and is not contained
    in a longer segment with that property.

    Args:
        cumulative_scores: the running total before and after each item with a positive score.
            Segments begin and end on such items, so the others can be skipped.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting total, or -1.
    predecessors: list[int] = []
    for index, (before, after) in enumerate(cumulative_scores):
        current = Segment(index, index, before, after)
        prev = len(segments) - 1
        while True:
            while prev >= 0 and segments[prev].before >= current.before:
                prev = predecessors[prev]
            if prev < 0 or segments[prev].after >= after:
                break
            current = Segment(segments[prev].first, index, segments[prev].before, after)
            merge_start, prev = prev, predecessors[prev]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(current)
        predecessors.append(prev)
    return segments


@dataclass(frozen=True)
class ExtremeValues:
    """The null distribution of segment scores in clean text (Karlin and Altschul, 1990).

    A text of ``n`` tokens is expected to contain ``density * n * exp(-decay * s)`` segments that
    score ``s`` or more, which makes its maximum segment score Gumbel-distributed.
    """

    density: float
    decay: float

    @classmethod
    def fit(cls, n_segments: int, total_score: float, n_tokens: int) -> "ExtremeValues":
        """Estimate the distribution's parameters from the segments of clean texts.

        One pseudo-segment of score 1 smooths the decay towards 1, its value for exact log-odds.
        """
        return cls(
            (n_segments + 1) / (n_tokens + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the surprisal (negative log E-value) of a score in a clean text of this length."""
        return self.decay * score - F.log(n_tokens) - math.log(self.density)
