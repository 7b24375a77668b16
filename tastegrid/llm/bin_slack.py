"""Bin packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Items of equal length are interchangeable, so the search works on counts per length and fills all
bins of one pattern at once. Its cost depends on the capacity and hardly on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_TOLERANCES = (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)


class BinPattern(NamedTuple):
    """A packing pattern: item counts by length (``items``) and how many ``bins`` use it."""

    items: dict[int, int]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return patterns that pack exactly the given item counts, for lengths 1 to ``capacity``.

    Strictly minimizing slack can exhaust the short items and leave medium ones that pack poorly.
    Unless the strict plan is provably optimal, plans that tolerate some slack are also tried, and
    one is chosen if it needs fewer bins.
    """
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans_by_bin_count = {}
    for tolerance in _TOLERANCES:
        plan = list(_fill_bins(counts, capacity, tolerance))
        plans_by_bin_count.setdefault(sum(pattern.bins for pattern in plan), plan)
        if lower_bound in plans_by_bin_count:
            break
    return plans_by_bin_count[min(plans_by_bin_count)]


def find_best_fill(
    counts: Mapping[int, int], capacity: int, tolerance: int = 0
) -> Counter:
    """Select items that fill ``capacity`` with minimum slack, or with slack within ``tolerance``.

    Ties favour longer items, saving the shortest ones to fill gaps in later bins.
    """
    lengths = sorted(
        (n for n, count in counts.items() if count and n <= capacity), reverse=True
    )

    # Subset-sum bitsets: bit s of reachable[i] is set if items of the i longest lengths can total s.
    reachable = [1]
    capacity_mask = (2 << capacity) - 1
    for length in lengths:
        sums = reachable[-1]
        available = min(counts[length], capacity // length)
        step = 1
        while available:
            num_items = min(step, available)
            sums |= (sums << (num_items * length)) & capacity_mask
            available, step = available - num_items, 2 * step
        reachable.append(sums)
        if sums >> max(capacity - tolerance, 1):
            break

    selected = Counter()
    remaining = reachable.pop().bit_length() - 1
    for length, longer_item_sums in reversed(list(zip(lengths, reachable))):
        while not (longer_item_sums >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _fill_bins(
    counts: Mapping[int, int], capacity: int, tolerance: int
) -> Iterator[BinPattern]:
    """Yield patterns by seeding each bin with the longest remaining item and filling the rest.

    The longest item has to be packed in any case. Each pattern is repeated while enough items
    remain, since it stays the best fill until then.
    """
    remaining = +Counter(counts)
    while remaining:
        longest = max(remaining)
        remaining[longest] -= 1
        items = Counter({longest: 1}) + find_best_fill(
            remaining, capacity - longest, tolerance
        )
        remaining[longest] += 1
        num_bins = min(remaining[length] // count for length, count in items.items())
        for length, count in items.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield BinPattern(dict(items), num_bins)
