"""K-way merge of sorted runs with a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs into one sorted stream, breaking ties by run order.

    Each internal node stores the run that lost the comparison at that node, so replacing the
    winner takes one comparison per level on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    if not num_runs:
        return

    def next_entry(run_index: int) -> tuple:
        """Return the run's next entry. Entries sort by item, then run, with exhausted runs last."""
        for item in iterators[run_index]:
            return False, item, run_index
        return True, None, run_index

    # Binary heap layout: node n has children 2n and 2n + 1, and the leaves come last.
    winners = [None] * num_runs + [
        next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_index = winners[1]
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner
