"""Pack tokenized documents into training sequences with little padding.

The packing is planned for the whole table at once from a histogram of chunk lengths. The histogram
size is bounded by the sequence capacity, regardless of table size. Each chunk is then assigned a
sequence and offset based on its position among the chunks of the same length.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.names import unique_column_name
from tastegrid.llm.bin_slack import plan_bins
from tastegrid.llm.columns import let, int_div, with_struct_fields
from tastegrid.llm.tokens import ID_TYPE, token_count
from tastegrid.operators.numbering import number_rows
from tastegrid.session import create_small_df
from tastegrid.sources.scratch import materialize

_RUNS_TYPE = (
    "array<struct<first_place: long, first_sequence: long, offset: long, count: long>>"
)


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, ids_col: str = "ids"
) -> DataFrame:
    """Append ``end_id`` to each document's packed ids and split them into one row per chunk.

    Every chunk has ``capacity`` tokens except the first, which holds the remainder. ``ids_col`` is
    replaced by the chunk's ids. Adds or replaces ``piece`` (zero-based chunk index), ``start``
    (token offset in the document) and ``length`` (token count). A document with null or empty ids
    produces one chunk containing only the end id.
    """
    end_token = F.lit(np.array([end_id], ID_TYPE).tobytes())

    def split_tokens(tokens: Column) -> Column:
        def build_chunk(stop: Column, index: Column) -> Column:
            start = F.greatest(stop - capacity, F.lit(0))
            byte_offset, num_bytes = (
                (n * ID_TYPE.itemsize).cast("int") for n in (start, stop - start)
            )
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                (stop - start).alias("length"),
                F.substr(tokens, byte_offset + 1, num_bytes).alias(ids_col),
            )

        length = token_count(tokens)
        return F.transform(
            F.sequence((length - 1) % capacity + 1, length, F.lit(capacity)),
            build_chunk,
        )

    return with_struct_fields(
        docs,
        F.explode(
            let(F.coalesce(F.concat(ids_col, end_token), end_token), split_tokens)
        ),
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add or replace a zero-based ``sequence_id`` and the chunk's ``offset`` in that sequence.

    Chunks of equal ``length`` are assigned in ``key_cols`` order, nulls first, so the result does
    not depend on the partitioning. Duplicate rows are placed separately, and heavily skewed lengths
    are supported. Chunks with null or zero length are not assigned and get nulls.

    Raises:
        ValueError: if a length is negative or exceeds the capacity.
    """
    chunks = materialize(chunks, "pieces")
    is_invalid = ~F.col("length").between(0, capacity)
    counts = dict(
        chunks.groupBy(F.when(is_invalid, -1).otherwise(F.col("length")))
        .count()
        .collect()
    )
    if -1 in counts:
        raise ValueError(f"{counts[-1]} pieces have a length outside 0 to {capacity}")
    num_empty = counts.pop(None, 0) + counts.pop(0, 0)

    row_num_col, length_col, runs_col = (
        unique_column_name(chunks, name) for name in ("place", "planned", "runs")
    )
    placements = _plan_placements(counts, capacity, first_place=num_empty + 1)
    plan = create_small_df(
        chunks.sparkSession,
        [{length_col: length, runs_col: runs} for length, runs in placements.items()],
        f"{length_col} long, {runs_col} {_RUNS_TYPE}",
    )
    numbered = number_rows(chunks, ["length", *key_cols], row_num_col)
    joined = numbered.join(
        F.broadcast(plan), F.col("length") == F.col(length_col), "left"
    )
    matching_run = F.element_at(
        F.filter(runs_col, lambda run: run["first_place"] <= F.col(row_num_col)), -1
    )

    def compute_placement(run: Column) -> Column:
        index_in_run = F.col(row_num_col) - run["first_place"]
        sequence_id = run["first_sequence"] + int_div(index_in_run, run["count"])
        offset = run["offset"] + index_in_run % run["count"] * F.col("length")
        return F.struct(sequence_id.alias("sequence_id"), offset.alias("offset"))

    return with_struct_fields(joined, let(matching_run, compute_placement)).drop(
        row_num_col, length_col, runs_col
    )


def _plan_placements(
    counts: Mapping[int, int], capacity: int, first_place: int
) -> dict[int, list[dict]]:
    """Map each chunk length to its runs of row numbers, one run per packing pattern."""
    next_row_num = {}
    for length in sorted(counts):
        next_row_num[length] = first_place
        first_place += counts[length]

    runs, sequence_id = defaultdict(list), 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, count in pattern.items():
            row_num = next_row_num[length]
            runs[length].append(
                {
                    "first_place": row_num,
                    "first_sequence": sequence_id,
                    "offset": offset,
                    "count": count,
                }
            )
            next_row_num[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins
    return runs


def assemble_sequences(
    packed: DataFrame, ids_col: str = "ids", carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ids and chunk start ``offsets``.

    A data loader masks attention across those offsets. No group is larger than one sequence.

    Args:
        carried: chunk columns to keep, each as an array aligned with ``offsets``.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", ids_col, *carried)))
    concatenated = F.aggregate(
        chunks[ids_col], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        concatenated.alias(ids_col),
        chunks["offset"].alias("offsets"),
        *(chunks[name].alias(name) for name in carried),
    )
