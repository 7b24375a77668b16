"""Compute the Hilbert curve index of a grid cell as a column expression.

The curve visits the orthants of a cube in Gray-code order and recurses into each one, rotated and
reflected (Hamilton, 2006). These transforms are precomputed as a state transition table, so Spark
needs only one lookup per coordinate bit.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.llm.columns import let

# The table has 4**n * n entries, and with more dimensions per-file min/max ranges barely narrow.
MAX_DIMENSIONS = 5


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1


def _build_transition_table(dimensions: int) -> list[int]:
    """Build a table mapping ``state * orthants + orthant`` to ``next_state * orthants + digit``.

    A state encodes the corner where the curve enters a cube and the axis along which it exits.
    ``digit`` is the next digit of the Hilbert index.
    """
    orthants = 1 << dimensions

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (dimensions - shift)) % orthants

    transitions = [0] * (orthants * dimensions * orthants)
    for state in range(orthants * dimensions):
        entry, axis = divmod(state, dimensions)
        for digit in range(orthants):
            inner_entry = _gray_code((digit - 1) & ~1) if digit else 0
            inner_axis = _trailing_ones((digit - 1) | 1) if digit else 0
            next_entry = entry ^ rotate_left(inner_entry, axis + 1)
            next_state = next_entry * dimensions + (axis + inner_axis + 1) % dimensions
            orthant = entry ^ rotate_left(_gray_code(digit), axis + 1)
            transitions[state * orthants + orthant] = next_state * orthants + digit
    return transitions


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates each have ``bits`` bits."""
    dimensions = len(coords)
    orthants = 1 << len(coords)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= bits * dimensions <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions, and 63 bits in all"
        )
    transitions = F.expr(
        f"array({', '.join(map(str, _build_transition_table(dimensions)))})"
    )

    def encode_cell(cell: Column) -> Column:
        def apply_transition(acc: Column, bit: Column) -> Column:
            orthant = sum(
                F.getbit(cell[axis], bit) * (1 << axis) for axis in range(dimensions)
            )
            transition = transitions[acc["state"] * orthants + orthant]
            index = acc["index"] * orthants + transition % orthants
            return F.struct(
                F.shiftright(transition, dimensions).alias("state"),
                index.alias("index"),
            )

        initial = F.struct(
            F.lit(0).alias("state"), F.lit(0).cast("long").alias("index")
        )
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
        )["index"]

    return let(F.array(*coords), encode_cell)
