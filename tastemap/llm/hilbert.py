"""Compute the Hilbert curve index of a grid cell as a Spark expression.

The curve enters every subcube at one corner and leaves along one axis. That orientation is the state of a
small state machine, which reads one bit of each coordinate per level and emits the next bits of the index
(Hamilton, *Compact Hilbert indices*, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    getbit,
    lit,
    sequence,
    shiftright,
    struct,
)

from tastemap.llm.frames import let, literal_array

# The state machine has d * 4^d transitions, and no curve preserves locality beyond a few dimensions.
MAX_DIMENSIONS = 6


def hilbert_key(coordinates: Sequence[Column], n_bits: int) -> Column:
    """Return the zero-based Hilbert index of the cell at ``coordinates``, each in ``[0, 2^n_bits)``.

    Cells with consecutive indices share a face.
    """
    n_axes = len(coordinates)
    if not 1 <= n_axes <= MAX_DIMENSIONS or not 1 <= n_bits * n_axes <= 63:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions, and 1 to 63 bits in all"
        )
    transitions = literal_array(_build_transition_table(n_axes), "int")
    n_corners = 1 << n_axes

    def encode_cell(cell: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            corner = sum(
                getbit(cell[axis], level) * (1 << axis) for axis in range(n_axes)
            )
            return let(
                transitions[acc["state"] * n_corners + corner],
                lambda transition: _key_state_struct(
                    acc["key"] * n_corners + transition % n_corners,
                    shiftright(transition, n_axes),
                ),
            )

        levels = sequence(lit(n_bits - 1), lit(0), lit(-1))
        return aggregate(
            levels,
            _key_state_struct(lit(0), lit(0)),
            encode_level,
            lambda acc: acc["key"],
        )

    return let(
        array(*[coordinate.cast("long") for coordinate in coordinates]), encode_cell
    )


def _key_state_struct(key: Column, state: Column) -> Column:
    return struct(key.cast("long").alias("key"), state.alias("state"))


def _build_transition_table(n_axes: int) -> list[int]:
    """Map each (state, corner) pair to the next state, packed with the corner's index digit in the low bits."""
    n_corners = 1 << n_axes

    def gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (n_axes - shift)) % n_corners

    table = [0] * (n_axes * n_corners * n_corners)
    for axis, entry, digit in product(
        range(n_axes), range(n_corners), range(n_corners)
    ):
        corner = rotate_left(gray_code(digit), axis + 1) ^ entry
        next_entry = entry ^ rotate_left(gray_code(max(digit - 1, 0) & ~1), axis + 1)
        odd_digit = (digit - 1) | 1
        n_trailing_ones = (odd_digit ^ (odd_digit + 1)).bit_length() - 1 if digit else 0
        next_axis = (axis + n_trailing_ones + 1) % n_axes
        state = axis * n_corners + entry
        next_state = next_axis * n_corners + next_entry
        table[state * n_corners + corner] = next_state * n_corners + digit
    return table
