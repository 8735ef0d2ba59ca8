"""DataFrame and Column helpers for operators whose inputs may have arbitrary extra columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    from_json,
    lit,
    struct,
    transform,
)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``rows`` as top-level columns, replacing any with the same name.

    The struct is passed through ``explode`` so that downstream filters and projections don't each re-evaluate it.
    """
    temp_col = unique_column_name(rows, "record")
    exploded = rows.select("*", explode(array(struct_col)).alias(temp_col))
    return exploded.withColumns(
        {name: col(temp_col)[name] for name in exploded.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to ``lookup``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    temp_col = unique_column_name(rows, "facts")
    value_columns = [name for name in lookup.columns if name != key]
    joined = rows.join(
        lookup.select(struct("*").alias(temp_col)),
        col(key) == col(temp_col)[key],
        "left",
    )
    return joined.withColumns(
        {name: col(temp_col)[name] for name in value_columns}
    ).drop(temp_col)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array as a single node in the query plan."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def shift_left(value: Column | int, n_bits: Column) -> Column:
    """Shift a 64-bit value left by a per-row number of bits."""
    return call_function("shiftleft", lit(value).cast("long"), n_bits)
