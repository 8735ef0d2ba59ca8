"""Small general-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    struct,
    trim,
    trunc,
    unix_seconds,
    when,
)

from tastemap.names import ITEM, USER

SECONDS_PER_DAY = 86_400


def has_ids() -> Column:
    """Check that both the user id and the business id are non-null."""
    return col(USER).isNotNull() & col(ITEM).isNotNull()


def is_finite(name: str) -> Column:
    """Check that the column is not null, NaN or infinite. The result is never null.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to a Parquet scan.
    """
    value = col(name)
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def floor_power_of_two(count: Column | str) -> Column:
    """Round a positive count down to a power of two, using exact integer arithmetic."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def clean_label(text: Column | str) -> Column:
    """Trim and lowercase a city or category label, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def explode_records(
    records: Iterable[Mapping[str, Column | str | int | float]],
) -> Column:
    """Explode each input row into one row per record, treating plain values as literals.

    In a global aggregation, this produces every report row even when the input is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def constant_array(spark: SparkSession, values: np.ndarray) -> Column:
    """Return a bounded-size array as a scalar subquery. Unlike a literal, this keeps the query plan small."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values)
    return spark.createDataFrame(pa.table({"values": list_array})).scalar()
