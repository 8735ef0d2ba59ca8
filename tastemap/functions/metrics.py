"""Aggregate expressions for prediction errors and correlations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

from tastemap.functions.columns import clamp

# Round so that mathematically equal correlations tie instead of being ordered by floating-point noise.
WEIGHT_DECIMALS = 9


def rmse(error: Column) -> Column:
    """Compute the root mean squared error, or null for empty input."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error, or null for empty input."""
    return avg(F.abs(error))


def moment_aggregates(x: Column, y: Column) -> list[Column]:
    """Return the aggregates needed by :func:`pearson_weight`. Partial results can be merged."""
    return [
        count("*").alias("n_common"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y * y).alias("sum_yy"),
        F.sum(x * y).alias("sum_xy"),
        F.min(x).alias("min_x"),
        F.min(y).alias("min_y"),
        F.max(x).alias("max_x"),
        F.max(y).alias("max_y"),
    ]


def merged_moment_aggregates() -> list[Column]:
    """Return the aggregates that merge partial :func:`moment_aggregates` results into one row."""
    return [
        *[
            F.sum(name).alias(name)
            for name in ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
        ],
        *[F.min(name).alias(name) for name in ("min_x", "min_y")],
        *[F.max(name).alias(name) for name in ("max_x", "max_y")],
    ]


def pearson_weight() -> Column:
    """Compute the rounded Pearson correlation from :func:`moment_aggregates`, or 0 if either variable is constant.

    The sums are exact for whole- and half-star ratings. For other values, floating-point error can give a constant
    variable a nonzero variance, so constants are detected by comparing the minimum and maximum.
    """
    n = col("n_common")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    scaled_var_x = n * col("sum_xx") - sum_x * sum_x
    scaled_var_y = n * col("sum_yy") - sum_y * sum_y
    has_variance = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    correlation = try_divide(
        n * col("sum_xy") - sum_x * sum_y, sqrt(scaled_var_x) * sqrt(scaled_var_y)
    )
    correlation_or_zero = coalesce(nanvl(correlation, lit(0.0)), lit(0.0))
    return when(
        has_variance, F.round(clamp(correlation_or_zero, -1.0, 1.0), WEIGHT_DECIMALS)
    ).otherwise(0.0)
