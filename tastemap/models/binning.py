"""Discretize numeric features into a bounded number of bins."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, log1p, signum

from tastemap.functions.columns import (
    constant_array,
    finite_or_null,
    is_finite,
    null_to_zero,
)
from tastemap.operators.feature_stats import unpivot_features
from tastemap.operators.ordering import with_exclusive_prefix_sums
from tastemap.workspace import checkpoint

log = logging.getLogger(__name__)

# Log-scale histogram buckets are 0.1% wide, or 0.001 near zero. 1.5 million buckets cover the whole range of doubles.
BUCKET_WIDTH = 0.001
# Above this count, a bin could be narrower than a bucket, so edges are computed from exact quantiles instead.
MAX_BUCKETED_BINS = 256

# Maps a set of features to an array with one value per cell of their bin grid.
LookupTables = Mapping[tuple[str, ...], np.ndarray]


@dataclass(frozen=True)
class Binning:
    """Inclusive lower bin edges for each feature. Bin 0 is reserved for missing values."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str], max_bins: int) -> Binning:
        """Fit approximately equal-frequency bins, or one bin per value for low-cardinality features.

        A single pass builds a histogram with fixed buckets. Unlike a quantile sketch, the result doesn't depend on
        row order or partitioning. Above ``MAX_BUCKETED_BINS``, the distinct values are ranked instead.
        """
        values_df = unpivot_features(rows, features).where(is_finite("value"))
        summary, get_edges = _bucket_values(values_df), _bin_edges_from_buckets
        if max_bins > MAX_BUCKETED_BINS:
            summary, get_edges = (
                _compute_quantiles(values_df, max_bins - 1),
                _bin_edges_from_quantiles,
            )
        summary = summary.toArrow().to_pandas().sort_values("start")
        if missing := sorted(set(features) - set(summary["feature"])):
            log.warning(
                "no training row has a value for %s; are the profiles' keys as expected?",
                ", ".join(missing),
            )
        # A constant feature needs no edge, but Bucketizer requires at least one.
        return cls(
            {
                name: get_edges(summary[summary["feature"] == name], max_bins - 1)[1:]
                or [0.0]
                for name in features
            }
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in their original order."""
        return tuple(self.edges)

    @property
    def columns(self) -> list[str]:
        """The names of the bin columns added by :meth:`apply`."""
        return [f"{name}_bin" for name in self.edges]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a bin index column for each feature."""
        # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise put it below an edge at 0.0.
        value_columns = {
            f"{name}_value": finite_or_null(name).cast("double") + 0.0
            for name in self.edges
        }
        splits = [
            [float("-inf"), *edges, float("inf")] for edges in self.edges.values()
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(value_columns), outputCols=self.columns
        )
        bucketed_df = bucketizer.transform(rows.withColumns(value_columns))
        bin_columns = [
            null_to_zero(col(name) + 1).cast("int").alias(name) for name in self.columns
        ]
        return bucketed_df.select(*rows.columns, *bin_columns)

    def grid(self, features: Sequence[str]) -> tuple[int, ...]:
        """Return the shape of the bin grid for ``features``."""
        return tuple(len(self.edges[name]) + 2 for name in features)

    def upper_bounds(self, feature: str) -> np.ndarray:
        """Return the inclusive upper bound of each bin of ``feature``. The missing-value bin gets the minimum float."""
        return np.concatenate(
            [
                [np.finfo(float).min],
                np.nextafter([*self.edges[feature], np.inf], -np.inf),
            ]
        )

    def cell(self, features: Sequence[str]) -> str:
        """Return a SQL expression for a binned row's index in the flattened :meth:`grid` of ``features``."""
        shape = self.grid(features)
        return " + ".join(
            f"`{name}_bin` * {math.prod(shape[axis + 1 :])}"
            for axis, name in enumerate(features)
        )

    def with_sums(
        self, binned: DataFrame, sums: Mapping[str, LookupTables]
    ) -> DataFrame:
        """Add one column per key of ``sums``, holding the sum of each binned row's entries in that key's tables."""
        entries, offset, columns = [np.zeros(0)], 0, {}
        for name, tables in sums.items():
            terms = ["0D"]
            for features, table in tables.items():
                terms.append(f"get(_entries, {offset} + {self.cell(features)})")
                entries.append(table.ravel())
                offset += table.size
            columns[name] = expr(" + ".join(terms))
        all_entries = constant_array(binned.sparkSession, np.concatenate(entries))
        return (
            binned.withColumn("_entries", all_entries)
            .withColumns(columns)
            .drop("_entries")
        )


def _bucket_values(values_df: DataFrame) -> DataFrame:
    """Return the minimum value (``start``) and row count (``n``) per feature and histogram bucket."""
    bucket = signum("value") * ceil(log1p(F.abs("value")) / BUCKET_WIDTH)
    return values_df.groupBy("feature", bucket).agg(
        F.min("value").alias("start"), count("*").alias("n")
    )


def _bin_edges_from_buckets(classes: pd.DataFrame, n_bins: int) -> list[float]:
    starts = classes["start"]
    if len(classes) > n_bins:
        midpoint_quantile = (classes["n"].cumsum() - classes["n"] / 2) / classes[
            "n"
        ].sum()
        starts = starts.groupby(np.floor(midpoint_quantile * n_bins)).min()
    return starts.tolist()


def _compute_quantiles(values_df: DataFrame, n_bins: int) -> DataFrame:
    """Return each feature's ``n_bins``-quantile boundaries (``start``), both by row count and by distinct value."""
    counts = checkpoint(
        values_df.groupBy("feature", "value").agg(count("*").alias("n"))
    )
    ranked = with_exclusive_prefix_sums(
        counts, ["value"], {"rows_below": col("n"), "values_below": lit(1)}, ["feature"]
    )
    feature_totals = counts.groupBy("feature").agg(
        F.sum("n").alias("n_rows"), count("*").alias("n_values")
    )

    def is_boundary(prefix_sum: str, weight: str, total: str) -> Column:
        return expr(f"pmod(-{prefix_sum} * {n_bins}, {total}) < {weight} * {n_bins}")

    by_rows = is_boundary("rows_below", "n", "n_rows")
    by_values = is_boundary("values_below", "1", "n_values")
    boundaries = ranked.join(broadcast(feature_totals), "feature").where(
        by_rows | by_values
    )
    return boundaries.select(
        "feature", col("value").alias("start"), by_rows.alias("by_rows")
    )


def _bin_edges_from_quantiles(landmarks: pd.DataFrame, n_bins: int) -> list[float]:
    """Return equal-frequency edges. When a frequent value spans several quantiles, the unused bins go to rare values."""
    edges, candidates = (
        landmarks["start"][landmarks["by_rows"] == by_rows].tolist()
        for by_rows in (True, False)
    )
    n_extra = min(n_bins - len(edges), len(candidates))
    return sorted(
        edges + [candidates[i * len(candidates) // n_extra] for i in range(n_extra)]
    )
