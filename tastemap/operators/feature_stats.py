"""Summary statistics, drift metrics and quantiles of the model's features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from tastemap.functions.columns import explode_records, clamp, null_to_zero
from tastemap.operators.features import FEATURES
from tastemap.operators.joins import join_dimension
from tastemap.operators.ordering import with_exclusive_prefix_sums
from tastemap.workspace import checkpoint

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def unpivot_features(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value`` rows, keeping nulls."""
    return rows.select(
        explode_records(
            {"feature": name, "value": col(name).cast("double")} for name in features
        )
    )


def feature_summary(training: DataFrame) -> DataFrame:
    """Compute each feature's non-null and null counts, range, mean, stddev and correlation with ``label``."""
    return training.agg(explode_records(_summary_columns(name) for name in FEATURES))


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute each feature's null rate in both datasets and the exact Kolmogorov-Smirnov distance between them."""
    is_training = col("is_training")
    has_value = col("value").isNotNull()
    values = unpivot_features(training).withColumn("is_training", lit(True))
    values = values.unionByName(
        unpivot_features(scoring).withColumn("is_training", lit(False))
    )
    counts = checkpoint(
        values.groupBy("feature", "value").agg(
            count_if(is_training).alias("train"), count_if(~is_training).alias("score")
        )
    )
    datasets = ("train", "score")
    totals = counts.groupBy("feature").agg(
        *[F.sum(dataset).alias(f"{dataset}_rows") for dataset in datasets],
        *[
            null_to_zero(F.sum(when(has_value, col(dataset)))).alias(
                f"{dataset}_present"
            )
            for dataset in datasets
        ],
    )
    sum_cols = {f"{dataset}_below": col(dataset) for dataset in datasets}
    cumulative_counts = with_exclusive_prefix_sums(
        counts.filter(has_value), ["value"], sum_cols, groups=["feature"]
    )
    train_cdf, score_cdf = (
        try_divide(col(f"{dataset}_below") + col(dataset), f"{dataset}_present")
        for dataset in datasets
    )
    distances = (
        join_dimension(cumulative_counts, totals, ["feature"])
        .groupBy("feature")
        .agg(F.max(F.abs(train_cdf - score_cdf)).alias("ks_distance"))
    )
    null_rates = [
        (1 - try_divide(f"{dataset}_present", f"{dataset}_rows")).alias(
            f"{dataset}_missing_share"
        )
        for dataset in datasets
    ]
    feature_names = training.sparkSession.range(1).select(
        explode_records({"feature": name} for name in FEATURES)
    )
    report = feature_names.join(totals, "feature", "left").join(
        distances, "feature", "left"
    )
    return report.select("feature", *null_rates, "ks_distance")


def approx_quantiles(
    training: DataFrame, percentiles: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Estimate the quantiles of each feature that has a non-null value, using one mergeable sketch per feature."""
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    per_feature = (
        unpivot_features(training)
        .filter(col("value").isNotNull())
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            lit(list(percentiles)).alias("pct"),
            quantiles.alias("quantile"),
        )
    )
    rows = per_feature.select("feature", "n", inline(arrays_zip("pct", "quantile")))
    return rows.select("feature", "pct", "n", "quantile")


def _summary_columns(name: str) -> dict[str, Column | str]:
    value = col(name).cast("double")
    label = when(value.isNotNull(), col("label"))
    has_variance = F.min(value) < F.max(value)
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    correlation = when(has_variance & (F.min(label) < F.max(label)), correlation)
    return {
        "feature": name,
        "n_present": count(value),
        "n_missing": count_if(value.isNull()),
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean_value": avg(value),
        "stddev_value": when(has_variance, stddev_pop(value)).when(~has_variance, 0.0),
        "label_correlation": clamp(null_to_zero(correlation), -1.0, 1.0),
    }
