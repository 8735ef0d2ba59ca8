"""Evaluation of predicted ratings against ground-truth ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tastemap.functions.columns import (
    explode_records,
    is_finite,
    null_to_zero,
    floor_power_of_two,
)
from tastemap.functions.metrics import mae, rmse
from tastemap.names import CELL_KEYS, DEFAULT_STARS, ITEM, NEIGHBOR, USER
from tastemap.operators import item_cf
from tastemap.operators.blend import blended
from tastemap.operators.features import item_features
from tastemap.operators.item_cf import ItemCf
from tastemap.operators.joins import join_dimension
from tastemap.operators.ordering import top_k

# Absolute errors of this many stars or more fall into the last bucket.
MAX_ERROR_BUCKET = 4


def filter_labelled(requests: DataFrame) -> DataFrame:
    """Return the requests that have a finite ``stars`` label."""
    return requests.filter(is_finite("stars"))


def evaluate_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join predictions to their labels and return one row of ``n``, ``n_unanswered``, ``rmse`` and ``mae``.

    The join keys are user and business. Multiple predictions for the same pair are averaged first.
    """
    per_pair = predictions.groupBy(*CELL_KEYS).agg(
        avg("prediction").alias("prediction")
    )
    return join_dimension(filter_labelled(labels), per_pair, CELL_KEYS, "left").agg(
        count("prediction").alias("n"),
        count_if(col("prediction").isNull()).alias("n_unanswered"),
        rmse(_error()).alias("rmse"),
        mae(_error()).alias("mae"),
    )


def error_summary(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n``, ``n_weighted`` (rows that needed no fallback), ``rmse`` and ``mae`` per group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n"),
        count_if(col("branch") == "neighbors").alias("n_weighted"),
        rmse(_error()).alias("rmse"),
        mae(_error()).alias("mae"),
    )


def error_by_branch(predictions: DataFrame) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` per branch, plus an overall ``all`` row that is always present."""
    errors = predictions.select(
        explode(array("branch", lit("all"))).alias("branch"), _error().alias("error")
    )
    placeholder_row = predictions.sparkSession.range(1).select(
        lit("all"), lit(None).cast("double")
    )
    error = col("error")
    by_branch = errors.union(placeholder_row).groupBy("branch")
    return by_branch.agg(
        count(error).alias("n"), rmse(error).alias("rmse"), mae(error).alias("mae")
    )


def error_distribution(predictions: DataFrame, matrix: DataFrame) -> DataFrame:
    """Build a histogram of absolute errors in whole stars, per power-of-two bucket of user degree in ``matrix``."""
    history_sizes = (
        matrix.groupBy(USER)
        .count()
        .select(USER, floor_power_of_two("count").alias("min_history"))
    )
    error_bucket = floor(
        least(F.round(F.abs(_error()), 6), lit(MAX_ERROR_BUCKET))
    ).cast("int")
    counts = (
        join_dimension(predictions, history_sizes, [USER], "left")
        .groupBy(
            null_to_zero("min_history").alias("min_history"),
            error_bucket.alias("error_band"),
        )
        .agg(count("*").alias("n"))
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("min_history"))
    )


def compare_predictors(rows: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mae`` of each named ``predictor`` against ``stars`` in a single pass."""
    errors = {
        name: prediction - col("stars") for name, prediction in predictors.items()
    }
    return rows.agg(
        explode_records(
            {"predictor": name, "n": count("*"), "rmse": rmse(error), "mae": mae(error)}
            for name, error in errors.items()
        )
    )


def baseline_comparison(
    cf: ItemCf, requests: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Compare the errors of collaborative filtering, its blend with the profile's stars, and simple baselines."""
    mean = F.sum("total_stars") / F.sum("n_rows")
    rows = cf.predict(filter_labelled(requests))
    rows = join_dimension(
        rows,
        cf.histories.cells.groupBy(USER).agg(mean.alias("user_mean")),
        [USER],
        "left",
    )
    item_means = cf.histories.cells.groupBy(ITEM).agg(mean.alias("item_mean"))
    rows = join_dimension(
        rows, cf.histories.items.decode(item_means, ITEM), [ITEM], "left"
    )
    rows = join_dimension(
        rows,
        item_features(business_profiles).select(ITEM, "item_stars"),
        [ITEM],
        "left",
    )
    rows = rows.withColumn("global_mean", cf.histories.cells.agg(mean).scalar())
    rows = rows.fillna(
        DEFAULT_STARS, ["global_mean", "user_mean", "item_mean", "item_stars"]
    )
    predictors = {
        "constant": lit(DEFAULT_STARS),
        "global_mean": col("global_mean"),
        "user_mean": col("user_mean"),
        "item_mean": col("item_mean"),
        "item_profile": col("item_stars"),
        "item_cf": col("prediction"),
        "blend": blended(col("prediction"), col("item_stars")),
    }
    return compare_predictors(rows, predictors)


def parameter_sweep(
    cf: ItemCf,
    requests: DataFrame,
    ks: Sequence[int] = (1, 3, 5, 10, 20),
    min_commons: Sequence[int] = (1, 2, 5),
) -> DataFrame:
    """Compute the validation error for every combination of ``k``, ``min_common`` and ``on_no_overlap``.

    Weights are computed once and ranked once per ``min_common``; all other settings reuse that ranking.
    """
    requests = filter_labelled(requests).select(*CELL_KEYS, "stars")
    min_common_col = explode(lit(list(min_commons)))

    def aggregate_votes(neighbors: DataFrame, keys: list[str]) -> DataFrame:
        neighbors = neighbors.withColumn("min_common", min_common_col)
        neighbors = neighbors.withColumn("thin", col("n_common") < col("min_common"))
        ranked = top_k(
            neighbors,
            [*keys, "min_common", "thin"],
            [desc("weight"), NEIGHBOR],
            max(ks),
        )
        votes = struct(
            bool_or("thin").alias("any_thin"),
            *[
                item_cf.weighted_rating(~col("thin") & (col("rank") <= k)).alias(
                    f"top_{k}"
                )
                for k in ks
            ],
        )
        aggregated = ranked.groupBy(*keys, "min_common").agg(votes.alias("votes"))
        by_min_common = map_from_entries(collect_list(struct("min_common", "votes")))
        return aggregated.groupBy(keys).agg(by_min_common.alias("votes"))

    summary = cf.with_summary(requests, max(ks), aggregate_votes).withColumn(
        "min_common", min_common_col
    )
    summary = summary.withColumn("votes", try_element_at("votes", "min_common")).select(
        "*", "votes.*"
    )

    param_sets = [
        {"k": k, "on_no_overlap": policy}
        for k in ks
        for policy in (item_cf.USER_MEAN, item_cf.SKIP)
    ]
    per_param_set = explode_records(
        {
            **params,
            "weighted": col(f"top_{params['k']}"),
            "falls_back": col("any_thin")
            & lit(params["on_no_overlap"] == item_cf.USER_MEAN),
        }
        for params in param_sets
    )
    param_cols = ["k", "min_common", "on_no_overlap"]
    errors = error_summary(
        item_cf.with_prediction(summary.select("*", per_param_set)), *param_cols
    )
    grid = (
        requests.sparkSession.range(1)
        .select(explode_records(param_sets))
        .withColumn("min_common", min_common_col)
    )
    return (
        grid.join(errors, param_cols, "left").fillna(0, ["n", "n_weighted"]).drop("mae")
    )


def _error() -> Column:
    return col("prediction") - col("stars")
