"""Diagnostics for boosted-tree models: error metrics, feature importance and Shapley value explanations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tastemap.functions.columns import explode_records
from tastemap.functions.metrics import rmse
from tastemap.models.binning import LookupTables
from tastemap.models.boosting import BoostedTrees, TrainingSet, sum_lookup_tables
from tastemap.models.leaf_shapley import compute_leaf_contributions
from tastemap.operators.joins import join_dimension
from tastemap.operators.ordering import with_row_index
from tastemap.workspace import checkpoint


def learning_curve(
    model: BoostedTrees,
    training: TrainingSet,
    validation: DataFrame,
    cuts: Sequence[int],
) -> DataFrame:
    """Compute training and validation row counts and RMSE for each number of trees in ``cuts``, in a single pass."""
    columns = [*model.binning.columns, "label"]
    df = training.rows.select(*columns, lit(True).alias("is_training"))
    df = df.union(model.binning.apply(validation).select(*columns, lit(False)))
    df = model.with_predictions(df, {f"after_{n}": n for n in cuts})
    errors_df = df.select(
        "is_training",
        *[(col(f"after_{n}") - col("label")).alias(f"error_{n}") for n in cuts],
    )
    is_training = col("is_training")
    return errors_df.agg(
        explode_records(
            {
                "n_trees": n,
                "n_train": count_if(is_training),
                "n_validation": count_if(~is_training),
                "train_rmse": rmse(when(is_training, col(f"error_{n}"))),
                "validation_rmse": rmse(when(~is_training, col(f"error_{n}"))),
            }
            for n in cuts
        )
    )


def validation_error(model: BoostedTrees, validation: DataFrame) -> dict:
    """Return ``n_validation`` and ``validation_rmse`` for a model on rows that have its features and a ``label``."""
    rmse_expr = rmse(col("prediction") - col("label"))
    summary_df = model.score(validation).agg(
        count("*").alias("n_validation"), rmse_expr.alias("validation_rmse")
    )
    return summary_df.first().asDict()


def permutation_importance(
    model: BoostedTrees, validation: DataFrame, seed: int = 1234
) -> DataFrame:
    """Compute the increase in RMSE when each feature's values are randomly permuted across rows.

    Rows are ordered randomly, and each takes the previous row's value, with the first wrapping around to the last.
    This cyclic shift is a true permutation of the whole dataset and needs only a join on the row index.
    """
    features = model.binning.features
    hashed_df = validation.select(
        "line_no", *features, "label", xxhash64(lit(seed), "line_no").alias("draw")
    )
    indexed_df = checkpoint(with_row_index(hashed_df, ["draw", "line_no"], "position"))
    next_position = (col("position") + 1) % max(indexed_df.count(), 1)
    shifted_df = indexed_df.select(
        next_position.alias("position"), struct(*features).alias("donor")
    )
    variants = explode_records(
        {"shuffled": permuted_feature}
        | {
            name: col("donor")[name] if name == permuted_feature else col(name)
            for name in features
        }
        for permuted_feature in ("nothing", *features)
    )
    scored_df = model.score(
        indexed_df.join(shifted_df, "position").select("label", variants)
    )
    rmse_exprs = {
        permuted_feature: rmse(
            when(col("shuffled") == permuted_feature, col("prediction") - col("label"))
        )
        for permuted_feature in ("nothing", *features)
    }
    results = [
        struct(
            (rmse_exprs["nothing"] - rmse_exprs[name]).alias("order"),
            lit(name).alias("feature"),
            rmse_exprs[name].alias("shuffled_rmse"),
        )
        for name in features
    ]
    summary_df = scored_df.agg(
        count_if(col("shuffled") == "nothing").alias("n"),
        rmse_exprs["nothing"].alias("base_rmse"),
        sort_array(array(*results)).alias("results"),
    )
    return summary_df.select(
        "n", "base_rmse", posexplode("results").alias("place", "result")
    ).select(
        "result.feature",
        "n",
        "base_rmse",
        "result.shuffled_rmse",
        (col("result.shuffled_rmse") - col("base_rmse")).alias("importance"),
        (col("place") + 1).cast("long").alias("rank"),
    )


def explain(model: BoostedTrees, rows: DataFrame, background: TrainingSet) -> DataFrame:
    """Add ``base_value``, a ``<feature>_contribution`` column per feature, and their sum, ``prediction``.

    The base value is the mean prediction over the ``background`` rows, and the contributions are exact Shapley values
    relative to that background. They are additive across trees, so trees over the same features share a lookup table
    of contributions. Trees that are too wide for a lookup table get the same values leaf by leaf, which takes extra
    passes and requires ``rows`` to be a batch DataFrame.
    """
    if background.binning != model.binning:
        raise ValueError("the background must be binned like the model's training rows")
    tables = sum_lookup_tables(model.trees)
    base_value = model.base
    contributions = {f"{name}_contribution": {} for name in model.binning.features}
    for features, frequencies in _cell_frequencies(background, list(tables)).items():
        base_value += _marginal_expectation(
            tables[features], frequencies, known=()
        ).item()
        for axis, name in enumerate(features):
            contributions[f"{name}_contribution"][features] = _shapley_table(
                tables[features], frequencies, axis
            )
    explained_df = model.binning.with_sums(model.binning.apply(rows), contributions)
    if wide_trees := [tree for tree in model.trees if not tree.has_table]:
        mean, cells_df = compute_leaf_contributions(
            wide_trees, model.binning, explained_df, background
        )
        totals = {
            name: col(name) + col(f"_{feature}_part")
            for name, feature in zip(contributions, model.binning.features)
        }
        explained_df = join_dimension(
            explained_df, cells_df, model.binning.columns, "left"
        ).withColumns(totals)
        base_value += mean
    explained_df = explained_df.withColumn("base_value", lit(base_value))
    term_columns = ["base_value", *contributions]
    return explained_df.select(
        *rows.columns, *term_columns, sum(map(col, term_columns)).alias("prediction")
    )


def _cell_frequencies(
    training: TrainingSet, feature_sets: Sequence[tuple[str, ...]]
) -> LookupTables:
    """Compute the fraction of rows in each cell of each feature set's bin grid, in a single pass."""
    if not feature_sets:
        return {}
    cells = posexplode(
        array(*[expr(training.binning.cell(features)) for features in feature_sets])
    )
    counts = (
        training.rows.select(cells.alias("grid", "cell"))
        .groupBy("grid", "cell")
        .count()
        .toArrow()
        .to_pandas()
    )
    frequencies = [
        np.zeros(training.binning.grid(features)) for features in feature_sets
    ]
    for grid_index, cell_counts in counts.groupby("grid"):
        frequencies[grid_index].put(
            cell_counts["cell"], cell_counts["count"] / training.n_rows
        )
    return dict(zip(feature_sets, frequencies))


def _marginal_expectation(
    values: np.ndarray, frequencies: np.ndarray, known: tuple[int, ...]
) -> np.ndarray:
    """Return a lookup table's expected value with the ``known`` axes fixed, marginalizing the rest over the background."""
    unknown = tuple(axis for axis in range(values.ndim) if axis not in known)
    return (values * frequencies.sum(axis=known, keepdims=True)).sum(
        axis=unknown, keepdims=True
    )


def _shapley_table(
    values: np.ndarray, frequencies: np.ndarray, axis: int
) -> np.ndarray:
    other_axes = [other for other in range(values.ndim) if other != axis]
    table = np.zeros(values.shape)
    for size in range(values.ndim):
        for coalition in combinations(other_axes, size):
            gain = _marginal_expectation(
                values, frequencies, (*coalition, axis)
            ) - _marginal_expectation(values, frequencies, coalition)
            table += gain / (values.ndim * math.comb(values.ndim - 1, size))
    return table
