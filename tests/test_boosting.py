"""Tests for training, scoring, saving and explaining boosted trees."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tastemap.functions.metrics import rmse
from tastemap.models import diagnostics, residuals, row_state, trees
from tastemap.models.binning import Binning
from tastemap.models.boosting import BoostedTrees, TrainingSet
from tastemap.models.settings import BoostingSettings
from tastemap.operators.evaluation import filter_labelled
from tastemap.sources.tables import from_rows, read_table
from tastemap.workspace import checkpoint
from tests.support import to_sorted_tuples

# No row or feature subsampling, and no regularization.
UNREGULARIZED_SETTINGS = BoostingSettings(
    row_fraction=1, feature_fraction=1, min_leaf_rows=1, l1=0, l2=0
)


@pytest.fixture(scope="module")
def product_rows(spark):
    """Return rows labelled ``4 * x * y`` for binary features x and y; ``flat`` is a constant feature."""
    features_df = spark.range(400).selectExpr(
        "id AS line_no", "id % 2 AS x", "id div 2 % 2 AS y", "1 AS flat"
    )
    return features_df.withColumn("label", expr("4D * x * y"))


@pytest.fixture(scope="module")
def product_model(product_rows):
    training_set = TrainingSet.of(product_rows, features=["x", "y", "flat"])
    return BoostedTrees.fit(
        training_set, replace(UNREGULARIZED_SETTINGS, n_trees=1, learning_rate=1)
    )


def assert_same_trees(actual, expected):
    assert (actual.base, actual.binning) == (expected.base, expected.binning)
    assert all(
        np.array_equal(a.nodes, b.nodes) for a, b in zip(actual.trees, expected.trees)
    )


def test_each_tree_fits_residuals_of_previous_trees(product_rows, monkeypatch):
    monkeypatch.setattr(residuals, "_MOST_WAITING", 2)
    monkeypatch.setattr(row_state, "STEPS_PER_CHECKPOINT", 3)
    model = BoostedTrees.fit(
        TrainingSet.of(product_rows, features=["x", "y"]),
        replace(UNREGULARIZED_SETTINGS, n_trees=7, learning_rate=0.2),
    )
    assert model.n_trees == 7
    for row in model.score(product_rows).limit(4).collect():
        assert row.label - row.prediction == pytest.approx(
            (row.label - 1) * 0.8**7, abs=1e-4
        )


def test_binning_handles_missing_and_unseen_values(spark):
    binning = Binning.fit(spark.range(100).selectExpr("id AS x"), ["x"], max_bins=5)
    assert binning.edges == {"x": [25, 50, 75]}
    values = [
        (None,),
        (float("nan"),),
        (float("inf"),),
        (-9.0,),
        (24.9,),
        (25.0,),
        (1e9,),
    ]
    assert [
        row.x_bin
        for row in binning.apply(from_rows(spark, values, "x double")).collect()
    ] == [0, 0, 0, 1, 1, 2, 4]


def test_low_cardinality_feature_gets_one_bin_per_value_regardless_of_range(
    spark, caplog
):
    values = [-1e300, -2.0, 0.0, 4.01, 4.02, 1e300]
    binning = Binning.fit(
        from_rows(spark, [(x, None) for x in values], "x double, y double"),
        ["x", "y"],
        max_bins=8,
    )
    assert binning.edges == {"x": values[1:], "y": [0.0]}
    assert "no training row has a value for y" in caplog.text


@pytest.mark.parametrize("n_values", [1, 200, 256, 257, 5_000])
def test_fine_binning_uses_all_bins_for_narrow_skewed_distribution(spark, n_values):
    df = spark.range(15_000).selectExpr(
        f"1e6 + if(id < {n_values}, id, 0) / 8 AS x", "double(null) AS y"
    )
    edges = Binning.fit(df, ["x", "y"], max_bins=257).edges
    assert len(set(edges["x"])) == len(edges["x"]) == max(
        min(n_values, 256) - 1, 1
    ) and edges["y"] == [0.0]
    assert n_values == 1 or set(edges["x"]) <= {1e6 + n / 8 for n in range(1, n_values)}


def test_shapley_values_match_hand_computed_values(product_model, product_rows):
    background = TrainingSet.of(product_rows, features=["x", "y", "flat"])
    explained = diagnostics.explain(
        product_model, product_rows.filter("line_no < 4"), background
    ).orderBy("line_no")
    contributions = explained.select(
        "base_value", "x_contribution", "y_contribution", "flat_contribution"
    ).collect()
    expected = [
        (1, -0.5, -0.5, 0),
        (1, 0.5, -1.5, 0),
        (1, -1.5, 0.5, 0),
        (1, 1.5, 1.5, 0),
    ]
    assert np.array(contributions) == pytest.approx(np.array(expected))


def test_constant_feature_has_zero_permutation_importance(product_model, product_rows):
    *informative, constant = (
        diagnostics.permutation_importance(product_model, product_rows)
        .orderBy("rank")
        .collect()
    )
    assert (constant.feature, constant.importance, constant.rank, constant.n) == (
        "flat",
        0,
        3,
        400,
    )
    assert [row.importance for row in informative] == pytest.approx([2, 2], abs=0.3)
    assert informative[0].importance >= informative[1].importance
