"""Tests that per-leaf Shapley values are exact for trees too large for a lookup table."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tastemap.models import diagnostics, leaf_shapley, trees
from tastemap.models.boosting import BoostedTrees, TrainingSet
from tastemap.models.settings import BoostingSettings
from tastemap.workspace import checkpoint

FEATURE_NAMES = ["a", "b", "c", "d", "flat"]
CONTRIBUTION_COLUMNS = [
    "base_value",
    *[f"{name}_contribution" for name in FEATURE_NAMES],
]
SETTINGS = BoostingSettings(
    n_trees=4,
    max_depth=6,
    learning_rate=0.5,
    min_leaf_rows=5,
    feature_fraction=1,
    max_bins=99,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return labelled rows with interacting features and some nulls. A third of the rows have identical features."""
    feature_exprs = [
        f"nullif(pmod(hash(greatest(id, 200), '{name}'), 60), 0) AS {name}"
        for name in "abc"
    ]
    df = spark.range(600).selectExpr(
        "id AS line_no", *feature_exprs, "if(id > 400, id % 7, null) AS d", "1 AS flat"
    )
    return checkpoint(
        df.withColumn(
            "label", expr("nvl(a * b / 500, 9) + nvl(d, 8) * if(c > 30, 1D, -1D)")
        )
    )


@pytest.fixture(scope="module")
def background(rows):
    return TrainingSet.of(rows, SETTINGS.max_bins, FEATURE_NAMES)


@pytest.fixture(scope="module")
def model(background):
    return BoostedTrees.fit(background, SETTINGS)


def collect_contributions(model, rows, background):
    return np.array(
        diagnostics.explain(model, rows, background)
        .orderBy("line_no")
        .select(CONTRIBUTION_COLUMNS)
        .collect()
    )


def brute_force_shapley(model, row_bins, background_bins):
    """Return the base value and each feature's Shapley value, computed by enumerating all coalitions."""

    def evaluate_coalition(coalition):
        masked_bins = np.where(
            np.array(coalition)[:, None], row_bins[:, None], background_bins.T
        )
        return (
            model.base
            + sum(
                tree.predict(np.ascontiguousarray(masked_bins)) for tree in model.trees
            ).mean()
        )

    n = len(row_bins)
    values = {
        coalition: evaluate_coalition(coalition)
        for coalition in product([False, True], repeat=len(row_bins))
    }
    contributions = [
        sum(
            (values[(*coalition[:i], True, *coalition[i + 1 :])] - value)
            / (n * math.comb(n - 1, sum(coalition)))
            for coalition, value in values.items()
            if not coalition[i]
        )
        for i in range(n)
    ]
    return [values[(False,) * n], *contributions]


def test_leaf_shapley_matches_brute_force(model, rows, background, monkeypatch):
    monkeypatch.setattr(leaf_shapley, "MAX_PATTERNS", 2_000)
    monkeypatch.setattr(leaf_shapley, "_PAIRS_AT_ONCE", 300)
    assert not any(tree.has_table for tree in model.trees)
    sample = rows.filter("line_no % 20 = 0 OR a IS NULL OR c IS NULL").union(
        rows.filter("line_no = 500")
    )
    sample_bins = np.array(
        model.binning.apply(sample)
        .orderBy("line_no")
        .select(model.binning.columns)
        .collect()
    )
    background_bins = np.array(background.rows.select(model.binning.columns).collect())
    contributions = collect_contributions(model, sample, background)
    assert contributions == pytest.approx(
        np.array(
            [brute_force_shapley(model, row, background_bins) for row in sample_bins]
        ),
        abs=1e-10,
    )
    assert (contributions[:, -1] == 0).all() and (
        np.abs(contributions[:, 1:-1]).max(axis=0) > 0.1
    ).all()


def test_mixing_lookup_table_and_per_leaf_methods_preserves_contributions(
    rows, background, monkeypatch
):
    model = BoostedTrees.fit(
        background, replace(SETTINGS, n_trees=6, feature_fraction=0.6)
    )
    assert all(tree.has_table for tree in model.trees)
    table_contributions = collect_contributions(model, rows, background)
    monkeypatch.setattr(
        trees, "MAX_CELLS", min(math.prod(tree.grid) for tree in model.trees)
    )
    assert {tree.has_table for tree in model.trees} == {False, True}
    assert collect_contributions(model, rows, background) == pytest.approx(
        table_contributions, abs=1e-10
    )


def test_explain_handles_empty_input(model, rows, background):
    assert not len(collect_contributions(model, rows.filter("line_no < 0"), background))


def test_rejects_background_with_mismatched_binning(model, rows):
    with pytest.raises(ValueError, match="binned like"):
        diagnostics.explain(model, rows, TrainingSet.of(rows, 8, FEATURE_NAMES))


def test_rejects_tree_with_too_many_features(model, rows, background, monkeypatch):
    monkeypatch.setattr(leaf_shapley, "MAX_TREE_FEATURES", 4)
    with pytest.raises(ValueError, match="at most 4 features"):
        diagnostics.explain(model, rows, background)
