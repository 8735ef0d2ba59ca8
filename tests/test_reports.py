"""Tests for the evaluation, ranking and drift reports against hand-computed results."""

from math import log2, sqrt

from pyspark.sql.functions import col, lit

from tastemap.operators import evaluation, feature_stats
from tastemap.operators.features import FEATURES
from tastemap.sources.tables import from_rows
from tests.support import assert_rows_equal, create_ratings_from_raters, ratings_of

RECOMMENDATIONS_SCHEMA = "user_id string, rank long, business_id string"


def predictions(spark):
    """Return sample predictions with errors of 0.5, -1.5, 0 and -6 stars."""
    rows = [
        ("a", "neighbors", 4.5, 4.0),
        ("a", "neighbors", 2.5, 4.0),
        ("new", "cold_user", 3.5, 3.5),
        ("b", "neighbors", -1.0, 5.0),
    ]
    return from_rows(
        spark, rows, "user_id string, branch string, prediction double, stars double"
    )


def test_errors_by_branch(spark):
    expected = [
        ("neighbors", 3, sqrt(38.5 / 3), 8 / 3),
        ("cold_user", 1, 0.0, 0.0),
        ("all", 4, sqrt(38.5 / 4), 2.0),
    ]
    assert_rows_equal(evaluation.error_by_branch(predictions(spark)), expected)


def test_error_distribution_by_history_length(spark):
    ratings = create_ratings_from_raters(spark, {"x": "ab", "y": "ab", "z": "a"})
    expected = [(0, 0, 1, 1.0), (2, 0, 1, 1 / 3), (2, 1, 1, 1 / 3), (2, 4, 1, 1 / 3)]
    assert_rows_equal(
        evaluation.error_distribution(predictions(spark), ratings), expected
    )


def test_compare_predictors(spark):
    comparison = evaluation.compare_predictors(
        predictions(spark), {"own": col("prediction"), "four": lit(4.0)}
    )
    assert_rows_equal(
        comparison,
        [("own", 4, sqrt(38.5 / 4), 2.0), ("four", 4, sqrt(1.25 / 4), 1.5 / 4)],
    )


def test_feature_drift(spark):
    """The empirical CDF at 2 is 3/4 for the training data and 1/3 for the scoring data."""

    def make_features(*values):
        first_feature_df = from_rows(
            spark, [(value,) for value in values], f"{FEATURES[0]} double"
        )
        return first_feature_df.withColumns(dict.fromkeys(FEATURES[1:], lit(1.0)))

    drift = feature_stats.feature_drift(
        make_features(1.0, 2.0, 2.0, 4.0, None), make_features(2.0, 3.0, 5.0)
    )
    assert_rows_equal(
        drift,
        [
            (FEATURES[0], 0.2, 0.0, 3 / 4 - 1 / 3),
            *[(name, 0.0, 0.0, 0.0) for name in FEATURES[1:]],
        ],
    )
