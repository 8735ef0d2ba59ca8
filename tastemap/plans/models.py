"""Queries for model training, tuning, scoring and explainability."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemap.jobs import nightly, predict, training
from tastemap.models import diagnostics
from tastemap.models.boosting import BoostedTrees, TrainingSet
from tastemap.models.factorization import FactorModel
from tastemap.models.hybrid import with_both_predictions
from tastemap.models.offsets import Offsets
from tastemap.models.responses import response_curves
from tastemap.models.settings import FINE_SETTINGS, QUICK_SETTINGS, BoostingSettings
from tastemap.operators import blend
from tastemap.operators.evaluation import compare_predictors, filter_labelled
from tastemap.operators.features import FEATURES, FeatureTables
from tastemap.operators.histories import UserHistories
from tastemap.operators.item_cf import ItemCf
from tastemap.operators.matrix import winning_ratings
from tastemap.plans import common_sql as sql
from tastemap.plans.collaborative import PREDICT_ITEM_CF_SQL
from tastemap.plans.features import feature_tables
from tastemap.sources.tables import read_table, table_path
from tastemap.workspace import checkpoint, new_temp_path


def predict_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train 350 boosted trees on the six profile features, predict every request, and write the CSV."""
    output = output or new_temp_path(spark, "predict_model")
    return predict.predict_model(
        spark, data_dir, table_path(data_dir, "score_requests"), output
    ).read_table()


def predict_hybrid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every request with a blend of 10% collaborative filtering and 90% boosted trees, and write the CSV."""
    output = output or new_temp_path(spark, "predict_hybrid")
    return predict.predict_hybrid(
        spark, data_dir, table_path(data_dir, "score_requests"), output
    ).read_table()


def hybrid_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate :func:`predict_hybrid` and its two component models on the labelled requests."""
    labels = filter_labelled(read_table(spark, data_dir, "score_requests")).select(
        "line_no", "stars"
    )
    predictors = {
        "item_cf": "cf_prediction",
        "model": "model_prediction",
        "hybrid": "prediction",
    }
    predictions = predict_hybrid(spark, data_dir, output).join(labels, "line_no")
    return compare_predictors(
        predictions, {name: predictions[column] for name, column in predictors.items()}
    )


def fit_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the full model, and return its learning curve."""
    output = output or new_temp_path(spark, "fit_rating_model")
    return training.train_model(
        spark, data_dir, output, table_path(data_dir, "score_requests")
    ).read_table()


def score_rating_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model trained on the stored tables, then score a raw delivery with it and write the CSV."""
    output = output or new_temp_path(spark, "score_rating_model")
    registry = f"{output}/registry"
    training.train_model(spark, data_dir, registry, settings=QUICK_SETTINGS)
    delivery_paths = [
        table_path(data_dir, name)
        for name in ("request_lines", "user_lines", "business_lines")
    ]
    return nightly.score_delivery(
        spark, registry, data_dir, *delivery_paths, output
    ).read_table()


def model_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth and leaf size by validation error, and save the best model."""
    output = output or new_temp_path(spark, "model_tuning")
    return training.tune_model(
        spark, data_dir, table_path(data_dir, "score_requests"), output
    ).read_table()


def cross_validate_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every rating out of fold, then refit and save the feature stages and model as one pipeline."""
    return training.cross_validate(
        spark, data_dir, output or new_temp_path(spark, "cross_validate_model")
    ).read_table()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with the newly arrived ratings, and promote the new model only if its validation error is lower."""
    feed_path = table_path(data_dir, "rating_feed")
    validation_path = table_path(data_dir, "score_requests")
    output = output or new_temp_path(spark, "retrain_and_promote")
    return training.retrain_and_promote(
        spark, data_dir, feed_path, validation_path, output
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance: the increase in validation error when each feature is shuffled."""
    features, training_set = _load_training_set(spark, data_dir)
    validation = features.with_label(
        filter_labelled(read_table(spark, data_dir, "score_requests"))
    )
    return diagnostics.permutation_importance(
        BoostedTrees.fit(training_set, QUICK_SETTINGS), validation
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each :func:`predict_model` prediction into a base value and six Shapley contributions."""
    features, training_set = _load_training_set(spark, data_dir)
    requests = features.attach(_load_requests(spark, data_dir))
    return diagnostics.explain(
        BoostedTrees.fit(training_set), requests, training_set
    ).drop(*FEATURES)


def feature_response_curves(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = FINE_SETTINGS
) -> DataFrame:
    """Compute a finely binned tree model's response at every value of each feature, alongside the observed ratings."""
    train_df = checkpoint(
        feature_tables(spark, data_dir).training_rows(
            read_table(spark, data_dir, "ratings")
        )
    )
    return response_curves(
        BoostedTrees.fit(TrainingSet.of(train_df, settings.max_bins), settings),
        train_df,
    )


def export_model_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees and export them as a table of nodes. The default settings match :func:`predict_model`."""
    output = output or new_temp_path(spark, "export_model_trees")
    return training.export_trees(spark, data_dir, output, settings).read_table()


def blend_weight_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hybrid's validation error for each collaborative filtering weight, in steps of 5%."""
    requests = filter_labelled(read_table(spark, data_dir, "score_requests"))
    ratings, (features, training_set) = read_table(
        spark, data_dir, "ratings"
    ), _load_training_set(spark, data_dir)
    fit_model = partial(BoostedTrees.fit, training_set, QUICK_SETTINGS)
    return blend.tune_blend(
        with_both_predictions(requests, ratings, features, fit_model)
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request as the global mean rating plus fitted user and business offsets (bias terms)."""
    offsets = Offsets.fit(
        UserHistories.of(read_table(spark, data_dir, "ratings"), winning_ratings)
    )
    return offsets.predict(_load_requests(spark, data_dir))


_ALTERNATIONS = ",".join(f"""
items_{step} AS (
    SELECT business_id, sum(stars - mu - coalesce(user_offset, 0)) / (10 + count(*)) AS item_offset
    FROM matrix LEFT JOIN users_{step - 1} USING (user_id), overall GROUP BY business_id
),
users_{step} AS (
    SELECT user_id, sum(stars - mu - item_offset) / (5 + count(*)) AS user_offset
    FROM matrix JOIN items_{step} USING (business_id), overall GROUP BY user_id
)""" for step in range(1, 11))
BIAS_BASELINE_SQL = f"""
WITH {sql.MATRIX_CTE},
overall AS (SELECT coalesce(avg(stars), 3.5) AS mu FROM matrix),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS user_offset FROM matrix),{_ALTERNATIONS}
SELECT line_no, user_id, business_id, mu + coalesce(user_offset, 0) + coalesce(item_offset, 0) AS prediction
FROM score_requests LEFT JOIN users_10 USING (user_id) LEFT JOIN items_10 USING (business_id), overall
"""


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend 10% collaborative filtering with 90% :func:`bias_baseline`, for datasets without profiles."""
    cf = ItemCf(read_table(spark, data_dir, "ratings"))
    predictions = cf.predict(_load_requests(spark, data_dir)).withColumnRenamed(
        "prediction", "cf_prediction"
    )
    predictions = Offsets.fit(cf.histories).predict(predictions.drop("branch"))
    return blend.blend_predictions(
        predictions.withColumnRenamed("prediction", "model_prediction")
    )


BLEND_PREDICTIONS_SQL = f"""
SELECT line_no, cf.user_id, cf.business_id, cf.prediction AS cf_prediction, model.prediction AS model_prediction,
    0.1 * cf.prediction + 0.9 * model.prediction AS prediction
FROM ({PREDICT_ITEM_CF_SQL}) cf JOIN ({BIAS_BASELINE_SQL}) model USING (line_no)
"""


def predict_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every request from offsets and latent factors, with the standard cold-start fallbacks."""
    return FactorModel.fit(read_table(spark, data_dir, "ratings")).predict(
        _load_requests(spark, data_dir)
    )


def _load_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureTables, TrainingSet]:
    features = feature_tables(spark, data_dir).checkpointed()
    return features, TrainingSet.of(
        features.training_rows(read_table(spark, data_dir, "ratings"))
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").drop("stars")
