"""Batch jobs that predict star ratings from rating and request files.

Each job publishes a version with one row per request, including duplicates: as ``table`` with all columns, and
as ``csv`` in request order. Invalid ratings are quarantined under ``set_aside`` and counted in the report.
Jobs that train a model also report the number of missing values per feature in the training set.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tastemap.jobs.common import report, set_aside, store_predictions
from tastemap.models.boosting import BoostedTrees, TrainingSet
from tastemap.models.hybrid import with_both_predictions
from tastemap.models.settings import BoostingSettings
from tastemap.names import USER
from tastemap.operators.blend import ALPHA, blend_predictions
from tastemap.operators.features import AS_OF_YEAR, FeatureTables
from tastemap.operators.item_cf import CfSettings, ItemCf
from tastemap.operators.portions import split_into_chunks
from tastemap.operators.quality import rating_fault
from tastemap.sources.inputs import DataFolder, load_ratings, load_requests
from tastemap.sources.versions import Version, Writer, publish
from tastemap.workspace import release_checkpoint


def predict_item_cf(
    spark: SparkSession,
    ratings_path: str,
    requests_path: str,
    output: str,
    settings: CfSettings = CfSettings(),
) -> Version:
    """Score every request with item-based collaborative filtering."""

    def predict(ratings: DataFrame, requests: DataFrame) -> DataFrame:
        return ItemCf(ratings).predict(requests, settings)

    write = _make_predictions_writer(ratings_path, requests_path, predict, {})
    return publish(spark, output, [ratings_path, requests_path], settings, write)


def predict_model(
    spark: SparkSession,
    data_folder: DataFolder | str,
    requests_path: str,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    as_of_year: int = AS_OF_YEAR,
) -> Version:
    """Train boosted trees on the folder's ratings and profiles, then score every request."""
    data = DataFolder.of(spark, data_folder)
    metrics = {}

    def predict(ratings: DataFrame, requests: DataFrame) -> DataFrame:
        features = data.load_features(spark, as_of_year)
        model = _train(
            _build_training_set(features, ratings, settings, metrics), settings
        )
        return model.score(features.attach(requests)).select(
            *requests.columns, "prediction"
        )

    write = _make_predictions_writer(data.ratings, requests_path, predict, metrics)
    return publish(
        spark, output, [*data.paths, requests_path], (data, settings, as_of_year), write
    )


def predict_hybrid(
    spark: SparkSession,
    data_folder: DataFolder | str,
    requests_path: str,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    as_of_year: int = AS_OF_YEAR,
    cf_settings: CfSettings = CfSettings(),
    alpha: float = ALPHA,
) -> Version:
    """Score every request with a blend of collaborative filtering (``alpha``) and boosted trees (``1 - alpha``)."""
    data = DataFolder.of(spark, data_folder)
    metrics = {}

    def predict(ratings: DataFrame, requests: DataFrame) -> DataFrame:
        features = data.load_features(spark, as_of_year)
        # Both models start by shuffling the rating history, so build the training set before CF starts.
        training_set = _build_training_set(features, ratings, settings, metrics)
        scored = with_both_predictions(
            requests,
            ratings,
            features,
            lambda: _train(training_set, settings),
            cf_settings,
        )
        return blend_predictions(scored, alpha)

    write = _make_predictions_writer(data.ratings, requests_path, predict, metrics)
    return publish(
        spark,
        output,
        [*data.paths, requests_path],
        (data, settings, as_of_year, cf_settings, alpha),
        write,
    )


def _build_training_set(
    features: FeatureTables,
    ratings: DataFrame,
    settings: BoostingSettings,
    metrics: dict,
) -> TrainingSet:
    """Build the training set and record its row count and missing-value counts in ``metrics``."""
    chunks = [
        features.training_rows(chunk)
        for chunk in split_into_chunks(ratings, USER, ratings.count())
    ]
    training_set = TrainingSet.for_fitting(chunks, settings.max_bins)
    metrics.update(n_train=training_set.n_rows, n_missing=training_set.n_missing)
    return training_set


def _train(training_set: TrainingSet, settings: BoostingSettings) -> BoostedTrees:
    """Fit the model, then release the blocks checkpointed by :func:`_build_training_set`."""
    model = BoostedTrees.fit(training_set, settings)
    release_checkpoint(training_set.blocks)
    return model


def _make_predictions_writer(
    ratings_path: str,
    requests_path: str,
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    metrics: Mapping,
) -> Writer:
    """Return a writer that saves the predictions, the quarantined ratings and a report that includes ``metrics``."""

    def write(version: Version) -> None:
        spark = version.spark
        ratings = load_ratings(spark, ratings_path)
        requests = load_requests(spark, requests_path)
        report(
            version,
            metrics,
            n_predictions=lambda: store_predictions(
                version, lambda: predict(ratings, requests)
            ),
            set_aside=lambda: set_aside(version, ratings, rating_fault()),
        )

    return write
