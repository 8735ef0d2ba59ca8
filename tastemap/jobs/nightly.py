"""Nightly batch scoring of deliveries. Each stage commits its own version, so a restart skips completed stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tastemap.concurrency import run_concurrently
from tastemap.jobs.common import store_predictions
from tastemap.jobs.delivery import load_delivery
from tastemap.models.store import ModelRegistry, RatingModel
from tastemap.operators.features import FeatureTables
from tastemap.operators.item_cf import CfSettings, ItemCf
from tastemap.operators.matrix import filter_valid_ratings
from tastemap.sources import files, formats, tables
from tastemap.sources.inputs import DataFolder, load_ratings
from tastemap.sources.versions import Version, VersionedFolder


def merge_delivery_and_score(
    spark: SparkSession,
    ratings_path: str,
    delivered_ratings_path: str,
    delivered_requests_path: str,
    output: str,
    settings: CfSettings = CfSettings(),
    delivery_id: str | None = None,
) -> Version:
    """Append delivered ratings to the history, then score the delivered requests with collaborative filtering.

    The first run initializes the history from ``ratings_path``. Each delivery is appended exactly once (see
    :mod:`~tastemap.jobs.delivery`), and its rows are ordered after all existing rows.
    """
    history = VersionedFolder(spark, f"{output}/history")
    ratings, requests, _ = run_concurrently(
        spark,
        lambda: load_delivery(
            spark,
            delivered_ratings_path,
            formats.RATINGS,
            f"{output}/delivered_ratings",
            delivery_id,
        ),
        lambda: load_delivery(
            spark,
            delivered_requests_path,
            formats.REQUESTS,
            f"{output}/delivered_requests",
        ),
        lambda: history.add_once(
            "stored",
            lambda version: _append_ratings(version, load_ratings(spark, ratings_path)),
        ),
    )
    history.add_once(
        ratings.id, lambda version: _append_ratings(version, ratings.records)
    )

    def predict() -> DataFrame:
        cf = ItemCf(
            history.read_all(f"{tables.RATINGS_SCHEMA}, part_no int"),
            order=struct("part_no", "line_no"),
        )
        return cf.predict(requests.records, settings)

    def score(version: Version) -> None:
        version.write_json({"n_predictions": store_predictions(version, predict)})

    label = files.digest(history.latest().label, requests.id, settings)
    return VersionedFolder(spark, f"{output}/predictions").make_current(label, score)


def score_delivery(
    spark: SparkSession,
    registry_path: str,
    data_folder: DataFolder | str,
    delivered_requests_path: str,
    delivered_users_path: str,
    delivered_items_path: str,
    output: str,
) -> Version:
    """Score the delivered requests with the production model. Delivered profiles override the stored ones."""
    data = DataFolder.of(spark, data_folder)
    model_version = ModelRegistry(spark, registry_path).in_service()
    if model_version is None:
        raise FileNotFoundError(f"no model of {registry_path} is in service")
    requests, users, businesses = run_concurrently(
        spark,
        lambda: load_delivery(
            spark,
            delivered_requests_path,
            formats.REQUESTS,
            f"{output}/delivered_requests",
        ),
        lambda: load_delivery(
            spark, delivered_users_path, data.user_format, f"{output}/delivered_users"
        ),
        lambda: load_delivery(
            spark,
            delivered_items_path,
            formats.ITEM_PROFILES,
            f"{output}/delivered_businesses",
        ),
    )

    def score(version: Version) -> None:
        model = RatingModel.load(model_version)
        stored_features = FeatureTables.of(
            data.load_users(spark), data.load_businesses(spark), model.as_of_year
        )
        features = stored_features.updated_by(
            FeatureTables.of(users.records, businesses.records, model.as_of_year)
        )
        n_predictions = store_predictions(
            version, lambda: model.trees.score(features.attach(requests.records))
        )
        version.write_json(
            {"n_predictions": n_predictions, "model": model_version.path}
        )

    profiles_fingerprint = files.fingerprint(spark, [data.users, data.businesses])
    label = files.digest(
        model_version.path,
        data,
        profiles_fingerprint,
        requests.id,
        users.id,
        businesses.id,
    )
    return VersionedFolder(spark, f"{output}/predictions").make_current(label, score)


def _append_ratings(version: Version, ratings: DataFrame) -> None:
    version.write_table(
        filter_valid_ratings(ratings).withColumn("part_no", lit(version.number))
    )
