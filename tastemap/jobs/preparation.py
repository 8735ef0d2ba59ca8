"""Build the input files for the prediction jobs from historical ratings and the live feed."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count

from tastemap.jobs.common import report, set_aside
from tastemap.operators.features import get_latest_profiles
from tastemap.operators.ordering import latest_per_key
from tastemap.operators.quality import event_fault, rating_fault
from tastemap.operators.recency import HOLDOUT_PCT, TRAIN, VALIDATION, split_by_recency
from tastemap.sources import formats, sinks, tables
from tastemap.sources.inputs import DataFolder, load_ratings, load_rows
from tastemap.sources.versions import Version, publish


def prepare_data_folder(
    spark: SparkSession,
    data_folder: DataFolder | str,
    feed_path: str,
    output: str,
    holdout_pct: int = HOLDOUT_PCT,
) -> Version:
    """Merge the feed into the ratings, hold out each user's latest ratings, and publish the result as a data folder.

    The version contains ``ratings.csv``, ``user.json`` and ``business.json``, so its path can be passed to any
    prediction job, with its ``validation.csv`` as the requests. Its ``table`` contains both splits. Invalid rows are
    quarantined under ``set_aside`` and ``set_aside_events``, and counted in the report.
    """
    data = DataFolder.of(spark, data_folder)

    def write(version: Version) -> None:
        ratings = load_ratings(spark, data.ratings)
        feed = spark.read.schema(tables.SCHEMAS["rating_feed"]).parquet(feed_path)
        invalid_events = latest_per_key(
            feed.filter(event_fault().isNotNull()), ["event_id"], "received_at"
        )
        splits = version.write_table(split_by_recency(ratings, feed, holdout_pct))

        def write_split(split_name: str, file_name: str) -> int:
            split = splits.filter(col("split_name") == split_name)
            sinks.write_ratings(split, f"{version.path}/{file_name}")
            return split.count()

        def write_profiles(
            path: str, file_format: formats.JsonFormat, file_name: str
        ) -> int:
            profiles = (
                spark.read.parquet(path)
                if tables.is_parquet(path)
                else load_rows(spark, path, file_format)
            )
            value_columns = profiles.drop(file_format.key, "line_no").columns
            observation = Observation()
            latest = get_latest_profiles(profiles, file_format.key, *value_columns)
            latest.observe(observation, count("*").alias("n")).write.json(
                f"{version.path}/{file_name}"
            )
            return observation.get["n"]

        report(
            version,
            {"holdout_pct": holdout_pct},
            n_train=lambda: write_split(TRAIN, "ratings.csv"),
            n_validation=lambda: write_split(VALIDATION, "validation.csv"),
            n_users=lambda: write_profiles(data.users, data.user_format, "user.json"),
            n_businesses=lambda: write_profiles(
                data.businesses, formats.ITEM_PROFILES, "business.json"
            ),
            set_aside=lambda: set_aside(version, ratings, rating_fault()),
            set_aside_events=lambda: set_aside(
                version, invalid_events, event_fault(), "set_aside_events"
            ),
        )

    return publish(
        spark,
        output,
        [*data.paths, feed_path],
        ("prepare_data_folder", data, holdout_pct),
        write,
    )
