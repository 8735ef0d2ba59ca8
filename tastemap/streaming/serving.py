"""Streaming jobs that serve predictions and monitor their accuracy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    unix_micros,
    unix_seconds,
)

from tastemap.functions.columns import has_ids, utc_date
from tastemap.models.store import RatingModel
from tastemap.names import CELL_KEYS
from tastemap.operators.features import FeatureTables, n_missing_features
from tastemap.operators.item_cf import COLD_START_BRANCHES, CfSettings
from tastemap.operators.matrix import filter_valid_events
from tastemap.sources import tables
from tastemap.sources.keyed_table import KeyedTable
from tastemap.sources.versions import VersionedFolder
from tastemap.streaming.runtime import LiveTable, append_to_table, for_each_batch
from tastemap.streaming.stored_cf import PrecomputedItemCf

MICROS_PER_SECOND = 1_000_000
_PREDICTIONS_SCHEMA = "request_id bigint, user_id string, business_id string, prediction double, branch string"
_DAILY_ERRORS_SCHEMA = (
    "rated_on date, n bigint, n_cold bigint, squared_error double, rmse double"
)


def serve_item_cf_predictions(
    requests: DataFrame,
    ratings: DataFrame,
    output: str,
    interval: str | None = None,
    settings: CfSettings = CfSettings(),
) -> LiveTable:
    """Append one collaborative filtering ``prediction`` and its ``branch`` per ``request_id``, using static ratings."""
    cf = PrecomputedItemCf(ratings, settings.k)
    predictions = VersionedFolder(requests.sparkSession, f"{output}/table")

    def write_predictions(batch_label: str, batch: DataFrame) -> None:
        predictions.add_once(
            batch_label,
            lambda version: version.write_table(cf.predict(batch, settings)),
        )

    unique_requests = requests.select("request_id", *CELL_KEYS).dropDuplicates(
        ["request_id"]
    )
    return LiveTable(
        [for_each_batch(unique_requests, write_predictions, output, interval)],
        lambda: predictions.read_all(_PREDICTIONS_SCHEMA),
    )


def serve_model_predictions(
    requests: DataFrame,
    model: RatingModel,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
    output: str,
    interval: str | None = None,
) -> LiveTable:
    """Append every request with ``n_missing_features`` and the ``prediction`` of a saved model."""
    features = FeatureTables.of(
        user_profiles, business_profiles, model.as_of_year
    ).checkpointed()
    scored = model.trees.score(features.attach(requests))
    predictions = scored.select(
        *requests.columns,
        n_missing_features().alias("n_missing_features"),
        "prediction",
    )
    return append_to_table(predictions, output, interval)


def join_request_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    hours: int = 168,
    n_salts: int = 4,
) -> LiveTable:
    """Join each request to the ratings for the same user and business up to ``hours`` later, and append the matches.

    Time is bucketed into periods of ``hours``, and the period is part of the join key. A request is therefore compared
    only with ratings in its own period and the next, however long its pair's history is. A pair's ratings are salted
    across ``n_salts`` keys, and its requests are replicated to each. Do not change either setting for an existing ``output``.
    """
    max_delay_micros = hours * 3600 * MICROS_PER_SECOND

    def time_bucket(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / (hours * 3600))

    valid_requests = requests.filter(
        has_ids() & col("requested_at").isNotNull()
    ).dropDuplicates(["request_id"])
    periods = explode(
        array(time_bucket("requested_at"), time_bucket("requested_at") + 1)
    )
    valid_requests = valid_requests.select(
        "request_id", *CELL_KEYS, "requested_at", periods.alias("period")
    )
    events = filter_valid_events(feed).select(
        "event_id",
        *CELL_KEYS,
        "stars",
        "rated_at",
        time_bucket("rated_at").alias("period"),
    )
    valid_requests = valid_requests.withColumn(
        "salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    events = events.withColumn("salt", pmod(F.hash("event_id"), lit(n_salts)))
    delay_micros = unix_micros("rated_at") - unix_micros("requested_at")
    matches = valid_requests.join(events, [*CELL_KEYS, "period", "salt"]).filter(
        delay_micros.between(0, max_delay_micros)
    )
    delay_seconds = floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds")
    outcomes = matches.select(
        "request_id", "event_id", *CELL_KEYS, "stars", delay_seconds
    )
    return append_to_table(outcomes, output, interval)


def maintain_daily_error(
    feed: DataFrame,
    ratings: DataFrame,
    output: str,
    interval: str | None = None,
    settings: CfSettings = CfSettings(),
) -> LiveTable:
    """Maintain the RMSE per UTC day of collaborative filtering over static ratings, evaluated on incoming events."""
    spark = feed.sparkSession
    cf = PrecomputedItemCf(ratings, settings.k)
    daily_errors = KeyedTable(spark, f"{output}/table", ["rated_on"])
    daily_errors.create(lambda: tables.from_rows(spark, [], _DAILY_ERRORS_SCHEMA))

    def upsert_errors(batch_label: str, events: DataFrame) -> None:
        errors = cf.predict(events, settings).select(
            utc_date("rated_at").alias("rated_on"),
            lit(1).alias("n"),
            col("branch").isin(*COLD_START_BRANCHES).cast("int").alias("n_cold"),
            ((col("prediction") - col("stars")) ** 2).alias("squared_error"),
        )
        sums = [F.sum(name).alias(name) for name in errors.columns[1:]]
        totals = (
            errors.unionByName(daily_errors.read().drop("rmse"))
            .groupBy("rated_on")
            .agg(*sums)
        )
        daily_errors.upsert(
            batch_label,
            totals.withColumn("rmse", sqrt(col("squared_error") / col("n"))),
        )

    query = for_each_batch(filter_valid_events(feed), upsert_errors, output, interval)
    return LiveTable([query], lambda: daily_errors.read().drop("squared_error"))
