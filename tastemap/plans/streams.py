"""Streaming plans. Each job processes the data currently available in its feed and returns the final table.

Rerunning a job with the same ``output`` resumes it and processes only new files. With an ``interval`` such as
``"1 minute"``, the job keeps running and polls for new files at that trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.jobs.training import train_model
from tastemap.models.settings import QUICK_SETTINGS
from tastemap.models.store import RatingModel
from tastemap.operators.features import FeatureTables
from tastemap.plans import common_sql as sql
from tastemap.sources.tables import read_table, table_path
from tastemap.streaming import ratings as live
from tastemap.streaming import serving
from tastemap.streaming.live_hybrid import maintain_hybrid_predictions
from tastemap.streaming.runtime import read_feed
from tastemap.workspace import new_temp_path


def stream_land_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the rating feed into a table by day, deduplicating events and quarantining invalid ones."""
    output = output or new_temp_path(spark, "stream_land_ratings")
    return live.ingest_ratings(
        _read_table_stream(spark, data_dir), output, interval
    ).wait()


STREAM_LAND_RATINGS_SQL = f"WITH {sql.EVENTS_CTE} SELECT * FROM usable_events"


def stream_rating_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the feed into the stored rating matrix, keeping the latest rating per user-business pair."""
    output = output or new_temp_path(spark, "stream_rating_matrix")
    ratings = read_table(spark, data_dir, "ratings")
    return live.maintain_rating_matrix(
        _read_table_stream(spark, data_dir), ratings, output, interval
    ).wait()


STREAM_RATING_MATRIX_SQL = f"""
WITH {sql.MATRIX_CTE}, {sql.EVENTS_CTE}
SELECT user_id, business_id, stars, event_id
FROM (SELECT * FROM usable_events UNION ALL BY NAME SELECT * FROM matrix)
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""


def stream_user_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each active user's fallback mean rating as ratings arrive."""
    output = output or new_temp_path(spark, "stream_user_means")
    ratings = read_table(spark, data_dir, "ratings")
    return live.maintain_user_means(
        _read_table_stream(spark, data_dir), ratings, output, interval
    ).wait()


STREAM_USER_MEANS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.EVENTS_CTE}
SELECT user_id, count(event_id) AS n_new, count(*) AS n_ratings, avg(stars) AS mean_rating
FROM (SELECT * FROM usable_events UNION ALL BY NAME SELECT * FROM usable)
GROUP BY user_id HAVING n_new > 0
"""


def stream_item_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each business's rating count and mean stars over a 7-day sliding window."""
    output = output or new_temp_path(spark, "stream_item_activity")
    return live.maintain_item_activity(
        _read_table_stream(spark, data_dir), output, interval
    ).wait()


STREAM_ITEM_ACTIVITY_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT business_id, rated_on - age::INTEGER AS window_start, count(*) AS n_ratings, avg(stars) AS mean_stars
FROM usable_events, range(7) ages(age) GROUP BY ALL
"""


def stream_similar_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the table of similar business pairs, adding and retracting pairs as ratings arrive."""
    output = output or new_temp_path(spark, "stream_similar_items")
    ratings = read_table(spark, data_dir, "ratings")
    return live.maintain_similar_items(
        _read_table_stream(spark, data_dir), ratings, output, interval
    ).wait()


STREAM_SIMILAR_ITEMS_SQL = f"""
WITH {sql.CELLS_CTE},
later_cells AS (SELECT * FROM cells UNION SELECT user_id, business_id FROM rating_feed WHERE {sql.HAS_IDS}),
{sql.overlap_cte("later_cells")}
SELECT business_id_1, business_id_2, similarity
FROM overlap WHERE business_id_1 < business_id_2 AND similarity >= 0.5
"""


def stream_predict_item_cf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score streaming requests with item-based collaborative filtering over the stored ratings."""
    output = output or new_temp_path(spark, "stream_predict_item_cf")
    ratings = read_table(spark, data_dir, "ratings")
    return serving.serve_item_cf_predictions(
        _read_table_stream(spark, data_dir, "request_feed"), ratings, output, interval
    ).wait()


STREAM_PREDICT_ITEM_CF_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.item_cf_ctes("SELECT DISTINCT request_id, user_id, business_id, 0 AS part FROM request_feed")}
SELECT request_id, user_id, business_id, prediction, branch FROM predicted
"""


def stream_predict_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Train and save a model, then load it and score the requests as a stream."""
    output = output or new_temp_path(spark, "stream_predict_model")
    model = RatingModel.load(
        train_model(spark, data_dir, f"{output}/registry", settings=QUICK_SETTINGS)
    )
    requests = _read_table_stream(spark, data_dir, "score_requests").drop("stars")
    profiles = [
        read_table(spark, data_dir, name)
        for name in ("user_profiles", "business_profiles")
    ]
    return serving.serve_model_predictions(
        requests, model, *profiles, output, interval
    ).wait()


def stream_live_hybrid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a hybrid prediction for every requested pair, updating it as ratings arrive."""
    output = output or new_temp_path(spark, "stream_live_hybrid")
    model = RatingModel.load(
        train_model(spark, data_dir, f"{output}/registry", settings=QUICK_SETTINGS)
    )
    ratings = read_table(spark, data_dir, "ratings")
    profiles = [
        read_table(spark, data_dir, name)
        for name in ("user_profiles", "business_profiles")
    ]
    feeds = _read_table_stream(spark, data_dir, "request_feed"), _read_table_stream(
        spark, data_dir
    )
    features = FeatureTables.of(*profiles, model.as_of_year)
    return maintain_hybrid_predictions(
        *feeds, ratings, model, features, output, interval
    ).wait()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join streaming requests with the ratings that follow within a week, to label served predictions."""
    output = output or new_temp_path(spark, "stream_request_outcomes")
    requests = _read_table_stream(spark, data_dir, "request_feed")
    return serving.join_request_outcomes(
        requests, _read_table_stream(spark, data_dir), output, interval
    ).wait()


STREAM_REQUEST_OUTCOMES_SQL = f"""
WITH {sql.EVENTS_CTE}
SELECT request_id, event_id, user_id, business_id, stars,
    (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT * FROM request_feed) JOIN usable_events USING (user_id, business_id)
WHERE epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600000000
"""


def stream_daily_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the daily RMSE of collaborative filtering predictions against incoming ratings."""
    output = output or new_temp_path(spark, "stream_daily_error")
    ratings = read_table(spark, data_dir, "ratings")
    return serving.maintain_daily_error(
        _read_table_stream(spark, data_dir), ratings, output, interval
    ).wait()


STREAM_DAILY_ERROR_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.EVENTS_CTE}, {sql.item_cf_ctes("SELECT *, 0 AS part FROM usable_events")}
SELECT rated_on, count(*) AS n, count(*) FILTER (branch IN ('cold_user', 'cold_item')) AS n_cold,
    sqrt(avg((prediction - stars) ^ 2)) AS rmse
FROM predicted GROUP BY rated_on
"""


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str = "rating_feed"
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, table), table)
