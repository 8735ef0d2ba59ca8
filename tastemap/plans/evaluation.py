"""Queries that evaluate the prediction accuracy of collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import evaluation, holdout
from tastemap.operators.item_cf import ItemCf
from tastemap.plans import common_sql as sql
from tastemap.sources.tables import read_table

_LABELLED = "SELECT *, 0 AS part FROM score_requests WHERE isfinite(stars)"
_PREDICTED = f"{sql.MATRIX_CTE}, {sql.item_cf_ctes(_LABELLED)}"
_COUNTS = "count(stars) AS n, count(*) FILTER (branch = 'neighbors') AS n_weighted"
_RMSE = "sqrt(avg((prediction - stars) ^ 2)) AS rmse"
_MAE = "avg(abs(prediction - stars)) AS mae"


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE on the labelled requests, overall and per prediction branch."""
    return evaluation.error_by_branch(
        _load_item_cf(spark, data_dir).predict(_load_labelled_requests(spark, data_dir))
    )


RMSE_SQL = f"""
WITH {_PREDICTED}
SELECT branch, count(*) AS n, {_RMSE}, {_MAE} FROM predicted GROUP BY branch
UNION ALL SELECT 'all', count(*), {_RMSE}, {_MAE} FROM predicted
"""


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of absolute errors in one-star bins, grouped by user history size."""
    cf = _load_item_cf(spark, data_dir)
    return evaluation.error_distribution(
        cf.predict(_load_labelled_requests(spark, data_dir)), cf.histories.cells
    )


ERROR_DISTRIBUTION_SQL = f"""
WITH {_PREDICTED},
counts AS (
    SELECT coalesce({sql.size_class("n_rated")}, 0) AS min_history,
        least(floor(round(abs(prediction - stars), 6)), 4)::INTEGER AS error_band, count(*) AS n
    FROM predicted LEFT JOIN (SELECT user_id, count(*) AS n_rated FROM matrix GROUP BY user_id) USING (user_id)
    GROUP BY ALL
)
SELECT *, n::DOUBLE / sum(n) OVER (PARTITION BY min_history) AS share FROM counts
"""


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collaborative filtering and its blend with baseline predictors on the same labelled requests."""
    profiles = read_table(spark, data_dir, "business_profiles")
    return evaluation.baseline_comparison(
        _load_item_cf(spark, data_dir),
        _load_labelled_requests(spark, data_dir),
        profiles,
    )


BASELINE_COMPARISON_SQL = f"""
WITH {_PREDICTED}, {sql.LATEST_BUSINESSES_CTE},
guesses AS (
    SELECT p.stars, p.prediction AS item_cf, p.mean_rating AS user_mean, i.item_mean,
        if(isfinite(b.stars), b.stars, 3.5) AS item_profile
    FROM predicted p
    LEFT JOIN (SELECT business_id, avg(stars) AS item_mean FROM usable GROUP BY ALL) i USING (business_id)
    LEFT JOIN last_businesses b USING (business_id)
),
tried AS (
    SELECT predictor, stars, coalesce(CASE predictor
        WHEN 'global_mean' THEN (SELECT avg(stars) FROM usable)
        WHEN 'user_mean' THEN user_mean
        WHEN 'item_mean' THEN item_mean
        WHEN 'item_profile' THEN item_profile
        WHEN 'item_cf' THEN item_cf
        WHEN 'blend' THEN 0.1 * item_cf + 0.9 * item_profile END, 3.5) AS prediction
    FROM unnest(['constant', 'global_mean', 'user_mean', 'item_mean', 'item_profile', 'item_cf', 'blend'])
        predictors(predictor)
    LEFT JOIN guesses ON true
)
SELECT predictor, count(stars) AS n, {_RMSE}, {_MAE} FROM tried GROUP BY predictor
"""


def cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE over a grid of neighbour counts, minimum overlaps and no-overlap policies."""
    return evaluation.parameter_sweep(
        _load_item_cf(spark, data_dir), _load_labelled_requests(spark, data_dir)
    )


_GRID = "SELECT * FROM unnest([1, 3, 5, 10, 20]) a, unnest([1, 2, 5]) b, unnest(['user_mean', 'skip']) c"
CF_PARAMETER_SWEEP_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.item_cf_ctes(_LABELLED, settings=_GRID)}
SELECT k, min_common, on_no_overlap, {_COUNTS}, {_RMSE}
FROM settings LEFT JOIN predicted USING (k, min_common, on_no_overlap) GROUP BY ALL
"""


def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prediction error with five-fold cross-validation, using only the ratings table."""
    return evaluation.error_summary(
        holdout.predict_out_of_fold(read_table(spark, data_dir, "ratings")), "fold"
    )


_FOLDS = "SELECT user_id, business_id, stars, ((line_no % 5 + 5) % 5)::INTEGER AS part FROM matrix"
_OTHER_FOLDS = """SELECT user_id, business_id, stars, 0 AS seq, fold AS part
    FROM asked, range(5) folds(fold) WHERE fold <> asked.part"""
CF_CROSS_VALIDATION_SQL = f"""
WITH {sql.MATRIX_CTE}, {sql.item_cf_ctes(_FOLDS, _OTHER_FOLDS)}
SELECT part AS fold, {_COUNTS}, {_RMSE}, {_MAE} FROM predicted GROUP BY part
"""


def cf_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a weekly refresh by predicting each week's ratings from the history before that week."""
    ratings = read_table(spark, data_dir, "ratings")
    feed = read_table(spark, data_dir, "rating_feed")
    return evaluation.error_summary(
        holdout.predict_week_by_week(ratings, feed), "week_start"
    ).drop("mae")


_WEEKS = "SELECT *, date_trunc('week', rated_on)::DATE AS part FROM usable_events"
_EARLIER_WEEKS = """
    SELECT user_id, business_id, stars, [0, 0, line_no] AS seq, part
    FROM usable, (SELECT DISTINCT part FROM asked)
    UNION ALL
    SELECT user_id, business_id, stars, [1, epoch_us(rated_at), event_id], later.part
    FROM asked JOIN (SELECT DISTINCT part FROM asked) later ON asked.part < later.part"""
CF_WEEKLY_BACKTEST_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.EVENTS_CTE}, {sql.item_cf_ctes(_WEEKS, _EARLIER_WEEKS)}
SELECT part AS week_start, {_COUNTS}, {_RMSE} FROM predicted GROUP BY part
"""


def _load_item_cf(spark: SparkSession, data_dir: str) -> ItemCf:
    return ItemCf(read_table(spark, data_dir, "ratings"))


def _load_labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled(read_table(spark, data_dir, "score_requests"))
