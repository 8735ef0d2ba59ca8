"""Tests that backtesting and cross-validation shuffle individual ratings rather than rating pairs."""

from tastemap.operators import holdout
from tests.support import (
    create_random_ratings,
    track_shuffle_bytes,
    track_shuffle_rows,
    with_long_ids,
)


def test_backtest_does_not_shuffle_per_neighbor_rows(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=50, n_items=500, per_user=40)
    events = ratings.selectExpr(
        "*", "line_no AS event_id", "timestamp_seconds(line_no * 1000) AS rated_at"
    )
    with track_shuffle_rows(spark) as shuffle_rows:
        assert len(holdout.predict_week_by_week(ratings, events).collect()) == 2_000
    assert max(shuffle_rows) <= 3 * 2_000


def test_cross_validation_does_not_shuffle_per_neighbor_rows(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=50, n_items=500, per_user=40)
    with track_shuffle_rows(spark) as shuffle_rows:
        assert len(holdout.predict_out_of_fold(ratings).collect()) == 2_000
    assert max(shuffle_rows) <= 2 * 2_000


def test_cross_validation_shuffles_user_ids_only_for_encoding_and_decoding(
    spark, as_if_large
):
    ratings = with_long_ids(
        create_random_ratings(spark, n_users=1_000, n_items=50, per_user=1), "user_id"
    )
    with track_shuffle_bytes(spark) as shuffle_bytes:
        users = {row.user_id for row in holdout.predict_out_of_fold(ratings).collect()}
    assert users == {row.user_id for row in ratings.collect()}
    assert sum(shuffle_bytes) < 4 * 1_000 * 1_024
