"""Tests for the peak disk usage of jobs."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import xxhash64

from tastemap import workspace
from tastemap.jobs import predict
from tastemap.models.boosting import TrainingSet
from tastemap.models.settings import BoostingSettings
from tastemap.operators import codes, fans, joins, overlap, portions
from tastemap.operators.histories import UserHistories
from tastemap.operators.item_cf import SKIP, CfSettings, ItemCf
from tastemap.operators.matrix import winning_ratings
from tastemap.plans import evaluation
from tastemap.sources.inputs import DataFolder
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_random_ratings,
    track_shuffle_bytes,
    with_long_ids,
    write_tables,
)
from tests.test_disk_use import list_shuffle_files


def get_total_file_size(paths):
    total = 0
    for path in paths:
        with suppress(FileNotFoundError):
            total += path.stat().st_size
    return total


def list_checkpoint_files(spark):
    return set(
        Path(urlparse(workspace.get_checkpoint_dir(spark)).path).glob("**/rdd-*/part-*")
    )


def count_new_checkpoints(spark, existing_files):
    return len({path.parent for path in list_checkpoint_files(spark) - existing_files})


def run_in_batches(spark, build_df, min_rows):
    """Run ``build_df`` and return its rows and the peak shuffle bytes on disk, sampled after each checkpoint."""
    df_class = type(spark.range(0))
    existing_files = list_shuffle_files(spark)
    shuffle_sizes = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_measure(df):
        checkpointed_df = original_checkpoint(df)
        shuffle_sizes.append(
            get_total_file_size(list_shuffle_files(spark) - existing_files)
        )
        return checkpointed_df

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(portions, "MIN_PORTION_ROWS", min_rows)
        monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_measure)
        return build_df().toArrow(), max(shuffle_sizes)


def assert_batching_halves_peak_disk(spark, build_df):
    (actual, batched_peak), (expected, unbatched_peak) = (
        run_in_batches(spark, build_df, min_rows) for min_rows in (1, 10**9)
    )
    assert actual.num_rows > 0
    assert_rows_equal(actual, expected)
    assert batched_peak < unbatched_peak / 2


def test_neighbor_weights_are_computed_in_batches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(fans, "PAIRS_PER_TASK", 4_000)
    ratings = create_random_ratings(spark, n_users=1_000, n_items=300, per_user=12)
    cf = ItemCf(ratings)
    assert_batching_halves_peak_disk(
        spark, lambda: cf.top_neighbors(ratings.filter("line_no % 20 = 0"))
    )


def test_user_histories_are_built_in_batches(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=1_000, n_items=50, per_user=12)

    def encode_and_decode_users():
        histories, user_codes = UserHistories.of(
            ratings, winning_ratings
        ).with_coded_users()
        return user_codes.decode(histories.cells, "user_id")

    assert_batching_halves_peak_disk(spark, encode_and_decode_users)


def test_batching_preserves_rmse_with_invalid_rows_and_hot_keys(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(portions, "MIN_PORTION_ROWS", 1)
    monkeypatch.setattr(overlap, "MAX_CASUAL_RATINGS", 20)
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    assert_matches_sql(evaluation.rmse(spark, odd_dir), odd_dir, evaluation.RMSE_SQL)


def test_predict_does_not_retain_copy_of_user_histories(spark):
    ratings = create_random_ratings(spark, n_users=100, n_items=3_000, per_user=150)
    initial_files = list_checkpoint_files(spark)
    cf = ItemCf(ratings)
    history_files = list_checkpoint_files(spark)
    predictions = cf.predict(
        ratings.filter("line_no % 150 = 0"), CfSettings(on_no_overlap=SKIP)
    )
    assert (
        get_total_file_size(list_checkpoint_files(spark) - history_files)
        < get_total_file_size(history_files - initial_files) / 5
    )
    assert len(predictions.collect()) == 100


def test_training_features_are_built_in_batches(spark, as_if_large, tmp_path):
    ratings = with_long_ids(
        create_random_ratings(spark, n_users=1_000, n_items=50, per_user=2), "user_id"
    ).collect()
    users = [
        (row.line_no, row.user_id, "", 1.0, "2020", row.stars)
        for row in ratings[:400:2]
    ]
    data_dir = write_tables(
        tmp_path,
        {"ratings": ratings, "score_requests": ratings[:20], "user_profiles": users},
    )
    requests_path = f"{data_dir}/score_requests.parquet"
    settings = BoostingSettings(2, min_leaf_rows=5, feature_fraction=1)

    def run_prediction():
        output_path = workspace.new_temp_path(spark, "predictions")
        return predict.predict_model(
            spark, data_dir, requests_path, output_path, settings
        ).read_table()

    assert_batching_halves_peak_disk(spark, run_prediction)


def test_training_set_for_fitting_retains_only_blocks_checkpoint(spark, empty_dir):
    ratings = create_random_ratings(spark, n_users=20, n_items=10, per_user=3)
    training_df = (
        DataFolder.of(spark, empty_dir).load_features(spark).training_rows(ratings)
    )
    existing_files = list_checkpoint_files(spark)
    training_set = TrainingSet.for_fitting(
        [training_df.filter("line_no < 25"), training_df.filter("line_no >= 25")]
    )
    assert count_new_checkpoints(spark, existing_files) == 1
    assert (
        training_set.n_rows
        == sum(len(block.hashes) // 8 for block in training_set.blocks.collect())
        == 60
    )


def test_encoding_shuffles_ratings_without_business_id(spark, as_if_large):
    ratings = with_long_ids(
        create_random_ratings(spark, n_users=1_000, n_items=400, per_user=10),
        "business_id",
    )
    with track_shuffle_bytes(spark) as bytes_per_stage:
        assert UserHistories.of(ratings).cells.count() == 10_000
    assert sum(bytes_per_stage) < 10_000 * 1_024 / 3


def test_business_id_hash_collisions_preserve_ratings(spark, monkeypatch):
    monkeypatch.setattr(codes, "_short_hash", lambda column: xxhash64(column) % 3)
    ratings = create_random_ratings(spark, n_users=20, n_items=10, per_user=3)
    histories = UserHistories.of(ratings, winning_ratings)
    assert_rows_equal(
        histories.items.decode(histories.cells, "business_id"), ratings.drop("line_no")
    )


def test_item_filter_applies_when_id_list_exceeds_broadcast_limit(spark, monkeypatch):
    histories = UserHistories.of(
        create_random_ratings(spark, n_users=1_000, n_items=1_000, per_user=3)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)
    target_items = spark.range(-1, 1_100, 3).selectExpr("int(id) AS business_id")
    assert_rows_equal(
        histories.fans(target_items.union(target_items)),
        histories.fans().filter("business_id_1 % 3 = 2"),
    )
