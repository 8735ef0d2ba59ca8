"""Tests for shuffle file cleanup and shuffle volume, especially with long ids."""

import time
from pathlib import Path

import pytest

from tastemap import workspace
from tastemap.jobs.pair_store import SimilarPairStore
from tastemap.names import PAIR_KEYS
from tastemap.operators import jaccard, joins
from tastemap.operators.evaluation import parameter_sweep
from tastemap.operators.item_cf import ItemCf, user_means_from_histories
from tastemap.plans import collaborative, evaluation, models, similarity
from tests.support import (
    assert_rows_equal,
    create_random_ratings,
    track_shuffle_bytes,
    track_shuffle_rows,
    with_long_ids,
    write_tables,
)

LAZY_QUERIES = [
    models.blend_weight_tuning,
    collaborative.top_neighbors,
    evaluation.rmse,
    collaborative.predict_item_cf_skip,
    collaborative.weighted_rating,
    models.bias_baseline,
]


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def get_remaining_shuffle_bytes(spark, existing_files):
    """Wait briefly for Spark's cleanup, then return the total size of shuffle files not in ``existing_files``."""
    time.sleep(1)
    return sum(
        path.stat().st_size
        for path in list_shuffle_files(spark) - existing_files
        if path.exists()
    )


@pytest.fixture(scope="module")
def long_history_dir(spark, tmp_path_factory):
    rows = [
        tuple(row)
        for row in create_random_ratings(
            spark, n_users=2_000, n_items=50, per_user=10
        ).collect()
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        {"ratings": rows, "score_requests": rows[:20]},
    )


def test_checkpoint_releases_upstream_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    counts = (
        spark.range(1_000)
        .repartition(3)
        .selectExpr("id % 2 AS parity")
        .groupBy("parity")
        .count()
    )
    checkpointed = workspace.checkpoint(counts)
    assert get_remaining_shuffle_bytes(spark, existing_files) == 0
    for df in (checkpointed, counts):
        assert_rows_equal(df, [(0, 500), (1, 500)])


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_result_does_not_retain_intermediate_shuffle_files(
    spark, as_if_large, long_history_dir, query
):
    existing_files = list_shuffle_files(spark)
    with track_shuffle_bytes(spark) as shuffle_bytes:
        query(spark, long_history_dir)
    assert get_remaining_shuffle_bytes(spark, existing_files) < sum(shuffle_bytes) / 5


def test_predict_shuffles_requested_business_ids_at_most_three_times(
    spark, as_if_large
):
    ratings = create_random_ratings(spark, n_users=200, n_items=20, per_user=5)
    requests = with_long_ids(
        ratings.withColumn("business_id", ratings.line_no.cast("string")), "business_id"
    )
    cf = ItemCf(ratings)
    with track_shuffle_bytes(spark) as shuffle_bytes:
        assert [row.branch for row in cf.predict(requests).collect()] == [
            "cold_item"
        ] * 1_000
    assert sum(shuffle_bytes) < 3.5 * 1_000 * 1_024


def test_parameter_sweep_does_not_shuffle_requests_per_setting(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=20, n_items=10, per_user=3)
    requests = workspace.checkpoint(ratings.crossJoin(spark.range(20)).drop("id"))
    with track_shuffle_rows(spark) as shuffle_rows:
        assert [
            row.n for row in parameter_sweep(ItemCf(ratings), requests).collect()
        ] == [1_200] * 30
    assert max(shuffle_rows) <= 1_200


def test_large_ratings_batch_is_compared_on_encoded_ids(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ratings = with_long_ids(
        create_random_ratings(spark, n_users=500, n_items=500, per_user=2), "user_id"
    )
    store = SimilarPairStore(
        spark, str(tmp_path), lambda: ratings.filter("line_no % 5 > 0")
    )
    with track_shuffle_bytes(spark) as shuffle_bytes:
        changes = store.add_ratings("batch", ratings.filter("line_no % 5 = 0"))
    assert {row.change_type for row in changes.collect()} == {
        "added",
        "removed",
        "changed",
    }
    assert_rows_equal(
        store.pairs.read(),
        jaccard.filter_similar(jaccard.compute_overlaps(ratings)).select(
            *PAIR_KEYS, "similarity"
        ),
    )
    assert sum(shuffle_bytes) < 4.5 * 1_000 * 1_024


def test_casual_user_means_require_no_shuffle(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=50, n_items=10, per_user=3)
    ratings = ratings.union(
        ratings.filter("stars > 3").selectExpr(
            "-line_no", "user_id", "business_id", "stars / 2"
        )
    )
    histories = ItemCf(ratings).histories
    with track_shuffle_rows(spark) as shuffle_rows:
        means = user_means_from_histories(histories).toArrow()
    assert_rows_equal(means, ratings.groupBy("user_id").avg("stars"))
    assert sum(shuffle_rows) == 0


def test_fallbacks_shuffle_each_user_mean_once(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=1_000, n_items=5, per_user=1)
    cf = ItemCf(ratings)
    with track_shuffle_rows(spark) as shuffle_rows:
        rows = cf.with_fallbacks(ratings.filter("line_no < 10")).collect()
    assert len(rows) == 10 and all(
        row.item_known and row.mean_rating == row.stars for row in rows
    )
    assert sum(shuffle_rows) < 1_100


def test_band_tuning_shuffles_business_ids_only_for_encoding(
    spark, as_if_large, tmp_path
):
    ratings = with_long_ids(
        create_random_ratings(spark, n_users=150, n_items=300, per_user=2),
        "business_id",
    ).collect()
    with track_shuffle_bytes(spark) as shuffle_bytes:
        tuning_results = similarity.lsh_band_tuning(
            spark, write_tables(tmp_path, {"ratings": ratings})
        ).collect()
    assert len(tuning_results) == 4 and all(
        0 < row.n_found <= row.n_true for row in tuning_results
    )
    assert sum(shuffle_bytes) < 12 * 300 * 1_024


def test_mutual_neighbors_are_deduplicated_before_decoding_ids(
    spark, as_if_large, tmp_path
):
    ratings = spark.range(1_000).selectExpr(
        "id", "string(id div 2)", "string(id) AS business_id", "4D"
    )
    data_dir = write_tables(
        tmp_path, {"ratings": with_long_ids(ratings, "business_id").collect()}
    )
    pairs = similarity.canonical_pairs(spark, data_dir)
    with track_shuffle_bytes(spark) as shuffle_bytes:
        assert [(row.similarity, row.is_mutual) for row in pairs.collect()] == [
            (1.0, True)
        ] * 500
    assert sum(shuffle_bytes) < 3 * 1_000 * 1_024
