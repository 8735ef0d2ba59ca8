"""Tests for item-based collaborative filtering on a rating history small enough to verify by hand."""

import pytest

from tastemap.operators import overlap
from tastemap.operators.item_cf import CfSettings, ItemCf
from tastemap.sources.tables import from_rows
from tastemap.streaming.stored_cf import PrecomputedItemCf
from tests.support import (
    assert_rows_equal,
    create_random_ratings,
    ratings_of,
    track_shuffle_rows,
)

USER_ITEM_SCHEMA = "user_id string, business_id string"

# Correlation with T: A and A2 1, B and B2 0.5, K 0 (constant), D -0.5, C -1. Z has no rater in common with T.
RATING_HISTORY = {
    "r1": "T=1 A=2 A2=1 B=1 B2=1 C=5 D=5 K=4",
    "r2": "T=3 A=3 A2=2 B=5 B2=5 C=3 D=1 K=4",
    "r3": "T=5 A=4 A2=3 B=3 B2=3 C=1 D=3 K=4",
    "signed": "A=5 B=2 C=5 D=1",
    "disjoint": "A=5 Z=1",
    "constant": "K=2",
    "contrary": "C=4",
    "only_target": "T=2",
    "tied": "A=5 A2=4 B=1 B2=5",
    "repeater": "A=1 A=5",
}


def history(spark):
    ratings = [
        (user, *rating.split("="))
        for user, text in RATING_HISTORY.items()
        for rating in text.split()
    ]
    return ratings_of(
        spark, [(user, item, float(stars)) for user, item, stars in ratings]
    )


@pytest.fixture(scope="module")
def cf(spark):
    return ItemCf(history(spark))


def assert_predictions(cf, expected, settings=CfSettings()):
    requests = from_rows(
        cf.matrix.sparkSession, [row[:2] for row in expected], USER_ITEM_SCHEMA
    )
    assert_rows_equal(cf.predict(requests, settings), expected)


def test_all_prediction_branches(cf):
    assert_predictions(
        cf,
        [
            ("signed", "T", 2.75, "neighbors"),
            ("signed", "T", 2.75, "neighbors"),
            ("contrary", "T", -4.0, "neighbors"),
            ("tied", "T", 3.8, "neighbors"),
            ("r1", "T", 1.4, "neighbors"),
            ("repeater", "T", 5.0, "neighbors"),
            ("disjoint", "T", 3.0, "no_overlap"),
            ("constant", "T", 3.5, "zero_weight"),
            ("only_target", "T", 3.5, "zero_weight"),
            ("signed", "new", 3.25, "cold_item"),
            ("repeater", None, 3.0, "cold_item"),
            ("nobody", "T", 3.5, "cold_user"),
            (None, "new", 3.5, "cold_user"),
        ],
    )


def test_skips_neighbors_without_overlap_and_clamps_predictions(cf):
    expected = [
        ("disjoint", "T", 5.0, "neighbors"),
        ("contrary", "T", 1.0, "neighbors"),
    ]
    assert_predictions(cf, expected, CfSettings(on_no_overlap="skip", clamp=(1.0, 5.0)))


def test_precomputed_cf_scores_batches_without_recomputing_pairs(
    spark, cf, monkeypatch
):
    precomputed = PrecomputedItemCf(history(spark))
    monkeypatch.delattr(overlap.RatersByActivity, "casual_pairs")
    monkeypatch.delattr(precomputed, "matrix")
    expected = [
        ("signed", "T", 2.75, "neighbors"),
        ("disjoint", "T", 3.0, "no_overlap"),
        (None, "T", 3.5, "cold_user"),
    ]
    assert_rows_equal(
        precomputed.predict(
            from_rows(spark, [row[:2] for row in expected], USER_ITEM_SCHEMA)
        ),
        expected,
    )


def test_highly_active_user_requests_are_not_joined_to_full_history(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_CASUAL_RATINGS", 10)
    ratings = ratings_of(spark, [("busy", f"b{n}", float(n % 2)) for n in range(300)])
    n_item_groups, k = 2, 3
    assert ItemCf(ratings).candidates(ratings, k).count() <= 300 * n_item_groups * (
        k + 1
    )


@pytest.mark.parametrize(
    "settings", [{"k": 0}, {"min_common": 0}, {"on_no_overlap": "guess"}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        CfSettings(**settings)


def test_predict_does_not_shuffle_per_neighbor_rows(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=50, n_items=500, per_user=40)
    with track_shuffle_rows(spark) as shuffle_rows:
        assert len(ItemCf(ratings).predict(ratings).collect()) == 2_000
    assert max(shuffle_rows) <= 2 * 2_000


def test_unrated_business_has_null_neighbor_weights(spark, cf):
    neighbors = cf.neighbors(
        from_rows(spark, [("contrary", "new"), ("contrary", "newer")], USER_ITEM_SCHEMA)
    )
    assert_rows_equal(
        neighbors, [("contrary", item, "C", 0, None, 4.0) for item in ("new", "newer")]
    )
