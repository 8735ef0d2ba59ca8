"""Tests for building a data folder and reading it as the prediction jobs do. All IDs and ratings are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from tastemap.jobs import predict, preparation
from tastemap.operators.recency import split_by_recency
from tastemap.sources import sinks
from tastemap.sources.inputs import DataFolder, load_ratings
from tastemap.sources.tables import SCHEMAS, from_rows, table_path
from tests.support import (
    assert_rows_equal,
    ratings_of,
    read_csv_parts,
    to_sorted_tuples,
)


def test_csv_round_trip_preserves_special_ids_and_finite_stars(spark, tmp_path):
    ids = [
        "",
        " padded\t",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "#1",
        "user_id",
        "back\\slash",
        "Zoë",
    ]
    stars = [
        1e-7,
        -2.5e9,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
        0.0,
        4.0,
        10.0,
        1 / 3e5,
        -1.0,
    ]
    rows = sorted(zip(ids, reversed(ids), stars))
    sinks.write_ratings(ratings_of(spark, rows), f"{tmp_path}/ratings.csv")
    assert [
        row[1:]
        for row in sorted(load_ratings(spark, f"{tmp_path}/ratings.csv").collect())
    ] == rows
    assert not any(
        "E" in row[2] for row in read_csv_parts(f"{tmp_path}/ratings.csv")[1]
    )


def test_recency_split_orders_events_after_stored_ratings_by_event_time(spark):
    def make_event(event_id, item, stars, day):
        return (
            event_id,
            "ann",
            item,
            stars,
            datetime(1969, 1, day, tzinfo=UTC),
            datetime(2025, 1, 9, tzinfo=UTC),
        )

    ratings = ratings_of(
        spark,
        [
            ("ann", "pub", 1.0),
            ("ann", "inn", 2.0),
            ("ann", "zoo", 3.0),
            ("bo", "pub", 4.0),
        ],
    )
    events = [
        make_event(9, "pub", 5.0, 1),
        make_event(1, "pub", 9.0, 2),
        make_event(2, "ark", 4.0, 2),
        make_event(2, "ark", 4.0, 2),
    ]
    feed = from_rows(spark, events, SCHEMAS["rating_feed"])
    expected = [
        ("ann", "ark", 4.0, 4, 1, "validation"),
        ("ann", "pub", 9.0, 4, 2, "validation"),
        ("ann", "zoo", 3.0, 4, 3, "train"),
        ("ann", "inn", 2.0, 4, 4, "train"),
        ("bo", "pub", 4.0, 1, 1, "train"),
    ]
    assert_rows_equal(split_by_recency(ratings, feed, holdout_pct=50), expected)
    with pytest.raises(ValueError, match="holdout_pct"):
        split_by_recency(ratings, feed, holdout_pct=100)


def test_empty_tables_produce_empty_data_folder(spark, empty_dir, tmp_path):
    version = preparation.prepare_data_folder(
        spark, empty_dir, table_path(empty_dir, "rating_feed"), str(tmp_path)
    )
    assert version.read_json()["n_users"] == 0
    assert load_ratings(spark, DataFolder.of(spark, version.path).ratings).isEmpty()
