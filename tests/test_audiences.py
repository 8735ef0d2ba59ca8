"""Tests for the shuffle cost of comparing rater sets."""

from tastemap.operators.audiences import RaterSets
from tastemap.sources.tables import from_rows
from tests.support import (
    assert_rows_equal,
    create_random_ratings,
    create_ratings_from_raters,
    track_shuffle_bytes,
)

SIZED_PAIRS_SCHEMA = (
    "business_id_1 string, business_id_2 string, n_users_1 long, n_users_2 long"
)


def test_count_common_shuffles_only_smaller_rater_set_per_pair(spark, as_if_large):
    ratings = create_random_ratings(spark, n_users=600, n_items=10, per_user=5)
    large_sets = {item: set() for item in ratings.toArrow()["business_id"].to_pylist()}
    for row in ratings.collect():
        large_sets[row.business_id].add(row.user_id)
    small_sets = {
        f"small{n}": {user}
        for n, user in enumerate(sorted(set().union(*large_sets.values()))[:100])
    }
    rater_sets = RaterSets.of(
        create_ratings_from_raters(spark, large_sets | small_sets)
    )
    expected = [
        (a, b, len(large_sets[a]), 1, len(large_sets[a] & small_sets[b]))
        for a in large_sets
        for b in small_sets
    ]
    with track_shuffle_bytes(spark) as shuffle_bytes:
        assert_rows_equal(
            rater_sets.count_common(
                from_rows(spark, [row[:4] for row in expected], SIZED_PAIRS_SCHEMA)
            ),
            expected,
        )
    assert max(shuffle_bytes) < 50 * 3_000
