"""Tests that graph iterations shuffle node values without reshuffling the edges."""

import pytest
from tastemap.operators import joins
from tastemap.operators.graph import walk_rank
from tests.support import create_random_ratings, track_shuffle_rows


@pytest.mark.parametrize("iterate", [walk_rank])
def test_additional_iterations_do_not_shuffle_edges(
    spark, as_if_large, monkeypatch, iterate
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ratings = create_random_ratings(spark, n_users=300, n_items=30, per_user=20)
    shuffle_totals = []
    for iterations in (2, 4):
        with track_shuffle_rows(spark) as rows_per_stage:
            iterate(ratings, iterations)
        shuffle_totals.append(sum(rows_per_stage))
    assert shuffle_totals[1] - shuffle_totals[0] < 6_000 / 4
