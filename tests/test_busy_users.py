"""Tests that highly active users and large groups of duplicates get exact results without materializing all pairs."""

import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from tastemap.operators import components, joins, overlap, thresholds
from tastemap.operators.matrix import rated_cells
from tastemap.sources.tables import from_rows
from tests.support import assert_rows_equal, ratings_of, to_sorted_tuples


@pytest.fixture(scope="module")
def stars():
    """Return stars by business and user. Each business has up to four highly active raters and a few casual ones."""
    rng = random.Random(5)
    stars_by_item = {}
    for item_index in range(150):
        users = [f"busy{n}" for n in range(4) if rng.random() < 0.8]
        users += [
            f"casual{rng.randrange(70)}"
            for _ in range(rng.randint(0 if users else 1, 4))
        ]
        stars_by_item[f"b{item_index:03}"] = {
            user: rng.choice([2.0, 5.0]) for user in users
        }
    return stars_by_item


@pytest.fixture(scope="module")
def similarities(stars):
    raters = {item: set(users) for item, users in stars.items()}
    return {
        (a, b): len(raters[a] & raters[b]) / len(raters[a] | raters[b])
        for a, b in combinations(raters, 2)
    }


@pytest.fixture
def ratings(spark, stars, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_CASUAL_RATINGS", 20)
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    rows = [
        (user, item, rating)
        for item, users in stars.items()
        for user, rating in users.items()
    ]
    return ratings_of(
        spark, [*rows, *rows[:9], (None, "b001", 3.0), ("busy0", None, 3.0)]
    )


def test_threshold_sweep_counts_are_exact(ratings, similarities):
    pairs_by_pct = {
        pct: [pair for pair, score in similarities.items() if score >= pct / 100]
        for pct in (10, 25, 50, 100)
    }
    expected = [
        (pct, len(pairs), len(set().union(*pairs)))
        for pct, pairs in pairs_by_pct.items()
    ]
    assert_rows_equal(
        thresholds.threshold_sweep(rated_cells(ratings), list(pairs_by_pct)), expected
    )


def compute_neighbor_lists(stars, k):
    def compute_correlation(a, b):
        x, y = (
            [stars[item][user] for user in sorted(stars[a].keys() & stars[b].keys())]
            for item in (a, b)
        )
        is_defined = len(x) >= 3 and len(set(x)) > 1 and len(set(y)) > 1
        return round(statistics.correlation(x, y), 9) if is_defined else 0

    neighbors = []
    for item in stars:
        candidates = sorted(
            (-compute_correlation(item, other), other)
            for other in stars
            if other != item
        )
        neighbors += [
            (item, rank, other, -neg_corr)
            for rank, (neg_corr, other) in enumerate(candidates[:k], 1)
            if neg_corr < 0
        ]
    return neighbors


def test_counts_and_clusters_billions_of_duplicate_pairs_without_materializing_them(
    spark,
):
    n_duplicates = 100_000
    cells = spark.range(2 * n_duplicates).selectExpr(
        "string(id % 2) AS user_id", "string(id div 2) AS business_id"
    )
    assert to_sorted_tuples(thresholds.threshold_sweep(cells, [100])) == [
        (100, n_duplicates * (n_duplicates - 1) // 2, n_duplicates)
    ]
    clusters = (
        components.similar_item_clusters(cells)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert to_sorted_tuples(clusters) == [("0", n_duplicates, n_duplicates)]
