"""Tests for MinHash, LSH banding and exact similarity search against hand-computed and brute-force results."""

import random
from itertools import combinations

import pytest

from tastemap.operators import jaccard
from tastemap.operators.matrix import rated_cells
from tastemap.plans import similarity
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_ratings_from_raters,
    run_sql,
    to_sorted_tuples,
)

RATERS_BY_ITEM = {"p": "1234", "q": "1234", "r": "12", "s": "125", "t": "9"}
HASH_COEFFICIENTS = [(1, 1), (3, 1), (2, 4), (5, 2)]


@pytest.fixture(scope="module")
def exact(sample_dir):
    return {
        (row[0], row[1]): row[-1]
        for row in to_sorted_tuples(
            run_sql(sample_dir, similarity.JACCARD_SIMILARITY_SQL)
        )
    }


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.7])
def test_prefix_filtering_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    raters = {
        f"b{n:03}": {f"u{int(rng.expovariate(0.2))}" for _ in range(rng.randint(1, 14))}
        for n in range(200)
    }
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(raters.items(), 2)
        if len(x & y) / len(x | y) >= threshold
    ]
    assert_rows_equal(
        jaccard.similar_pairs(
            rated_cells(create_ratings_from_raters(spark, raters)), threshold
        ),
        expected,
    )


def test_lsh_has_high_recall_and_returns_exact_similarities(spark, sample_dir, exact):
    actual = to_sorted_tuples(similarity.similar_items(spark, sample_dir))
    expected = {(*pair, score) for pair, score in exact.items() if score >= 0.5}
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert {row for row in expected if row[2] == 1} <= set(actual) <= expected


def test_approx_jaccard_is_within_tolerance(spark, sample_dir, exact):
    estimates = {
        (a, b): score
        for a, b, score in to_sorted_tuples(
            similarity.approx_jaccard(spark, sample_dir)
        )
    }
    assert all(score >= 0.5 for score in estimates.values())
    assert all(pair in estimates for pair, score in exact.items() if score >= 0.75)
    assert all(estimates[pair] == 1 for pair, score in exact.items() if score == 1)
    assert sum(
        abs(score - exact[pair]) <= 0.2 for pair, score in estimates.items()
    ) >= 0.95 * len(estimates)


def test_approx_top_k_recalls_high_similarity_neighbors(spark, sample_dir, exact):
    approx_top_k = to_sorted_tuples(
        similarity.approx_top_similar_items(spark, sample_dir)
    )
    assert all(
        score == exact[min(a, b), max(a, b)] and rank <= 10
        for a, b, rank, score in approx_top_k
    )
    exact_top_k = to_sorted_tuples(
        run_sql(sample_dir, similarity.TOP_SIMILAR_ITEMS_SQL)
    )
    expected_pairs = {
        (item, neighbor) for item, _, neighbor, _, score in exact_top_k if score >= 0.3
    }
    assert len(expected_pairs & {row[:2] for row in approx_top_k}) >= 0.9 * len(
        expected_pairs
    )


def test_approx_top_k_breaks_ties_between_identical_items_by_id(spark, odd_dir):
    approx_top_k = similarity.approx_top_similar_items(spark, odd_dir).filter(
        "similarity >= 0.7"
    )
    sql = f"""
        SELECT business_id, neighbor_id, rank, similarity
        FROM ({similarity.TOP_SIMILAR_ITEMS_SQL}) WHERE similarity >= 0.7
    """
    assert_matches_sql(approx_top_k, odd_dir, sql)
