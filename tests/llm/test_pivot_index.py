"""Test near-duplicate links against brute force, requiring high recall and no false positives."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from tastemap.llm import pivot_index
from tastemap.llm.pivot_index import link_near_duplicates
from tastemap.llm.pivots import PivotSettings, calibrate_settings, nearest_pivots
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    components,
    make_vectors,
    with_clashing_columns,
)


def make_vectors_at_cosine(rng, vectors, cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def collect_near_duplicate_links(spark, vectors, **settings):
    vectors_df = make_vectors(spark, list(enumerate(vectors.tolist())))
    return sorted(
        link_near_duplicates(vectors_df, settings=PivotSettings(**settings))
        .drop("embedding")
        .collect()
    )


@pytest.mark.parametrize("n_pivots", [None, 4096])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, n_pivots):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((500, 64))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals[:400], 0.9001),
            make_vectors_at_cosine(rng, originals[400:], 0.8999),
        ]
    )
    perturbed_rows = collect_near_duplicate_links(spark, vectors, n_pivots=n_pivots)[
        500:
    ]
    assert (
        sum(row.component_id == row.vec_id - 500 for row in perturbed_rows[:400])
        >= 0.97 * 400
    )
    assert all(row.n_links == 0 and row.kept for row in perturbed_rows[400:])


def add_shared_dimension(vectors):
    """Normalize vectors and append a constant dimension so unrelated pairs have a cosine similarity of 0.5."""
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        [(0, 0), (0, 1)],
        constant_values=1,
    )


def test_high_recall_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(4)
    originals = rng.standard_normal((1_000, 64))
    perturbed_rows = collect_near_duplicate_links(
        spark,
        add_shared_dimension(
            np.vstack([originals, make_vectors_at_cosine(rng, originals, 0.8002)])
        ),
    )[1_000:]
    assert (
        sum(row.component_id == row.vec_id - 1_000 for row in perturbed_rows)
        >= 0.97 * 1_000
    )


def test_candidate_pair_fraction_decreases_with_input_size_for_anisotropic_vectors():
    pair_fractions = []
    for n in (2_500, 10_000, 40_000):
        vectors = add_shared_dimension(
            np.random.default_rng(n).standard_normal((n, 64))
        )
        settings = calibrate_settings(
            vectors[:1024], 0.9, PivotSettings(n_pivots=16 * int(n**0.5))
        )
        bucket_sizes = np.bincount(
            nearest_pivots(vectors, settings)[:, : settings.n_listed].ravel()
        )
        pair_fractions.append((bucket_sizes * (bucket_sizes - 1)).sum() / (n * (n - 1)))
    assert pair_fractions[0] < 0.4 and pair_fractions[2] < min(
        pair_fractions[1], pair_fractions[0] / 2
    )


@pytest.mark.parametrize("max_bunches", [0, 1024])
def test_large_cluster_and_chain_match_brute_force(spark, monkeypatch, max_bunches):
    monkeypatch.setattr(pivot_index, "MAX_BUNCHES", max_bunches)
    monkeypatch.setattr(pivot_index, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(2)
    background = rng.standard_normal((150, 32))
    angles = np.arange(12) * 0.25
    cluster = make_vectors_at_cosine(rng, np.repeat(background[:1], 60, axis=0), 0.995)
    border = make_vectors_at_cosine(rng, np.repeat(background[:1], 3, axis=0), 0.97)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 30)]
    )
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, border, np.repeat(cluster[:2], 15, axis=0), chain]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = components(range(len(unit_vectors)), zip(*np.nonzero(adjacency)))
    assert list(map(tuple, collect_near_duplicate_links(spark, vectors))) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def verify_spy(tiles_df, *settings):
        side_counts_df = tiles_df.groupBy("pivot", "block_1", "block_2").agg(
            count_distinct("block").alias("n_sides")
        )
        compared_tile_counts.append(
            side_counts_df.filter("n_sides = 2 OR block_1 = block_2").count()
        )
        return original_verify(tiles_df, *settings)

    original_verify = pivot_index._verified
    compared_tile_counts = []
    monkeypatch.setattr(pivot_index, "_verified", verify_spy)
    rng = np.random.default_rng(3)
    rows = collect_near_duplicate_links(
        spark,
        make_vectors_at_cosine(
            rng, np.repeat(rng.standard_normal((1, 16)), 10_000, axis=0), 0.9999
        ),
    )
    assert {(row.n_links, row.component_id) for row in rows} == {(9_999, 0)}
    assert compared_tile_counts[0] < 20


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    result = link_near_duplicates(
        with_clashing_columns(make_vectors(spark, rows))
    ).collect()
    expected = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), None]] + [
        (i, 2, 20, i == 20) for i in (20, 20, 21, 22)
    ]
    actual = [(row.vec_id, row.n_links, row.component_id, row.kept) for row in result]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_clashing_columns_preserved(result)
    assert link_near_duplicates(make_vectors(spark, [])).collect() == []
