"""Tests for individual regression trees against a brute-force recursive split search."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.models import trees
from tastemap.models.settings import BoostingSettings
from tastemap.models.trees import (
    LEAF,
    MIN_GAIN,
    GridHistogramProvider,
    grow_tree,
    build_histogram,
)

GRID_SHAPE = (5, 3, 6)


def grow_tree_from_bins(grid, bins, labels, params):
    histogram = build_histogram(np.ravel_multi_index(bins.T, grid), None, labels)
    return grow_tree(
        tuple("xyz"[: len(grid)]),
        grid,
        GridHistogramProvider(grid, histogram),
        replace(params, learning_rate=1),
    )


def brute_force_fit(bins, labels, params, depth=0):
    """Return each row's fitted value by evaluating every candidate split directly on the rows."""

    def soft_threshold_sum(node_labels):
        return np.sign(node_labels.sum()) * max(abs(node_labels.sum()) - params.l1, 0)

    def score_node(node_labels):
        return soft_threshold_sum(node_labels) ** 2 / (len(node_labels) + params.l2)

    best_gain, best_mask = MIN_GAIN, None
    for missing_right, axis, split_bin in product(
        (False, True), range(len(GRID_SHAPE)), range(max(GRID_SHAPE))
    ):
        right_mask = np.where(
            bins[:, axis] == 0, missing_right, bins[:, axis] > split_bin
        )
        if (
            depth < params.max_depth
            and min(right_mask.sum(), (~right_mask).sum()) >= params.min_leaf_rows
        ):
            gain = (
                score_node(labels[right_mask])
                + score_node(labels[~right_mask])
                - score_node(labels)
            )
            if gain > best_gain + 1e-12:
                best_gain, best_mask = gain, right_mask
    fitted = np.full(
        len(labels), soft_threshold_sum(labels) / (len(labels) + params.l2)
    )
    if best_mask is not None:
        for mask in (best_mask, ~best_mask):
            fitted[mask] = brute_force_fit(bins[mask], labels[mask], params, depth + 1)
    return fitted


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    max_depth=st.integers(1, 6),
    min_leaf_rows=st.integers(1, 30),
    l1=st.sampled_from([0.0, 0.3, 2.0]),
    l2=st.sampled_from([0.0, 7.5]),
)
def test_histogram_tree_matches_brute_force(seed, max_depth, min_leaf_rows, l1, l2):
    params = BoostingSettings(
        max_depth=max_depth, min_leaf_rows=min_leaf_rows, l1=l1, l2=l2
    )
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, GRID_SHAPE, size=(120, len(GRID_SHAPE)))
    labels = rng.normal(size=120) + np.sin(bins[:, 0]) * bins[:, 1]

    tree = grow_tree_from_bins(GRID_SHAPE, bins, labels, params)
    assert tree.predict(bins.T) == pytest.approx(brute_force_fit(bins, labels, params))
    assert np.array_equal(tree.table[tuple(bins.T)], tree.predict(bins.T))
    is_leaf = tree.nodes["axis"] == LEAF
    leaf_counts = np.bincount(tree.leaves(bins.T), minlength=len(tree.nodes))[is_leaf]
    assert (
        np.array_equal(leaf_counts, tree.nodes["n_rows"][is_leaf])
        and leaf_counts.min() >= min_leaf_rows
    )


def test_histogram_is_built_only_for_smaller_sibling():
    rng = np.random.default_rng(1)
    requested_leaves = []
    grid, labels = (40, 40), rng.normal(size=5_000)
    provider = GridHistogramProvider(
        grid, build_histogram(rng.integers(1_600, size=5_000), None, labels)
    )

    def spy_provider(tree, leaves):
        requested_leaves.append(leaves)
        return provider(tree, leaves)

    n_rows = grow_tree(
        ("x", "y"), grid, spy_provider, BoostingSettings(max_depth=7, min_leaf_rows=5)
    ).nodes["n_rows"]
    children = np.concatenate(requested_leaves[1:])
    siblings = children + np.where(children % 2, 1, -1)
    assert (
        len(requested_leaves) == 7
        and (n_rows[children] <= n_rows[siblings]).all()
        and not set(children) & set(siblings)
    )


def test_processing_levels_in_chunks_produces_same_tree(monkeypatch):
    rng = np.random.default_rng(2)
    grid = (30, 9, 20)
    params = BoostingSettings(max_depth=9, min_leaf_rows=4, l2=0)
    bins = rng.integers(0, grid, size=(3_000, 3))
    labels = np.rint(8 * rng.normal(size=3_000)) + bins.sum(axis=1)
    expected = grow_tree_from_bins(grid, bins, labels, params)
    monkeypatch.setattr(trees, "MAX_CELLS", 100)
    assert len(expected.nodes) > 300 and np.array_equal(
        grow_tree_from_bins(grid, bins, labels, params).nodes, expected.nodes
    )


def test_missing_values_are_routed_to_child_with_similar_labels():
    params = BoostingSettings(max_depth=1, min_leaf_rows=1, l1=0, l2=0)
    assert grow_tree_from_bins(
        (4,), np.arange(4)[:, None], np.array([5.0, 1.0, 1.0, 5.0]), params
    ).table.tolist() == [5, 1, 1, 5]


def test_tree_fitted_on_empty_input_predicts_zero():
    assert not grow_tree_from_bins(
        GRID_SHAPE, np.zeros((0, 3), dtype=int), np.zeros(0), BoostingSettings(l2=0)
    ).table.any()


def test_two_finely_binned_features_fit_in_histogram_regardless_of_row_count():
    assert trees.fits_in_histogram(
        (257, 21, 257), 10**9
    ) and not trees.fits_in_histogram((257, 257, 257), 10**9)
