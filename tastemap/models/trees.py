"""Regression trees over binned features, grown level by level from histograms.

Under squared error, a split depends only on the node's row count and residual sum in each bin of each feature.
Leaf values are regularized, and each split learns a default direction for missing values, as in Chen and
Guestrin (KDD 2016).

Only the smaller sibling's histogram is computed from the data; the other is derived by histogram subtraction from the
parent (Ke et al., NeurIPS 2017). The sums are exact, so this does not affect the splits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from tastemap.models.settings import BoostingSettings
from tastemap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A split must reduce the regularized squared error by more than this.
MIN_GAIN = 1e-6

# Approximate cell limit for lookup tables and per-level histograms. Larger trees take more passes for the same result.
MAX_CELLS = 2**18

# Histograms are sparse and are discarded after each tree, so their grid may exceed MAX_CELLS by this factor.
_HISTOGRAM_SLACK = 8

# Above this ratio of slots to entries, aggregate by sorting instead of using a dense array.
_DENSE_SLOTS_PER_ENTRY = 24

LEAF = -1
NODE = np.dtype(
    [
        ("axis", "i1"),
        ("last_left", "i4"),
        ("missing_right", "?"),
        ("left", "i4"),
        ("n_rows", "i8"),
        ("value", "f8"),
    ]
)

# A sparse histogram: the non-empty slots in ascending order, and the row count and residual sum of each.
Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree over ``features``, with per-feature bin counts in ``grid``. Bin 0 holds missing values.

    ``nodes`` is in level order. An internal node routes bins up to ``last_left`` of feature ``axis`` to node
    ``left``, and the rest to node ``left + 1``. ``n_rows`` is the number of sampled rows that reached the node.
    """

    features: tuple[str, ...]
    grid: tuple[int, ...]
    nodes: np.ndarray

    @property
    def has_table(self) -> bool:
        """Whether the grid is small enough for :attr:`table`."""
        return fits_in_lookup_table(self.grid)

    @property
    def table(self) -> np.ndarray:
        """Lookup table with the prediction for every grid cell."""
        return self.nodes["value"].take(self.leaf_table)

    @cached_property
    def leaf_table(self) -> np.ndarray:
        """Lookup table with the leaf ID for every grid cell, in the smallest dtype that fits."""
        leaves = self.leaves(np.indices(self.grid).reshape(len(self.grid), -1))
        return leaves.astype(np.min_scalar_type(len(self.nodes))).reshape(self.grid)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the prediction for each column of ``bins``, which has one row per tree feature."""
        return self.nodes["value"].take(self.leaves(bins))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each column of ``bins``."""
        node_ids = np.zeros(bins.shape[1], dtype=np.intp)
        is_internal = self.nodes["axis"] != LEAF
        active = np.flatnonzero(is_internal.take(node_ids))
        while len(active):
            node_ids[active] = children = self._children(
                node_ids.take(active), bins, active
            )
            active = active.compress(is_internal.take(children))
        return node_ids

    def step(self, bins: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Advance each column of ``bins`` one level from ``node_ids``. Columns already at a leaf stay there."""
        active = np.flatnonzero((self.nodes["axis"] != LEAF).take(node_ids))
        next_ids = node_ids.copy()
        next_ids[active] = self._children(node_ids.take(active), bins, active)
        return next_ids

    def reachable(
        self, bins: np.ndarray, is_free: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield column indices of ``bins`` and the leaves they can reach if ``is_free`` features may take any value."""
        columns = np.arange(bins.shape[1])
        node_ids = np.zeros(bins.shape[1], dtype=np.intp)
        while len(columns):
            axis = self.nodes["axis"][node_ids]
            is_internal = axis != LEAF
            yield columns[~is_internal], node_ids[~is_internal]
            columns = columns[is_internal]
            parents = node_ids[is_internal]
            free_mask = is_free[axis[is_internal]]
            children = self._children(parents, bins, columns)
            siblings = (
                2 * self.nodes["left"][parents[free_mask]] + 1 - children[free_mask]
            )
            columns = np.concatenate([columns, columns[free_mask]])
            node_ids = np.concatenate([children, siblings])

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the node IDs of each level from left to right, starting at the root."""
        level = np.array([0])
        while len(level):
            yield level
            internal_ids = level[self.nodes["axis"][level] != LEAF]
            level = (self.nodes["left"][internal_ids, None] + np.arange(2)).ravel()

    def _children(
        self, parents: np.ndarray, bins: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        axis, last_left, missing_right, left = (
            self.nodes[name] for name in NODE.names[:4]
        )
        feature_bins = bins.take(
            (axis.astype(np.intp) * bins.shape[1]).take(parents) + columns
        )
        goes_right = (feature_bins > last_left.take(parents)) | (
            (feature_bins == 0) & missing_right.take(parents)
        )
        return left.astype(np.intp).take(parents) + goes_right


# Takes the current tree and a sorted subset of its leaves, and returns their histogram as :func:`build_node_histogram`
# does. Between consecutive calls, no path through the tree grows by more than one node.
HistogramProvider = Callable[[Tree, np.ndarray], Histogram]


def fits_in_lookup_table(grid: tuple[int, ...]) -> bool:
    """Return whether a lookup table with one cell per bin combination is within the size limit."""
    return math.prod(grid) <= MAX_CELLS


def fits_in_histogram(grid: tuple[int, ...], n_rows: int) -> bool:
    """Return whether one histogram is guaranteed to hold all grid cells that ``n_rows`` rows can populate."""
    return math.prod(grid) <= _HISTOGRAM_SLACK * MAX_CELLS or (
        n_rows <= MAX_CELLS and math.prod(grid) < 2**63
    )


def grow_tree(
    features: tuple[str, ...],
    grid: tuple[int, ...],
    get_histogram: HistogramProvider,
    settings: BoostingSettings,
) -> Tree:
    """Grow a tree by splitting leaves while the gain is sufficient. Leaf values are scaled by the learning rate.

    If a level's histogram is too large, it is split into chunks that are grown depth-first. Only a few histograms
    per level are therefore held in memory, regardless of the tree's width.
    """
    tree = Tree(features, grid, _make_leaf_nodes(np.zeros((2, 1)), settings))
    stack = [
        (1, chunk)
        for chunk in _split_histogram(tree, get_histogram(tree, np.array([0])))
    ]
    while stack:
        depth, histogram = stack.pop()
        tree = _apply_best_splits(tree, histogram, settings)
        if depth < settings.max_depth:
            child_histogram = _build_child_histogram(
                tree, histogram, get_histogram, 2 * settings.min_leaf_rows
            )
            stack += [
                (depth + 1, chunk) for chunk in _split_histogram(tree, child_histogram)
            ]
    return _sort_nodes_by_level(tree)


def build_histogram(
    slots: np.ndarray, counts: np.ndarray | None, sums: np.ndarray
) -> Histogram:
    """Aggregate entries by slot. If ``counts`` is None, each entry counts as one row."""
    if slots.max(initial=0) > _DENSE_SLOTS_PER_ENTRY * len(slots):
        nonempty, inverse = np.unique(slots, return_inverse=True)
        return nonempty, np.stack(
            [np.bincount(inverse, counts), np.bincount(inverse, sums)]
        )
    n_rows = np.bincount(slots, counts)
    nonempty = np.flatnonzero(n_rows > 0)
    return nonempty, np.stack(
        [n_rows.take(nonempty), np.bincount(slots, sums).take(nonempty)],
        dtype=np.float64,
    )


def merged(one: Histogram, other: Histogram) -> Histogram:
    """Merge two histograms by summing their statistics per slot."""
    if not len(one[0]):
        return other
    return build_histogram(
        np.concatenate([one[0], other[0]]), *np.concatenate([one[1], other[1]], axis=1)
    )


def build_node_histogram(
    tree: Tree,
    leaves: np.ndarray,
    node_ids: np.ndarray,
    bins: np.ndarray,
    counts: np.ndarray | None,
    sums: np.ndarray,
) -> Histogram:
    """Build the histogram of entries whose node is in ``leaves``. Slots are indexed by node, feature and bin."""
    n_axes = len(tree.grid)
    slots_per_node = _slots_per_node(tree)
    node_offsets = np.full(len(tree.nodes), -1)
    node_offsets[leaves] = np.arange(len(leaves)) * slots_per_node
    entry_offsets = node_offsets.take(node_ids)
    selected = np.flatnonzero(entry_offsets >= 0)
    slots = bins.take(selected, axis=1) + (
        entry_offsets.take(selected) + np.arange(n_axes)[:, None] * max(tree.grid)
    )
    counts = None if counts is None else np.tile(counts.take(selected), n_axes)
    nonempty, stats = build_histogram(
        slots.ravel(), counts, np.tile(sums.take(selected), n_axes)
    )
    return (
        nonempty
        + ((leaves - np.arange(len(leaves))) * slots_per_node).take(
            nonempty // slots_per_node
        ),
        stats,
    )


class GridHistogramProvider:
    """Derives the node histograms for every tree level from a single histogram over the tree's grid cells."""

    def __init__(self, grid: tuple[int, ...], histogram: Histogram) -> None:
        cells, self.stats = histogram
        self.bins = np.array(np.unravel_index(cells, grid), dtype=np.uint16)
        self.reached = np.zeros_like(cells)

    def __call__(self, tree: Tree, leaves: np.ndarray) -> Histogram:
        self.reached = tree.step(self.bins, self.reached)
        return build_node_histogram(tree, leaves, self.reached, self.bins, *self.stats)


def _slots_per_node(tree: Tree) -> int:
    return len(tree.grid) * max(tree.grid)


def _split_histogram(tree: Tree, histogram: Histogram) -> list[Histogram]:
    """Split a histogram at node boundaries into chunks of about ``MAX_CELLS`` slots. Empty input gives no chunks."""
    slots, stats = histogram
    starts = np.searchsorted(
        slots, slots[::MAX_CELLS] - slots[::MAX_CELLS] % _slots_per_node(tree)
    )
    return [
        (slots[start:end], stats[:, start:end])
        for start, end in pairwise([*starts, len(slots)])
        if start < end
    ]


def _build_child_histogram(
    tree: Tree, parents: Histogram, get_histogram: HistogramProvider, min_rows: int
) -> Histogram:
    """Given the histogram of newly split nodes, build the histogram of children with at least ``min_rows`` rows."""
    slots_per_node = _slots_per_node(tree)
    left = tree.nodes["left"].astype(np.intp)
    n_rows = tree.nodes["n_rows"]
    is_internal = tree.nodes["axis"] != LEAF
    smaller = left + (n_rows[left + is_internal] < n_rows[left])
    larger = 2 * left + is_internal - smaller

    eligible = np.flatnonzero(
        (is_internal & (n_rows[larger] >= min_rows)).take(parents[0] // slots_per_node)
    )
    slots = parents[0].take(eligible)
    stats = parents[1].take(eligible, axis=1)
    if not len(slots):
        return slots, stats
    parent_ids = slots // slots_per_node
    children = np.concatenate([smaller.take(parent_ids), larger.take(parent_ids)])
    child_slots = children * slots_per_node + np.tile(
        slots - parent_ids * slots_per_node, 2
    )

    nonempty, nonempty_stats = get_histogram(
        tree, smaller.take(parent_ids[np.diff(parent_ids, prepend=-1) > 0])
    )
    smaller_stats = np.zeros_like(stats)
    smaller_stats[:, np.searchsorted(child_slots[: len(slots)], nonempty)] = (
        nonempty_stats
    )
    child_stats = np.concatenate([smaller_stats, stats - smaller_stats], axis=1)
    valid_idx = np.flatnonzero(
        (child_stats[0] > 0) & (n_rows >= min_rows).take(children)
    )
    valid_idx = valid_idx.take(np.argsort(child_slots.take(valid_idx), kind="stable"))
    return child_slots.take(valid_idx), child_stats.take(valid_idx, axis=1)


def _apply_best_splits(
    tree: Tree, histogram: Histogram, settings: BoostingSettings
) -> Tree:
    """Evaluate a split after each non-empty bin, with missing values on either side, and apply the best per leaf."""
    slots, stats = histogram
    n_axes = len(tree.grid)
    node_and_axis, last_left = np.divmod(slots, max(tree.grid))
    is_group_start = np.diff(node_and_axis, prepend=-1) > 0
    group_ids = is_group_start.cumsum() - 1
    group_starts = np.flatnonzero(is_group_start)
    cumulative = stats.cumsum(axis=1)
    totals = np.add.reduceat(stats, group_starts, axis=1)
    left_with_missing = cumulative - (cumulative - stats).take(
        group_starts, axis=1
    ).take(group_ids, axis=1)
    missing = (stats.take(group_starts, axis=1) * (last_left[group_starts] == 0)).take(
        group_ids, axis=1
    )
    left = np.stack([left_with_missing, left_with_missing - missing], axis=1)
    right = totals.take(group_ids, axis=1)[:, None] - left
    scores_by_side = _leaf_gain(*left, settings) + _leaf_gain(*right, settings)
    scores_by_side *= np.minimum(left[0], right[0]) >= settings.min_leaf_rows

    scores = np.maximum(*scores_by_side)
    leaf_starts = group_starts[::n_axes]
    totals = totals[:, ::n_axes]
    max_scores = np.maximum.reduceat(scores, leaf_starts)
    candidates = np.flatnonzero(scores == max_scores.take(group_ids // n_axes))
    should_split = max_scores - _leaf_gain(*totals, settings) > MIN_GAIN
    best = candidates[np.searchsorted(candidates, leaf_starts)][should_split]
    missing_side = (scores_by_side[1, best] > scores_by_side[0, best]).astype(np.intp)

    child_stats = np.stack(
        [left[:, missing_side, best], right[:, missing_side, best]], axis=2
    ).reshape(2, -1)
    nodes = np.concatenate([tree.nodes, _make_leaf_nodes(child_stats, settings)])
    leaves = slots.take(leaf_starts) // _slots_per_node(tree)
    nodes[leaves] = _make_leaf_nodes(totals, settings)
    left_children = len(tree.nodes) + 2 * np.arange(len(best))
    for name, values in zip(
        NODE.names,
        (group_ids[best] % n_axes, last_left[best], missing_side, left_children),
    ):
        nodes[name][leaves[should_split]] = values
    return replace(tree, nodes=nodes)


def _sort_nodes_by_level(tree: Tree) -> Tree:
    nodes = tree.nodes.take(np.concatenate(list(tree.levels())))
    internal_ids = np.flatnonzero(nodes["axis"] != LEAF)
    nodes["left"][internal_ids] = 2 * np.arange(len(internal_ids)) + 1
    return replace(tree, nodes=nodes)


def _make_leaf_nodes(stats: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    count, total = stats
    optimal_value = (
        np.sign(total)
        * np.maximum(np.abs(total) - settings.l1, 0)
        / np.maximum(count + settings.l2, 1)
    )
    leaves = np.zeros(len(count), dtype=NODE)
    leaves["axis"], leaves["n_rows"], leaves["value"] = (
        LEAF,
        count,
        settings.learning_rate * optimal_value,
    )
    return leaves


def _leaf_gain(
    count: np.ndarray, total: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Return the reduction in regularized squared error from assigning a leaf its optimal value."""
    return np.maximum(np.abs(total) - settings.l1, 0) ** 2 / np.maximum(
        count + settings.l2, 1
    )
