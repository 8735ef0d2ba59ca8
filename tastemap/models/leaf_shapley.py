"""Exact Shapley values for trees that are too wide for a lookup table, with a background dataset of any size.

Each leaf is an axis-aligned box: a range of bins per feature, optionally including missing values. Its contribution
depends on a row only through the row's *pattern*, a bitmask of the features for which the row is within the box's
bounds. One pass counts the background patterns for each leaf, those counts give each leaf's contributions for every
pattern, and a second pass looks them up. The cost scales with the sum of background and explained rows, not their
product.

Leaves are processed in chunks to bound the lookup table size, and rows with identical bins are deduplicated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastemap.models.binning import Binning
from tastemap.models.boosting import TrainingSet
from tastemap.models.trees import LEAF, Tree
from tastemap.operators.joins import shuffle_partitions
from tastemap.shipping import register_pickle_by_value
from tastemap.workspace import cached, checkpoint

register_pickle_by_value(__name__)

# Maximum patterns across all leaves in a chunk. Bounds each pass's result and, at 8 bytes per feature, each broadcast.
MAX_PATTERNS = 2**20

# Each additional feature in a tree quadruples the number of pattern pairs that need a weight.
MAX_TREE_FEATURES = 10

# Approximate number of (row, leaf) pairs that a task holds in memory at a time.
_PAIRS_AT_ONCE = 2**18

_SIDE = np.dtype([("first", "i4"), ("last", "i4"), ("has_missing", "?")])


@dataclass(frozen=True)
class _LeafBoxes:
    """Leaves over the same ``features``, with their bounds (``sides``, indexed by feature and leaf) and ``values``."""

    features: tuple[str, ...]
    sides: np.ndarray
    values: np.ndarray

    @property
    def columns(self) -> list[str]:
        return [f"{name}_bin" for name in self.features]

    @property
    def n_slots(self) -> int:
        return len(self.values) << len(self.features)

    def slots(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with each row's slot for every leaf. A slot is a flattened (leaf, pattern) index."""
        bins = np.array([batch[name] for name in self.columns], dtype=np.int32)[
            :, :, None
        ]
        lower, upper, has_missing = (
            np.ascontiguousarray(self.sides[name]) for name in _SIDE.names
        )
        slice_size = _PAIRS_AT_ONCE // len(self.values) + 1
        for start in range(0, len(batch), slice_size):
            row_slice = slice(start, start + slice_size)
            patterns = np.uint16(0)
            for axis, bin_ids in enumerate(bins[:, row_slice]):
                in_bounds = ((lower[axis] <= bin_ids) & (bin_ids <= upper[axis])) | (
                    (bin_ids == 0) & has_missing[axis]
                )
                patterns = patterns | in_bounds * np.uint16(1 << axis)
            yield row_slice, np.arange(0, self.n_slots, 1 << len(bins)) + patterns


def compute_leaf_contributions(
    trees: Sequence[Tree], binning: Binning, binned: DataFrame, background: TrainingSet
) -> tuple[float, DataFrame]:
    """Return the trees' mean output over the ``background`` and their Shapley values relative to it.

    The DataFrame has one row per distinct combination of bins in ``binned`` and a ``_<feature>_part`` column per feature.
    """
    if any(len(tree.features) > MAX_TREE_FEATURES for tree in trees):
        raise ValueError(
            f"only trees over at most {MAX_TREE_FEATURES} features each can be explained"
        )
    spark, mean = binned.sparkSession, 0.0
    cells_df = _repartition_cells(binned.select(binning.columns).distinct())
    cells_df = cells_df.withColumns(
        {f"_{name}_part": lit(0.0) for name in binning.features}
    )
    for features, chunks in _chunk_leaves_by_features(trees):
        with cached(
            _repartition_cells(background.rows.groupBy(chunks[0].columns).count())
        ) as counts_df:
            weights = _shapley_weights(len(features))
            for boxes in chunks:
                weighted_values = (
                    _pattern_counts(boxes, counts_df)
                    * boxes.values[:, None]
                    / max(background.n_rows, 1)
                )
                mean += weighted_values[:, -1].sum().item()
                table = spark.sparkContext.broadcast(
                    (weighted_values @ weights).reshape(len(features), -1)
                )
                cells_df = checkpoint(
                    cells_df.mapInArrow(
                        partial(_add_contributions, boxes, table), cells_df.schema
                    )
                )
                table.destroy()
    return mean, cells_df


def _repartition_cells(cells_df: DataFrame) -> DataFrame:
    """Repartition with an explicit partition count so that AQE doesn't coalesce these small but CPU-heavy partitions."""
    return cells_df.repartition(
        shuffle_partitions(cells_df.sparkSession), *cells_df.columns
    )


def _chunk_leaves_by_features(
    trees: Sequence[Tree],
) -> Iterator[tuple[tuple[str, ...], list[_LeafBoxes]]]:
    trees_by_features = defaultdict(list)
    for tree in trees:
        trees_by_features[tree.features].append(tree)
    for features, tree_group in trees_by_features.items():
        bounds = np.concatenate([_leaf_bounds(tree) for tree in tree_group], axis=1)
        values = np.concatenate(
            [tree.nodes["value"][tree.nodes["axis"] == LEAF] for tree in tree_group]
        )
        chunk_size = max(MAX_PATTERNS >> len(features), 1)
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(values), chunk_size)
        ]
        yield features, [
            _LeafBoxes(features, bounds[:, chunk], values[chunk]) for chunk in chunks
        ]


def _leaf_bounds(tree: Tree) -> np.ndarray:
    bounds = np.zeros((len(tree.grid), len(tree.nodes)), _SIDE)
    bounds["first"], bounds["last"], bounds["has_missing"] = 1, max(tree.grid), True
    for level in tree.levels():
        parents = level[tree.nodes["axis"][level] != LEAF]
        splits = tree.nodes[parents]
        axis = splits["axis"]
        left = splits["left"]
        right = splits["left"] + 1
        bounds[:, left] = bounds[:, right] = bounds[:, parents]
        bounds["last"][axis, left] = np.minimum(
            bounds["last"][axis, left], splits["last_left"]
        )
        bounds["first"][axis, right] = np.maximum(
            bounds["first"][axis, right], splits["last_left"] + 1
        )
        bounds["has_missing"][
            axis, np.where(splits["missing_right"], left, right)
        ] = False
    return bounds[:, tree.nodes["axis"] == LEAF]


def _shapley_weights(n_features: int) -> np.ndarray:
    """Return the Shapley values of a leaf with value 1, indexed by feature, background pattern and foreground pattern.

    The foreground row is the one being explained. A hybrid of the two rows reaches the leaf if the coalition of features
    taken from the foreground includes every feature where only the foreground is in bounds (required) and none where
    only the background is (excluded). In a feature ordering, the pivotal feature is the last required one or the first
    excluded one.
    """
    background, foreground = np.ogrid[: 1 << n_features, : 1 << n_features]
    required = foreground & ~background
    excluded = background & ~foreground
    n_required = np.bitwise_count(required)
    n_excluded = np.bitwise_count(excluded)
    factorials = np.array(
        [math.factorial(n) for n in range(n_features + 1)], dtype=float
    )
    order_prob = (
        factorials[n_required]
        * factorials[n_excluded]
        / factorials[n_required + n_excluded]
    )
    order_prob *= (foreground | background) == foreground.max()
    axes = np.arange(n_features)[:, None, None]
    return order_prob * (
        (required >> axes & 1) / n_required.clip(1)
        - (excluded >> axes & 1) / n_excluded.clip(1)
    )


def _pattern_counts(boxes: _LeafBoxes, counts_df: DataFrame) -> np.ndarray:
    """Count the background rows per leaf and pattern."""
    partial_counts = counts_df.mapInArrow(
        partial(_count_patterns, boxes), "slot long, n long"
    )
    slot_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(boxes.n_slots)
    counts[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    return counts.reshape(len(boxes.values), -1)


def _count_patterns(
    boxes: _LeafBoxes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(boxes.n_slots, dtype=np.int64)
    for batch in batches:
        row_counts = batch["count"].to_numpy()
        for row_slice, slots in boxes.slots(batch):
            np.add.at(
                counts, slots.ravel(), row_counts[row_slice].repeat(len(boxes.values))
            )
    nonzero_slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": nonzero_slots, "n": counts[nonzero_slots]})


def _add_contributions(
    boxes: _LeafBoxes, table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: np.array(batch[name]) for name in batch.column_names}
        for row_slice, slots in boxes.slots(batch):
            for name, slot_contributions in zip(boxes.features, table.value):
                columns[f"_{name}_part"][row_slice] += slot_contributions.take(
                    slots
                ).sum(axis=1)
        yield pa.record_batch(columns)
