"""Training rows and their boosting residuals, cached on the executors across hundreds of passes.

Bins and row hashes are stored once. The only state that changes is one residual per row and, while a tree is grown
level by level, one node ID per sampled row.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tastemap.models.binning import Binning
from tastemap.models.row_state import RowState
from tastemap.models.trees import (
    GridHistogramProvider,
    Histogram,
    HistogramProvider,
    Tree,
    fits_in_histogram,
    build_histogram,
    merged,
    build_node_histogram,
)
from tastemap.shipping import PrepickledFunction, register_pickle_by_value
from tastemap.workspace import checkpoint

register_pickle_by_value(__name__)

# Residuals are quantized to multiples of this step. Their sums are then exact, so row order can't affect the model.
RESIDUAL_STEP = 2.0**-16

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 2**16, 2**22
_HISTOGRAMS_PER_MERGE = 16
# Each block produces a histogram over the full grid, so a block should have more rows than the grid has cells.
_BATCHES_PER_BLOCK = 12

# Materializing residuals has a fixed cost of about this many table lookups. Large tasks therefore apply each tree once,
# while small tasks buffer a few trees and reapply them on each pass. A tree traversal counts as several lookups.
_LOOKUPS_PER_STORE = 2**19
_MOST_WAITING = 8
_LOOKUPS_PER_WALK = 8

# A (features x rows) bin matrix and one hash per row.
_Block = tuple[np.ndarray, np.ndarray]
# A block restricted to one tree's sampled rows and features, with quantized residuals instead of hashes.
_Sample = tuple[np.ndarray, np.ndarray]
# A tree's feature indices into the bin matrix, and its prediction function for those bins.
_Step = tuple[list[int], Callable[[np.ndarray], np.ndarray]]


def pack_blocks(
    rows: DataFrame, binning: Binning, n_rows: int, base: float
) -> DataFrame:
    """Repartition binned rows evenly and checkpoint them as blocks of bins, ``row_hash`` and ``label - base``."""
    residual = (col("label") - base).alias("residual")
    balanced = rows.select("row_hash", residual, *binning.columns).repartition(
        _n_tasks(rows.sparkSession, n_rows)
    )
    return checkpoint(
        balanced.mapInArrow(
            _pack_blocks, "bins binary, hashes binary, residuals binary"
        )
    )


class Residuals:
    """Residuals initialized from :func:`pack_blocks` and updated as each tree's predictions are subtracted."""

    def __init__(self, packed_df: DataFrame, binning: Binning, n_rows: int) -> None:
        self._spark = packed_df.sparkSession
        self._binning = binning
        self._n_rows = n_rows
        self._n_tasks = _n_tasks(self._spark, n_rows)
        residuals = packed_df.select("residuals").rdd.map(
            lambda row: np.frombuffer(row.residuals)
        )
        self._state = RowState(
            self._spark, packed_df.drop("residuals").rdd.map(_unpack_block), residuals
        )
        self._draw = PrepickledFunction(_draw)
        self._by_cell = PrepickledFunction(_by_cell)
        self._waiting: list[_Step] = []
        self._n_lookups = 0

    def close(self) -> None:
        """Unpersist the cached rows and remove their checkpoints."""
        self._state.close()

    @contextmanager
    def sample(
        self, features: tuple[str, ...], fraction: float, salt: int
    ) -> Iterator[HistogramProvider]:
        """Yield a histogram provider for one tree, over a ``fraction`` of the rows sampled with ``salt`` as the seed.

        If the number of non-empty cells in the feature grid is bounded, a single pass covers the whole tree.
        Otherwise the sample is drawn once and cached, and each level runs a pass that moves every row to a child node.
        """
        grid = self._binning.grid(features)
        draw = self._draw
        by_cell = self._by_cell
        args = (tuple(self._waiting), self._axes(features), fraction, salt)
        samples = self._state.paired.map(lambda pair: draw(*pair, *args))
        if fits_in_histogram(grid, self._n_rows):
            yield GridHistogramProvider(
                grid, self._add_up(samples.map(lambda sample: by_cell(grid, *sample)))
            )
            return
        with closing(
            RowState(
                self._spark, samples, lambda sample: np.zeros(len(sample[1]), np.int32)
            )
        ) as nodes:
            yield partial(self._by_level, nodes)

    def subtract(self, tree: Tree) -> None:
        """Subtract a tree's predictions from the residuals."""
        predict = (
            _make_tree_predictor(tree) if tree.has_table else replace(tree).predict
        )
        self._waiting.append((self._axes(tree.features), PrepickledFunction(predict)))
        self._n_lookups += (
            self._n_rows // self._n_tasks * (1 if tree.has_table else _LOOKUPS_PER_WALK)
        )
        if self._n_lookups >= _LOOKUPS_PER_STORE or len(self._waiting) >= _MOST_WAITING:
            steps, self._waiting, self._n_lookups = self._waiting, [], 0
            self._state.advance(
                lambda block, residuals: _update_residuals(steps, block[0], residuals),
                len(steps),
            )

    def _by_level(self, nodes: RowState, tree: Tree, leaves: np.ndarray) -> Histogram:
        if len(tree.nodes) > 1:
            nodes.advance(lambda sample, node_ids: tree.step(sample[0], node_ids))
        histogram = self._add_up(
            nodes.paired.map(lambda pair: _build_block_histogram(tree, leaves, *pair))
        )
        nodes.tidy()
        return histogram

    def _add_up(self, histograms: RDD) -> Histogram:
        empty_histogram = np.zeros(0, dtype=np.intp), np.zeros((2, 0))
        depth = max(math.ceil(math.log(self._n_tasks, _HISTOGRAMS_PER_MERGE)), 1)
        total = histograms.treeAggregate(empty_histogram, merged, merged, depth)
        self._state.tidy()
        return total

    def _axes(self, features: Sequence[str]) -> list[int]:
        return [self._binning.features.index(name) for name in features]


def _n_tasks(spark: SparkSession, n_rows: int) -> int:
    return max(
        min(n_rows // _MIN_TASK_ROWS, spark.sparkContext.defaultParallelism),
        n_rows // _MAX_TASK_ROWS + 1,
    )


def _make_tree_predictor(tree: Tree) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup-table predictor. The table is compressed because it may be sent to executors on several passes."""
    grid = tree.grid
    values = tree.nodes["value"].copy()
    leaf_dtype = tree.leaf_table.dtype
    leaves = zlib.compress(tree.leaf_table, level=1)
    return lambda bins: values.take(
        np.frombuffer(zlib.decompress(leaves), leaf_dtype)
    ).take(_cell_indices(grid, bins))


def _cell_indices(grid: tuple[int, ...], bins: np.ndarray) -> np.ndarray:
    cells = bins[0].astype(np.intp)
    for n_bins, feature_bins in zip(grid[1:], bins[1:]):
        cells *= n_bins
        cells += feature_bins
    return cells


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in map(
        pa.concat_batches, batched(filter(len, batches), _BATCHES_PER_BLOCK)
    ):
        hashes, residuals, *bins = (column.to_numpy() for column in batch.columns)
        arrays = {
            "bins": np.array(bins, dtype=np.uint16),
            "hashes": hashes,
            "residuals": residuals,
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _unpack_block(row: Row) -> _Block:
    hashes = np.frombuffer(row.hashes, np.uint64)
    bins = np.frombuffer(row.bins, np.uint16).reshape(-1, len(hashes))
    return bins.astype(np.min_scalar_type(bins.max())), hashes


def _update_residuals(
    steps: Sequence[_Step], bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    for axes, predict in steps:
        residuals = residuals - predict(bins[axes])
    return residuals


def _draw(
    block: _Block,
    residuals: np.ndarray,
    steps: Sequence[_Step],
    axes: list[int],
    fraction: float,
    salt: int,
) -> _Sample:
    """Sample a block's bins and residuals. Sampling is hash-based (SplitMix64), so task retries are deterministic."""
    bins, hashes = block
    mixed = hashes + np.uint64(salt)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    sampled = np.flatnonzero(mixed >> np.uint64(32) < round(fraction * 2**32))
    bins = bins.take(sampled, axis=1)
    return (
        bins[axes],
        np.rint(_update_residuals(steps, bins, residuals.take(sampled)) / RESIDUAL_STEP)
        * RESIDUAL_STEP,
    )


def _by_cell(
    grid: tuple[int, ...], bins: np.ndarray, residuals: np.ndarray
) -> Histogram:
    return build_histogram(_cell_indices(grid, bins), None, residuals)


def _build_block_histogram(
    tree: Tree, leaves: np.ndarray, sample: _Sample, node_ids: np.ndarray
) -> Histogram:
    return build_node_histogram(tree, leaves, node_ids, sample[0], None, sample[1])
