"""Per-row state that is updated between passes, stored alongside immutable blocks of rows.

This is the library's only use of RDDs, for the same reason as in MLlib: a pass is light arithmetic on cached blocks
plus a tree aggregation, so planning and compiling it as a query would cost several times as much as running it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import SparkSession

from tastemap.shipping import register_pickle_by_value
from tastemap.workspace import remove_checkpoint

register_pickle_by_value(__name__)

# Checkpoint the values after this many steps to limit recomputation when an executor is lost.
STEPS_PER_CHECKPOINT = 24


class RowState:
    """Cached ``blocks`` with one array of ``values`` per block, zipped together as ``paired``.

    Both RDDs must have a deterministic row order. Only the values are ever updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD,
        values: RDD | Callable[[Any], np.ndarray],
    ) -> None:
        self._spark = spark
        self._blocks = _cache_blocks(blocks)
        self._values = _cache_blocks(
            self._blocks.map(values) if callable(values) else values
        )
        self.paired = self._blocks.zip(self._values)
        self._outdated: list[RDD] = []
        self._saved: list[RDD] = []
        self._n_unsaved = 0

    def advance(
        self, update_fn: Callable[[Any, np.ndarray], np.ndarray], n_steps: int = 1
    ) -> None:
        """Set each block's values to ``update_fn(block, values)``, evaluated lazily on the next pass over ``paired``."""
        self._outdated.append(self._values)
        self._values = _cache_blocks(self.paired.map(lambda pair: update_fn(*pair)))
        self.paired = self._blocks.zip(self._values)
        self._n_unsaved += n_steps
        if self._n_unsaved >= STEPS_PER_CHECKPOINT:
            self._values.checkpoint()
            self._saved.append(self._values)
            self._n_unsaved = 0

    def tidy(self) -> None:
        """Unpersist stale values and remove superseded checkpoints. Call this after a pass."""
        while self._outdated:
            self._outdated.pop().unpersist()
        while len(self._saved) > 1 and self._saved[-1].isCheckpointed():
            remove_checkpoint(self._spark, self._saved.pop(0)._jrdd.rdd())

    def close(self) -> None:
        """Unpersist all cached RDDs and remove their checkpoints."""
        for cached_rdd in (self._blocks, self._values, *self._outdated):
            cached_rdd.unpersist()
        for checkpointed_rdd in self._saved:
            remove_checkpoint(self._spark, checkpointed_rdd._jrdd.rdd())


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist with one block per record, so ``zip`` needs no extra Python workers to align the two sides."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist()
