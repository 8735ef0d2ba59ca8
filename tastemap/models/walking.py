"""Score trees that are too large for a lookup table, using Spark expressions over flattened node arrays.

Each node is packed into a 64-bit integer with three fields, from high to low bits: the left child's index, the headroom
(field maximum minus the last left bin), and an index into the row's ``tests`` array of bins. Adding that bin overflows
the headroom field exactly when the row goes right, and the carry turns the left child's index into the right child's.
A leaf is its own left child and never overflows. Each traversal step is therefore branchless: one addition and two
array lookups. ``tests`` has two entries per feature, ordering missing values below and above all bins respectively.

In batch mode, each distinct bin combination is scored once, in generated code that loops over the trees. Streaming
aggregations require state, so streams instead fold the same step over the trees row by row, which is much slower.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    get,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    transform,
    when,
)

from tastemap.functions.columns import constant_array, null_to_zero
from tastemap.models.binning import Binning
from tastemap.models.trees import LEAF, Tree
from tastemap.operators.joins import join_dimension, shuffle_partitions

# With more steps, a generated method would exceed the JVM's size limit for JIT compilation.
STEPS_PER_METHOD = 18

_TEST_BITS, _BIN_BITS = 12, 17
_BIN_SENTINEL = 2**_BIN_BITS - 1


def with_leaf_value_sums(
    binned: DataFrame, binning: Binning, trees: Sequence[Tree], cuts: Mapping[str, int]
) -> DataFrame:
    """For each ``name: n`` in ``cuts``, add a column with the row's leaf values summed over the first ``n`` trees."""
    if not any(cuts.values()):
        return binned.withColumns(dict.fromkeys(cuts, lit(0.0)))
    forest = _EncodedForest(binning, trees[: max(cuts.values())])
    if (
        binned.isStreaming
        or binned.sparkSession.conf.get("spark.sql.codegen.wholeStage").lower()
        != "true"
    ):
        return forest.folded(binned, cuts)
    return join_dimension(
        binned, forest.aggregated(binned, cuts), binning.columns, "left"
    )


class _EncodedForest:
    def __init__(self, binning: Binning, trees: Sequence[Tree]) -> None:
        offsets = np.cumsum([0, *[len(tree.nodes) for tree in trees[:-1]]])
        self.columns = binning.columns
        self.nodes = np.concatenate(
            [
                _encode_tree(tree, offset, binning)
                for tree, offset in zip(trees, offsets)
            ]
        )
        self.values = np.concatenate([tree.nodes["value"] for tree in trees])
        self.roots = self.nodes[offsets]
        self.depth = max(len(list(tree.levels())) for tree in trees) - 1

    def aggregated(self, binned: DataFrame, cuts: Mapping[str, int]) -> DataFrame:
        """Return the leaf value sums for each distinct bin combination."""
        spark = binned.sparkSession
        # Traversal is CPU-heavy for its input size; an explicit partition count stops AQE from coalescing partitions.
        cells = (
            binned.select(self.columns)
            .distinct()
            .repartition(shuffle_partitions(spark), *self.columns)
        )
        roots = posexplode(lit(self.roots.tolist()).cast("array<long>")).alias(
            "tree", "node"
        )
        paths = cells.withColumn("tests", self._tests()).select("*", roots)
        for step in range(self.depth):
            if step % STEPS_PER_METHOD == 0:
                # This coalesce merges no partitions; it only forces codegen to start a new method.
                paths = (
                    paths.drop("_nodes").coalesce(shuffle_partitions(spark))
                    if step
                    else paths
                )
                paths = paths.withColumn("_nodes", constant_array(spark, self.nodes))
            paths = paths.withColumn("node", _next_node(col("node"), col("tests")))
        paths = paths.withColumn(
            "value", get(constant_array(spark, self.values), _left_child(col("node")))
        )
        sums = [
            null_to_zero(F.sum(when(col("tree") < n, col("value")))).alias(name)
            for name, n in cuts.items()
        ]
        return paths.groupBy(self.columns).agg(*sums)

    def folded(self, rows: DataFrame, cuts: Mapping[str, int]) -> DataFrame:
        """Add the leaf value sums to each row by folding over the trees."""

        def score_trees(tests: Column) -> Column:
            def add_leaf_value(acc: Column, root: Column) -> Column:
                leaf = aggregate(
                    array_repeat(lit(0), self.depth),
                    root,
                    lambda node, _: _next_node(node, tests),
                )
                return acc + get("_values", _left_child(leaf))

            return aggregate("_roots", lit(0.0), add_leaf_value)

        for name, n in cuts.items():
            # Each array is referenced only once, so the optimizer inlines it instead of copying it into every row.
            arrays = {
                "_nodes": self.nodes,
                "_values": self.values,
                "_roots": self.roots[:n],
            }
            rows = rows.withColumns(
                {
                    key: constant_array(rows.sparkSession, array)
                    for key, array in arrays.items()
                }
            )
            rows = rows.withColumn(
                name, transform(F.array(self._tests()), score_trees)[0]
            ).drop(*arrays)
        return rows

    def _tests(self) -> Column:
        bins = [col(name).cast("long") for name in self.columns]
        tests = [
            test
            for value in bins
            for test in (value, when(value == 0, _BIN_SENTINEL).otherwise(value))
        ]
        return F.array(*[shiftleft(test, _TEST_BITS) for test in tests])


def _next_node(node: Column, tests: Column) -> Column:
    return get(
        "_nodes", _left_child(node + get(tests, node.bitwiseAND(2**_TEST_BITS - 1)))
    )


def _left_child(node: Column) -> Column:
    return shiftright(node, _TEST_BITS + _BIN_BITS)


def _encode_tree(tree: Tree, offset: int, binning: Binning) -> np.ndarray:
    nodes = tree.nodes
    is_leaf = tree.nodes["axis"] == LEAF
    feature_idx = np.array([binning.features.index(name) for name in tree.features])[
        nodes["axis"]
    ]
    left = offset + np.where(is_leaf, np.arange(len(nodes)), nodes["left"])
    headroom = np.where(is_leaf, 0, _BIN_SENTINEL - nodes["last_left"])
    return (
        (((left << _BIN_BITS) + headroom) << _TEST_BITS)
        + 2 * feature_idx
        + nodes["missing_right"]
    )
