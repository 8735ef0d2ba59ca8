"""Export a model's trees as a flat node table, for auditing and for scoring without this library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastemap.models.binning import Binning
from tastemap.models.boosting import BoostedTrees
from tastemap.models.trees import LEAF, Tree


def build_node_table(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Return one row per tree node, keyed by ``tree_no`` (1-based) and ``node_id``.

    The root is node 1, and the children of node n are 2n and 2n + 1. An internal node routes a row left if its
    ``feature`` value is at most ``threshold``, or if the value is missing and ``missing_left`` is true. A prediction is
    ``base_value`` plus the ``leaf_value`` reached in each tree. ``n_rows`` counts rows from that tree's training sample.
    """
    tables = [
        _tree_to_arrow(tree_no, tree, model.binning, model.base)
        for tree_no, tree in enumerate(model.trees, start=1)
    ]
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


def _tree_to_arrow(
    tree_no: int, tree: Tree, binning: Binning, base_value: float
) -> pa.Table:
    nodes = tree.nodes
    is_leaf = nodes["axis"] == LEAF
    node_id = np.ones(len(nodes), dtype=np.int64)
    parents = np.flatnonzero(~is_leaf[:1])
    while len(parents):
        children = nodes["left"][parents, None] + np.arange(2)
        node_id[children] = 2 * node_id[parents, None] + np.arange(2)
        parents = children[~is_leaf[children]]
    threshold = np.zeros(len(nodes))
    for axis, name in enumerate(tree.features):
        splits_on_feature = nodes["axis"] == axis
        threshold[splits_on_feature] = binning.upper_bounds(name)[
            nodes["last_left"][splits_on_feature]
        ]
    return pa.table(
        {
            "tree_no": np.full(len(nodes), tree_no, dtype=np.int32),
            "node_id": node_id,
            "feature": pa.array(tree.features).take(
                pa.array(nodes["axis"].copy(), mask=is_leaf)
            ),
            "threshold": pa.array(threshold, mask=is_leaf),
            "missing_left": pa.array(~nodes["missing_right"], mask=is_leaf),
            "n_rows": nodes["n_rows"].copy(),
            "leaf_value": pa.array(nodes["value"].copy(), mask=~is_leaf),
            "base_value": np.full(len(nodes), base_value),
        }
    )
