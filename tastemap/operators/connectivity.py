"""Connected components of an arbitrary graph, computed by randomized contraction.

Each task finds the local components of its own edges, each node is assigned the representative with the lowest
random priority across its local components, and the edges are relabeled to match. Each iteration removes a
constant fraction of the nodes in expectation, so even a long path needs only O(log n) iterations (Bögeholz,
Brand and Todor, *In-database connected component analysis*, ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tastemap.operators.joins import join_dimension
from tastemap.shipping import register_pickle_by_value
from tastemap.workspace import checkpoint, scratch_tables

register_pickle_by_value(__name__)

# Approximate number of edges a task merges at a time, regardless of partition size.
EDGES_PER_MERGE = 1_000_000


def label_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component_id`` (smallest reachable node) and ``n_nodes``."""
    with scratch_tables(edge_list.sparkSession) as materialize:
        edges, mappings = materialize(edge_list.toDF("node_1", "node_2")), []
        for iteration in count():
            if edges.count() <= EDGES_PER_MERGE:
                members = _propose_merges(edges.repartition(1), iteration).drop(
                    "priority"
                )
                break
            proposals = _propose_merges(edges.hint("rebalance"), iteration)
            mappings.append(
                materialize(
                    proposals.groupBy("node").agg(
                        min_by("merged", "priority").alias("merged")
                    )
                )
            )
            edges = materialize(_contract_edges(edges, mappings[-1]))
        for mapping in reversed(mappings):
            resolved = join_dimension(
                mapping, members.toDF("merged", "final"), ["merged"], "left"
            )
            members = resolved.select(
                "node", coalesce("final", "merged").alias("merged")
            )
        members = checkpoint(members)
    components = members.groupBy("merged").agg(
        F.min("node").alias("component_id"), F.count("*").alias("n_nodes")
    )
    return join_dimension(members, components, ["merged"]).drop("merged")


def find_component_roots(ends: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest index in each node's component. Nodes are 0-indexed; ``ends`` has one column per edge."""
    root = np.arange(n_nodes)
    while (ends[0] != ends[1]).any():
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        ends = root[ends]
    return root


def _propose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return candidate representatives (``merged``) for each node of ``edges``, all from its own component."""
    node_type = edges.dtypes[0][1]
    priorities = [
        xxhash64(lit(iteration), f"node_{end}").alias(f"priority_{end}")
        for end in (1, 2)
    ]
    return edges.select("*", *priorities).mapInPandas(
        partial(_merge_in_chunks, n_edges=EDGES_PER_MERGE),
        f"node {node_type}, merged {node_type}, priority long",
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in (1, 2):
        edges = join_dimension(
            edges, mapping.toDF(f"node_{end}", f"merged_{end}"), [f"node_{end}"]
        )
    endpoints = "merged_1", "merged_2"
    cross_edges = edges.where(col("merged_1") != col("merged_2"))
    return cross_edges.select(
        least(*endpoints).alias("node_1"), greatest(*endpoints).alias("node_2")
    ).distinct()


def _merge_in_chunks(
    batches: Iterator[pd.DataFrame], n_edges: int
) -> Iterator[pd.DataFrame]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= n_edges:
            yield _merge_components(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _merge_components(pd.concat(chunk))


def _merge_components(edges: pd.DataFrame) -> pd.DataFrame:
    ids = np.concatenate([edges["node_1"], edges["node_2"]])
    priorities = np.concatenate([edges["priority_1"], edges["priority_2"]])
    # Index nodes in priority order, so that the lowest index in a component is its representative.
    order = np.argsort(priorities)
    indices = np.empty(len(ids), dtype=np.int64)
    indices[order], nodes = pd.factorize(ids[order])
    node_priority = np.empty(len(nodes), dtype=np.int64)
    node_priority[indices] = priorities
    root = find_component_roots(indices.reshape(2, -1), len(nodes))
    return pd.DataFrame(
        {"node": nodes, "merged": nodes[root], "priority": node_priority[root]}
    )
