"""Tests for graph operators on inputs where a fixed iteration count would not reach convergence."""

import random

from tastemap.operators import graph
from tastemap.operators.components import connected_components
from tastemap.operators.graph import k_core
from tastemap.sources.tables import from_rows
from tests.support import assert_rows_equal, track_shuffle_rows

USER_ITEM_SCHEMA = "user_id string, business_id string"


def test_connected_components_merges_long_chains_across_partitions(spark, tiny_limits):
    nodes = [f"b{i:03}" for i in range(400)]
    random.Random(1).shuffle(nodes)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        ("alone", "alone")
    ]
    components = connected_components(
        from_rows(spark, edges, "business_id_1 string, business_id_2 string")
    )
    assert_rows_equal(
        components,
        [
            (node, min(chain), len(chain))
            for chain in [*chains, ["alone"]]
            for node in chain
        ],
    )


def test_k_core_prunes_long_chain_and_keeps_cycle(spark):
    cycle = [(f"r{i}", f"r{(i + offset) % 50}") for i in range(50) for offset in (0, 1)]
    chain = [(f"t{i}", f"t{i + offset}") for i in range(500) for offset in (0, 1)] + [
        ("r0", "t0")
    ]
    assert_rows_equal(
        k_core(from_rows(spark, cycle + chain, USER_ITEM_SCHEMA), k=2), cycle
    )


def test_k_core_prunes_nodes_that_fall_below_k_after_losing_two_neighbors(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "PLAIN_PASSES", 0)
    core = [(f"u{user}", f"b{item}") for user in range(3) for item in range(3)]
    layer_pairs = [(layer, layer + offset) for layer in range(3) for offset in (0, 1)]
    layer_edges = [
        (f"l{user_layer}{a}", f"l{item_layer}{b}")
        for user_layer, item_layer in layer_pairs
        for a in "ab"
        for b in "ab"
    ]
    assert_rows_equal(
        k_core(from_rows(spark, core + layer_edges, USER_ITEM_SCHEMA), k=3), core
    )


def test_k_core_does_not_shuffle_core_when_pruning_few_edges(spark, as_if_large):
    core = [(f"u{user}", f"b{item}") for user in range(70) for item in range(70)]
    chain = [("u0", "t0"), ("t0", "t0"), ("t0", "t1")]
    with track_shuffle_rows(spark) as shuffle_rows:
        assert_rows_equal(
            k_core(from_rows(spark, core + chain, USER_ITEM_SCHEMA), k=2), core
        )
    assert sum(shuffle_rows) < len(core)
