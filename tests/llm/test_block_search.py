"""Tests that pruned search returns exactly the same results as brute-force search."""

import random

import numpy as np
import pytest

from tastemap.llm import block_search
from tastemap.llm.block_search import BlockIndex, quantize_vectors, search
from tests.llm.corpus import make_vectors, with_clashing_columns
from tests.support import assert_rows_equal


def brute_force_search(documents, queries, k):
    rows = []
    for query_id, query in queries.items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, doc_vector)), doc_id)
            for doc_id, doc_vector in documents.items()
            if doc_id != query_id
        )
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize("k", [5, 500])
def test_handles_ties_negative_weights_and_many_duplicates(spark, monkeypatch, k):
    monkeypatch.setattr(block_search, "SIDE_BYTES", 20 * 4 * 8)
    monkeypatch.setattr(block_search, "SLICE_ROWS", 8)
    rng = random.Random(k)
    vectors = {
        vec_id: (
            [1, -1, 2, 0] if vec_id % 3 == 0 else [rng.randint(-2, 2) for _ in range(4)]
        )
        for vec_id in range(-40, 200)
    }
    weights = quantize_vectors(
        make_vectors(
            spark, [(vec_id, list(map(float, v))) for vec_id, v in vectors.items()]
        ),
        scale=1,
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    assert_rows_equal(
        search(weights, weights.filter("vec_id % 10 = 0"), k, block_size=4),
        brute_force_search(vectors, queries, k),
    )


def test_prunes_shards_that_cannot_reach_top_k(spark, monkeypatch):
    def count_visits(sharded, routed, *args):
        visit_counts.append(sum(len(row.shards) for row in routed.collect()))
        return original_visited(sharded, routed, *args)

    original_visited = block_search._visited
    visit_counts = []
    monkeypatch.setattr(block_search, "_visited", count_visits)
    monkeypatch.setattr(block_search, "SIDE_BYTES", 32 * 10 * 8)
    topics = np.repeat(np.eye(10, dtype=np.int64) * 50, 64, axis=0)
    vectors = dict(
        enumerate(
            (topics + np.random.default_rng(4).integers(0, 4, topics.shape)).tolist()
        )
    )
    weights = make_vectors(spark, list(vectors.items()), "long").withColumnRenamed(
        "embedding", "weights"
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert_rows_equal(
        search(weights, weights.filter("vec_id % 20 = 0"), k=5),
        brute_force_search(vectors, queries, 5),
    )
    # Each topic fills two of the twenty shards.
    assert visit_counts == [len(queries), len(queries)]


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_vectors = {
        1: [0.5, -0.26],
        2: [],
        3: [1.0],
        4: [0.0, 0.0, 9.0],
        5: [2.0**28 + 0.25, 1.0],
        6: [2.0**28 + 0.25, 0.25],
    }
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [float("nan")]),
        (10, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    weights = with_clashing_columns(
        quantize_vectors(
            make_vectors(
                spark, [*valid_vectors.items(), (1, valid_vectors[1]), *invalid_rows]
            ),
            scale=4,
        )
    )
    quantized = {
        vec_id: [int(4 * x // 1) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert_rows_equal(
        search(weights, weights, k=9), brute_force_search(quantized, quantized, 9)
    )
    assert (
        search(weights.limit(0), weights, k=3).collect()
        == search(weights, weights.limit(0), k=3).collect()
        == []
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(3)
    topics = np.repeat(np.eye(40, dtype=np.int64) * 50, 64, axis=0)
    weights = topics + rng.integers(0, 4, topics.shape)
    index = BlockIndex(np.arange(len(weights)), weights, block_size=16)
    actual = index.search(
        np.array([0, 1000]), weights[[0, 1000]], k=10, skip_own_id=True
    )
    expected = brute_force_search(
        dict(enumerate(weights.tolist())),
        {vec_id: weights[vec_id].tolist() for vec_id in (0, 1000)},
        10,
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (query_id, doc_id, score) for query_id, _, doc_id, score in expected
    ]
    assert index.n_blocks_scored == 2 * 4
