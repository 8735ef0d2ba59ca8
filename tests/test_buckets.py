"""Tests that pairs within a bucket are generated once, then counted and filtered in the same task."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tastemap.names import PAIR_KEYS
from tastemap.operators import joins
from tastemap.operators.audiences import RaterSets, overlap_upper_bound
from tastemap.operators.matrix import rated_cells
from tastemap.operators.pairs import self_join_tiled
from tastemap.sources.tables import from_rows
from tests.support import create_ratings_from_raters


@pytest.fixture(scope="module")
def raters():
    """Return 900 rater sets that share three users. A few are duplicates or near-duplicates of the previous set."""
    rng = random.Random(7)
    raters_by_item = {}
    extra_raters = set()
    for item_index in range(900):
        if item_index % 30 > 1 or not extra_raters:
            extra_raters = {
                f"u{item_index}-{n}" for n in range(rng.choice([2, 3, 4, 9]))
            }
        elif item_index % 30:
            extra_raters = extra_raters | {f"u{item_index}"}
        raters_by_item[f"b{item_index:03}"] = {"x", "y", "z", *extra_raters}
    return raters_by_item


@pytest.fixture(scope="module")
def cells(spark, raters):
    return rated_cells(create_ratings_from_raters(spark, raters))


def test_tiled_self_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    df = spark.range(200).selectExpr(
        "string(id) AS business_id", "id div 200 AS key", "200 AS size"
    )
    partition_sizes = Counter(
        row[0]
        for row in self_join_tiled(df, ["key"], "size")
        .select(spark_partition_id())
        .collect()
    )
    assert (
        partition_sizes.total() == 200 * 199 // 2
        and max(partition_sizes.values()) < 0.35 * partition_sizes.total()
    )


def test_parity_bitmaps_never_underestimate_overlap(spark):
    rng = random.Random(9)
    users = {
        f"b{n:02}": {f"u{rng.randrange(2 * n * n)}" for _ in range(n * n)}
        for n in range(1, 40)
    }
    groups = RaterSets.of(
        rated_cells(create_ratings_from_raters(spark, users))
    ).groups.selectExpr("*", "n_members AS key")
    bounds = (
        self_join_tiled(groups, ["key"], "n_members")
        .select(*PAIR_KEYS, overlap_upper_bound())
        .collect()
    )
    assert len(bounds) == 39 * 38 // 2
    assert all(
        len(users[a] & users[b]) <= bound <= min(len(users[a]), len(users[b]))
        for a, b, bound in bounds
    )
