"""Test Hilbert curve ordering and its partitioning into balanced shards that support data skipping."""

import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    shiftright,
    spark_partition_id,
)

from tastemap.llm import sharding
from tastemap.llm.hilbert import hilbert_key
from tastemap.llm.sharding import shard_along_curve, compute_shard_stats, write_shards
from tastemap.sources.tables import from_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    get_physical_plan,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, score double, text string, shard string"


def make_edge_case_rows():
    rng = random.Random(1)
    scores = [None, float("nan"), float("inf"), -1.5, 0.0, 2.0]
    rows = [
        (
            doc_id,
            rng.choice(["hot", "hot", "é", "", None]),
            rng.choice(scores),
            "x" * rng.randrange(90),
        )
        for doc_id in range(150)
    ]
    rows += [
        *rows[:5],
        (None, None, None, None),
        (900, "long", 1.0, "x" * 300_000),
        (901, "hot", 2.0, ""),
    ]
    return [(*row, "stale") for row in rows]


@pytest.mark.parametrize("n_axes, n_bits", [(1, 4), (2, 4), (3, 3), (4, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, n_bits):
    coordinates = [
        shiftright("id", axis * n_bits) % (1 << n_bits) for axis in range(n_axes)
    ]
    path = sorted(
        spark.range(1 << n_axes * n_bits)
        .select(hilbert_key(coordinates, n_bits), *coordinates)
        .collect()
    )
    assert [key for key, *_ in path] == list(range(len(path)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(path)
    )


def test_sharding_matches_reference_implementation(spark):
    def get_hilbert_index(x, y, side=16):
        """Compute the Hilbert index using the standard recursion over quadrants."""
        if side == 1:
            return 0
        half = side // 2
        quadrant = [[0, 1], [3, 2]][x // half][y // half]
        x, y = x % half, y % half
        reflected = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
        return quadrant * half * half + get_hilbert_index(*reflected, half)

    def quantize(row, column):
        return (
            16
            * bisect_left(sorted(other[column] for other in rows), row[column])
            // len(rows)
        )

    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice("aaaabcdefghij"), rng.expovariate(1))
        for doc_id in range(400)
    ]
    sorted_rows = sorted(
        rows,
        key=lambda row: (get_hilbert_index(quantize(row, 1), quantize(row, 2)), row[0]),
    )
    input_df = from_rows(spark, rows, "doc_id long, source string, score double")
    sharded_df = shard_along_curve(
        input_df, ["source", "score"], n_shards=8, n_bits=4
    ).select("shard", "slot", "doc_id")
    assert sorted(sharded_df.collect()) == [
        (*divmod(i, 50), row[0]) for i, row in enumerate(sorted_rows)
    ]


def test_edge_case_rows_form_balanced_contiguous_shards(spark):
    input_df = with_clashing_columns(from_rows(spark, make_edge_case_rows(), SCHEMA))
    sharded_df = shard_along_curve(input_df, ["source", "score"], n_shards=7)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(sharded_df))
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        (row[0], row[3]) for row in make_edge_case_rows()
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert [row.slot for row in rows] == [
        slot for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    sort_keys = [
        (row.curve_key, -1 if row.doc_id is None else row.doc_id) for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (0, -1)
    assert_clashing_columns_preserved(rows)


def test_weighted_shards_are_within_one_row_of_the_mean(spark):
    input_df = spark.range(500).select(
        col("id").alias("doc_id"), nullif(col("id") % 97, lit(5)).alias("size")
    )
    totals = defaultdict(int)
    for row in shard_along_curve(
        input_df, ["size"], n_shards=9, weight=col("size")
    ).collect():
        totals[row.shard] += row.size or 1
    assert len(totals) == 9 and all(
        abs(total - sum(totals.values()) / 9) <= 96 for total in totals.values()
    )


def test_written_shards_have_narrow_ranges_and_contiguous_slots(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "pow(2, id % 64) AS x", "format_string('%02d', id div 64) AS y"
    )
    write_shards(
        shard_along_curve(grid_df, ["x", "y"], n_shards=16), str(tmp_path / "shards")
    )
    shard_stats = compute_shard_stats(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    extents = [
        (row.n_rows, row.max_x / row.min_x, int(row.max_y) - int(row.min_y))
        for row in shard_stats
    ]
    assert extents == [(256, 2**15, 15)] * 16
    shard_rows = spark.read.parquet(str(tmp_path / "shards" / "shard=3")).collect()
    assert sorted(row.slot for row in shard_rows) == list(range(256))


@pytest.mark.parametrize("id_column", ["doc_id", "text"])
def test_size_hint_does_not_change_shard_assignments(spark, monkeypatch, id_column):
    def collect_assignments(size):
        sharded_df = shard_along_curve(
            input_df, ["source", "score"], n_shards=7, id_column=id_column, size=size
        )
        return sorted(
            sharded_df.select("shard", "slot", "curve_key", id_column).collect()
        )

    monkeypatch.setattr(sharding, "RANGE_BYTES", 2_000)
    input_df = from_rows(spark, make_edge_case_rows(), SCHEMA)
    assert collect_assignments(length("text") - 5) == collect_assignments(None)


def test_sort_partitions_are_balanced_by_bytes_when_large_rows_are_adjacent(
    spark, monkeypatch
):
    def stored_spy(sorted_df, purpose):
        assert not re.search("Python|Pandas|InArrow", get_physical_plan(sorted_df))
        partition_bytes.extend(
            row[1]
            for row in sorted_df.groupBy(spark_partition_id())
            .agg(F.sum("row.length"))
            .collect()
        )
        return original_stored(sorted_df, purpose)

    partition_bytes = []
    original_stored = sharding.stored
    monkeypatch.setattr(sharding, "stored", stored_spy)
    monkeypatch.setattr(sharding, "RANGE_BYTES", 10**7)
    input_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 20 = 0, 100000, 100 + id % 500) AS length"
    )
    shard_along_curve(input_df, ["length"], n_shards=4, size=col("length"))
    assert len(partition_bytes) == 11 and max(partition_bytes) < 1.1 * 10**7


@pytest.mark.parametrize(
    "n_rows, is_sized", [(0, False), (3, False), (0, True), (3, True)]
)
def test_fewer_rows_than_shards(spark, n_rows, is_sized):
    input_df = from_rows(spark, make_edge_case_rows()[:n_rows], SCHEMA)
    size = length("text") if is_sized else None
    rows = shard_along_curve(
        input_df, ["source", "score"], n_shards=40, size=size
    ).collect()
    assert len({row.shard for row in rows}) == n_rows and all(
        row.slot == 0 for row in rows
    )
