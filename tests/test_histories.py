"""Tests for the encoded rating matrix and the item pairs generated from it."""

from pyspark.sql.functions import spark_partition_id

from tastemap.operators import joins, overlap
from tastemap.operators.codes import IdEncoding
from tastemap.operators.fans import partition_pairs
from tastemap.operators.histories import UserHistories
from tastemap.operators.matrix import starred_cells, winning_ratings
from tastemap.sources.tables import from_rows, read_table
from tests.support import assert_rows_equal, ratings_of


def test_id_encoding_is_dense_and_preserves_order(spark, as_if_large):
    ids = ["", " a", "B", "a", "é", "😀", *map(str, range(50))]
    encoding = IdEncoding.of(
        from_rows(spark, [[name] for name in ids * 2], "name string"), "name"
    )
    assert_rows_equal(
        encoding.table, [(name, code) for code, name in enumerate(sorted(ids))]
    )


def test_encoding_round_trip_preserves_all_cells(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_CASUAL_RATINGS", 20)
    ratings = read_table(spark, odd_dir, "ratings")
    histories, user_encoding = UserHistories.of(
        ratings, starred_cells
    ).with_coded_users()
    assert histories.busy is not None
    for encoded, build_expected in (
        (histories, starred_cells),
        (histories.with_stars(), winning_ratings),
    ):
        cells = user_encoding.decode(
            encoded.items.decode(encoded.cells, "business_id"), "user_id"
        )
        assert_rows_equal(cells, build_expected(ratings).toArrow())


def test_hot_business_pairs_stay_distributed_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 5)
    ratings = ratings_of(
        spark, [(f"u{n}", item, 3.0) for n in range(200) for item in ("a_hot", f"b{n}")]
    )
    colocated_pairs, distributed_pairs = partition_pairs(
        UserHistories.of(ratings).fans()
    )
    assert_rows_equal(colocated_pairs, [(code, 0) for code in range(1, 201)])
    assert_rows_equal(distributed_pairs, [(0, code) for code in range(1, 201)])
    assert distributed_pairs.select(spark_partition_id()).distinct().count() == 4
