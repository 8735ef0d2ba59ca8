"""Operators on business pairs. Columns that describe one side of a pair end in ``_1`` or ``_2``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tastemap.functions.columns import explode_records
from tastemap.names import ITEM, ITEM_1, ITEM_2, PAIR_KEYS
from tastemap.operators.joins import (
    join_dimension,
    semi_join,
    shuffle_partitions,
    salted_join,
    tiles_per_side,
)


def add_side_suffix(
    df: DataFrame, side: int, shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Append ``_1`` or ``_2`` to every column name except those in ``shared_cols``."""
    return df.toDF(
        *[name if name in shared_cols else f"{name}_{side}" for name in df.columns]
    )


def join_both_sides(
    pairs: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a dimension table with one row per business to both sides of each pair."""
    return join_dimension(
        join_dimension(pairs, add_side_suffix(items, 2), [ITEM_2], how),
        add_side_suffix(items, 1),
        [ITEM_1],
        how,
    )


def explode_pair_items(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one per business id."""
    return pairs.select(explode(array(*PAIR_KEYS)).alias(ITEM))


def filter_rows_by_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the rows whose business appears on either side of any pair."""
    return semi_join(rows, explode_pair_items(pairs))


def swap_sides(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the ``_1`` and ``_2`` columns in rows that match ``condition``."""
    return pairs.withColumns(
        {
            name: when(condition, col(opposite)).otherwise(col(name))
            for name, opposite in _side_swap_mapping(pairs).items()
        }
    )


def canonical_pairs(pairs: DataFrame) -> DataFrame:
    """Normalize each pair so that the smaller id comes first."""
    return swap_sides(pairs, col(ITEM_1) > col(ITEM_2))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    swap_mapping = _side_swap_mapping(pairs)
    forward = {name: col(name) for name in pairs.columns}
    backward = {name: col(swap_mapping.get(name, name)) for name in pairs.columns}
    return pairs.select(explode_records([forward, backward]))


def sort_pairs(pairs: DataFrame) -> DataFrame:
    """Sort pairs by the first id, then the second."""
    return pairs.orderBy(*PAIR_KEYS)


def self_join_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join on ``keys``, returning one canonical row per business pair in each group.

    The caller must bound the group sizes. Both sides of the join reuse the same shuffle.
    """
    joined = (
        add_side_suffix(rows, 1, keys)
        .hint("merge")
        .join(add_side_suffix(rows, 2, keys), list(keys))
    )
    return joined.filter(col(ITEM_1) < col(ITEM_2))


def self_join_tiled(rows: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Like :func:`self_join_small_groups`, but for groups of any size. ``size_col`` must hold each row's group size.

    Large groups are hashed into buckets. Each pair of buckets, including a bucket with itself, is joined in its own tile.
    """
    n_buckets = tiles_per_side(size_col)
    bucketed = rows.withColumn("_part", pmod(F.hash(ITEM), n_buckets))
    replicated = bucketed.withColumn("_other", explode(sequence(lit(0), n_buckets - 1)))
    tile_coords = {
        "_row": least("_part", "_other"),
        "_column": greatest("_part", "_other"),
    }
    tiles = replicated.withColumns(tile_coords).drop("_other")
    tile_keys = [*keys, *tile_coords]
    # An explicit partition count stops AQE from coalescing tiles based on their small size in bytes.
    joined = self_join_small_groups(
        tiles.repartition(shuffle_partitions(rows.sparkSession), *tile_keys), tile_keys
    )
    belongs_to_tile = (col("_part_1") != col("_part_2")) | (
        col("_row") == col("_column")
    )
    return joined.filter(belongs_to_tile).drop("_part_1", "_part_2", *tile_coords)


def self_join_skewed_groups(
    rows: DataFrame, keys: Sequence[str], focus_col: str | None = None
) -> DataFrame:
    """Like :func:`self_join_small_groups`, but for groups of any size. Use when the result must list every pair.

    Large groups are tiled across many tasks. ``focus_col`` names a boolean column; only pairs in which it is true
    for at least one business are generated.
    """
    left = add_side_suffix(rows.filter(col(focus_col)) if focus_col else rows, 1, keys)
    joined = salted_join(
        left, add_side_suffix(rows, 2, keys), keys, same_keys=not focus_col
    )
    is_canonical = col(ITEM_1) < col(ITEM_2)
    return (
        canonical_pairs(joined.filter(is_canonical | ~col(f"{focus_col}_2")))
        if focus_col
        else joined.filter(is_canonical)
    )


def _side_swap_mapping(pairs: DataFrame) -> dict[str, str]:
    columns = pairs.columns
    base_names = [
        name[:-2]
        for name in columns
        if name.endswith("_1") and f"{name[:-2]}_2" in columns
    ]
    return {
        f"{base}_{side}": f"{base}_{other}"
        for base in base_names
        for side, other in ((1, 2), (2, 1))
    }
