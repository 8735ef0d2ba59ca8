"""Partitioning of business pairs by their first business, without shuffling one row per pair.

An *adjacency list* row packs several pairs with the same first business: its ``_2`` columns are arrays. These rows are
repartitioned by that business and exploded after the shuffle. Later grouping or ranking on that key needs no further
shuffle, so each pair is shuffled once and costs only a few bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    inline,
    size,
    when,
)

from tastemap.functions.columns import null_to_zero
from tastemap.names import ITEM_1, ITEM_2
from tastemap.operators import joins
from tastemap.operators.portions import split_into_chunks

# Small enough for each task to aggregate and sort its pairs in memory.
PAIRS_PER_TASK = 2**20
# This many pairs in adjacency lists take about as much disk space as one rating with its ids.
_PAIRS_PER_RATING = 12


def to_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Convert each pair to a single-element adjacency list."""
    return pairs.withColumns({name: array(name) for name in _right_side_columns(pairs)})


def explode_pairs(adjacency_lists: DataFrame) -> DataFrame:
    """Explode adjacency lists into one row per pair, dropping self-pairs."""
    array_cols = _right_side_columns(adjacency_lists)
    pairs = adjacency_lists.select(
        *adjacency_lists.drop(*array_cols).columns, inline(arrays_zip(*array_cols))
    )
    return pairs.filter(col(ITEM_1) != col(ITEM_2))


def partition_pairs(adjacency_lists: DataFrame) -> list[DataFrame]:
    """Explode adjacency lists of encoded businesses into one or two pair tables, disjoint on the first business.

    The first table is partitioned by that business. The second holds the pairs of hot keys, if any, and is not
    repartitioned, to avoid skew. The input is scanned first to count pairs, so it should be cheap to read.
    """
    regular_lists, hot_pairs, n_pairs = _split_hot_items(adjacency_lists)
    return [_repartition_by_item(regular_lists, n_pairs), *hot_pairs]


def partition_pairs_in_chunks(
    adjacency_lists: DataFrame,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Like :func:`partition_pairs`, but split the first table into :mod:`chunks <tastemap.operators.portions>`."""
    regular_lists, hot_pairs, n_pairs = _split_hot_items(adjacency_lists)
    chunks = split_into_chunks(regular_lists, ITEM_1, n_pairs // _PAIRS_PER_RATING)
    return [
        _repartition_by_item(chunk, n_pairs // len(chunks)) for chunk in chunks
    ], hot_pairs


def _split_hot_items(
    adjacency_lists: DataFrame,
) -> tuple[DataFrame, list[DataFrame], int]:
    pair_counts = adjacency_lists.groupBy(ITEM_1).agg(F.sum(size(ITEM_2)).alias("load"))
    item_if_hot = when(col("load") > joins.TILE_ROWS**2, col(ITEM_1))
    n_pairs, hot_items = pair_counts.agg(
        null_to_zero(F.sum("load")), collect_list(item_if_hot)
    ).first()
    if not hot_items:
        return adjacency_lists, [], n_pairs
    is_hot = col(ITEM_1).isin(hot_items)
    return (
        adjacency_lists.filter(~is_hot),
        [explode_pairs(adjacency_lists.filter(is_hot))],
        n_pairs,
    )


def _repartition_by_item(adjacency_lists: DataFrame, n_pairs: int) -> DataFrame:
    n_partitions = max(
        joins.shuffle_partitions(adjacency_lists.sparkSession),
        n_pairs // PAIRS_PER_TASK,
    )
    return explode_pairs(adjacency_lists.repartition(n_partitions, ITEM_1))


def _right_side_columns(pairs: DataFrame) -> list[str]:
    return [name for name in pairs.columns if name.endswith("_2")]
