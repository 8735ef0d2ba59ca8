"""Exact k-nearest-neighbour search over businesses, by Jaccard similarity of their rater sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tastemap.names import (
    CELL_KEYS,
    ITEM,
    ITEM_1,
    ITEM_2,
    NEIGHBOR,
    PAIR_KEYS,
    SIZE_COLUMNS,
    USER,
)
from tastemap.operators.audiences import FINGERPRINT, fingerprint
from tastemap.operators.fans import to_adjacency_lists, partition_pairs
from tastemap.operators.histories import UserHistories, to_user_histories
from tastemap.operators.jaccard import jaccard
from tastemap.operators.joins import join_dimension, semi_join, salted_join
from tastemap.operators.ordering import top_k
from tastemap.operators.overlap import (
    RatersByActivity,
    count_shared_raters,
    find_shared_raters,
)
from tastemap.operators.pairs import (
    add_side_suffix,
    symmetrize_pairs,
    canonical_pairs,
    self_join_small_groups,
)
from tastemap.workspace import checkpoint


def nearest_items(
    cells: DataFrame | UserHistories,
    k: int = 10,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Find each business's ``k`` most similar businesses that share a rater with it, breaking ties by smaller id.

    ``sources`` and ``targets`` are tables of business ids that restrict the queried businesses and their
    eligible neighbours, respectively.
    """
    histories = to_user_histories(cells)
    encoded_filters = (
        items and checkpoint(histories.items.encode(items.select(ITEM), ITEM))
        for items in (sources, targets)
    )
    return histories.items.decode(
        nearest_encoded_items(histories, k, *encoded_filters), NEIGHBOR, ITEM
    )


def nearest_pairs(cells: DataFrame | UserHistories, k: int = 10) -> DataFrame:
    """Return :func:`nearest_items` as distinct canonical pairs, with ``is_mutual`` if each is in the other's top ``k``."""
    histories = to_user_histories(cells)
    directed = (
        nearest_encoded_items(histories, k)
        .select(ITEM, NEIGHBOR, "similarity")
        .toDF(*PAIR_KEYS, "similarity")
    )
    pairs = (
        canonical_pairs(directed)
        .groupBy(*PAIR_KEYS, "similarity")
        .agg((count("*") == 2).alias("is_mutual"))
    )
    return histories.items.decode(pairs, *PAIR_KEYS)


def nearest_encoded_items(
    histories: UserHistories,
    k: int,
    sources: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`nearest_items` on encoded ids. Each business's overlaps are counted and ranked in one partition."""
    sized_histories = histories.keeping().with_coded_users()[0].with_audience_size()
    adjacency_lists = sized_histories.fans(sources)
    if sized_histories.busy is not None:
        candidates = _heavy_user_candidate_pairs(
            sized_histories.busy, k, sources, targets
        )
        adjacency_lists = adjacency_lists.unionByName(
            to_adjacency_lists(
                symmetrize_pairs(
                    _shared_heavy_users(sized_histories.raters, candidates)
                )
            )
        )

    def score_and_rank(co_ratings: DataFrame) -> DataFrame:
        pairs = count_shared_raters(co_ratings).select(
            *PAIR_KEYS, "n_common", jaccard(col("n_common")).alias("similarity")
        )
        return rank_neighbors(
            _filter_by_items(_filter_by_items(pairs, sources, ITEM_1), targets, ITEM_2),
            k,
        )

    return reduce(
        DataFrame.union, map(score_and_rank, partition_pairs(adjacency_lists))
    )


def rank_neighbors(
    directed_pairs: DataFrame, k: int, metric: str = "similarity"
) -> DataFrame:
    """Return the top ``k`` target businesses by ``metric`` for each source business, as ``neighbor_id``."""
    neighbors = directed_pairs.withColumnsRenamed({ITEM_1: ITEM, ITEM_2: NEIGHBOR})
    ranked = top_k(neighbors, [ITEM], [desc(metric), NEIGHBOR], k)
    return ranked.select(ITEM, "rank", NEIGHBOR, "n_common", metric)


def _filter_by_items(
    rows: DataFrame, items: DataFrame | None, key: str = ITEM
) -> DataFrame:
    return (
        rows
        if items is None
        else join_dimension(
            rows, items.select(col(ITEM).alias(key)), [key], "left_semi"
        )
    )


def _heavy_user_candidate_pairs(
    heavy_cells: DataFrame, k: int, sources: DataFrame | None, targets: DataFrame | None
) -> DataFrame:
    """Return the pairs that can reach the top ``k`` even if they share only heavy users.

    Businesses with the same heavy raters share equally many of them with any other business, so the smaller
    rater set is the more similar. Only the ``k + 1`` smallest of each such group (one may be the business
    itself) can reach the top ``k`` through heavy users alone, so pruning the rest doesn't change the result.
    """
    fingerprints = (
        _filter_by_items(heavy_cells, targets)
        .groupBy(ITEM, "n_users")
        .agg(*fingerprint())
    )
    smallest_per_group = top_k(fingerprints, FINGERPRINT, ["n_users", ITEM], k + 1)
    left = add_side_suffix(_filter_by_items(heavy_cells, sources), 1, [USER])
    right = add_side_suffix(
        checkpoint(_filter_by_items(heavy_cells, smallest_per_group)), 2, [USER]
    )
    matches = salted_join(left, right, [USER]).filter(col(ITEM_1) != col(ITEM_2))
    return canonical_pairs(matches.select(*PAIR_KEYS, *SIZE_COLUMNS))


def _shared_heavy_users(raters: RatersByActivity, candidates: DataFrame) -> DataFrame:
    """Return one row per pair and shared heavy user, for pairs that are in ``candidates`` or share a light user."""
    light_user_pairs = self_join_small_groups(
        semi_join(raters.casual, raters.busy.select(ITEM)), [USER]
    )
    pairs = (
        light_user_pairs.select(*PAIR_KEYS, *SIZE_COLUMNS)
        .unionByName(candidates)
        .distinct()
    )
    return checkpoint(
        find_shared_raters(pairs, raters.busy.select(*CELL_KEYS)).select(
            *PAIR_KEYS, *SIZE_COLUMNS
        )
    )
