"""Neighbour weights for prediction requests, computed by co-partitioning requests and co-ratings by business."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, explode, when

from tastemap.functions.columns import null_to_zero
from tastemap.functions.metrics import moment_aggregates, pearson_weight
from tastemap.names import ITEM, ITEM_1, ITEM_2, NEIGHBOR, PAIR_KEYS, USER
from tastemap.operators.codes import CODE
from tastemap.operators.fans import (
    to_adjacency_lists,
    partition_pairs_in_chunks,
    explode_pairs,
)
from tastemap.operators.histories import UserHistories
from tastemap.operators.joins import join_dimension, broadcast_if_small
from tastemap.operators.overlap import find_shared_raters
from tastemap.operators.pairs import (
    add_side_suffix,
    symmetrize_pairs,
    canonical_pairs,
    join_both_sides,
)
from tastemap.workspace import checkpoint, release_checkpoint

# Takes a rating's ``tag`` and returns whether the rating is visible to the row's ``view``.
VisibilityFilter = Callable[[Column], Column]
# Takes all neighbours of a set of pairs and returns the aggregated or filtered result.
NeighborAggregator = Callable[[DataFrame], DataFrame]


def aggregate_weighted_neighbors(
    pairs: DataFrame,
    histories: UserHistories,
    heavy_candidates: DataFrame | None,
    aggregator: NeighborAggregator,
    is_visible: VisibilityFilter | None = None,
) -> DataFrame:
    """Compute the weighted neighbours of distinct encoded ``pairs`` and apply ``aggregator`` to them.

    Each neighbour row has ``neighbor_id``, ``n_common``, ``weight`` and ``stars``. A light user's neighbours are all
    their other businesses; ``heavy_candidates`` supplies those of heavy users. With ``is_visible``, a pair uses only
    the ratings visible to its view. Businesses are processed in chunks because the exploded co-ratings are far
    larger than the rating history.
    """
    candidates = join_dimension(
        pairs.withColumnRenamed(ITEM, ITEM_1),
        add_side_suffix(histories.lists.drop(CODE), 2, [USER]),
        [USER],
    )
    if heavy_candidates is not None:
        column_mapping = {
            ITEM: ITEM_1,
            NEIGHBOR: ITEM_2,
            "stars": "stars_2",
            "tag": "tag_2",
        }
        candidates = candidates.unionByName(
            to_adjacency_lists(heavy_candidates.withColumnsRenamed(column_mapping))
        )
    candidates = checkpoint(candidates)
    co_ratings = histories.fans(focus=candidates.select(col(ITEM_1).alias(ITEM)))
    if histories.busy is not None:
        co_ratings = co_ratings.unionByName(
            _heavy_user_co_ratings(explode_pairs(candidates), histories.busy)
        )

    colocated_chunks, skewed_chunks = partition_pairs_in_chunks(
        candidates.unionByName(co_ratings, allowMissingColumns=True)
    )
    request_columns = [name for name in pairs.columns if name != ITEM]
    weighted_chunks = [
        _compute_weights_by_window(rows, request_columns, is_visible)
        for rows in colocated_chunks
    ]
    weighted_chunks += [
        _compute_weights_by_join(rows, is_visible) for rows in skewed_chunks
    ]
    pair_columns = col(ITEM_1).alias(ITEM), col(ITEM_2).alias(NEIGHBOR)
    columns = (
        *request_columns,
        *pair_columns,
        null_to_zero("n_common").alias("n_common"),
        "weight",
        "stars",
    )
    aggregates = [
        checkpoint(aggregator(rows.select(*columns))) for rows in weighted_chunks
    ]
    release_checkpoint(candidates)
    return reduce(DataFrame.unionByName, aggregates)


def _heavy_user_co_ratings(pairs: DataFrame, heavy_cells: DataFrame) -> DataFrame:
    eligible_pairs = join_both_sides(
        pairs.select(*PAIR_KEYS),
        broadcast_if_small(heavy_cells.select(ITEM).distinct()),
    )
    return to_adjacency_lists(
        symmetrize_pairs(
            checkpoint(
                find_shared_raters(
                    canonical_pairs(eligible_pairs).distinct(), heavy_cells
                ).drop(USER)
            )
        )
    )


def _compute_weights_by_window(
    rows: DataFrame, request_columns: list[str], is_visible: VisibilityFilter | None
) -> DataFrame:
    """Aggregate each pair's co-ratings into one row, then use a window to copy its weight to the pair's request rows."""
    keys = list(PAIR_KEYS)
    if is_visible:
        views = when(_is_request_row(), array("view")).otherwise(
            collect_set("view").over(Window.partitionBy(keys))
        )
        rows = rows.withColumn("views", views).withColumn("view", explode("views"))
        rows = rows.filter(
            (_is_request_row() | is_visible(col("tag_1"))) & is_visible(col("tag_2"))
        )
        keys.append("view")
    moments = rows.groupBy(*dict.fromkeys([*keys, *request_columns])).agg(
        *_co_rating_moments(), F.max("stars_2").alias("stars")
    )
    metrics = {"n_common": col("n_common"), "weight": pearson_weight()}
    pair_metrics = {
        name: F.max(when(~_is_request_row(), expr)).over(Window.partitionBy(keys))
        for name, expr in metrics.items()
    }
    return moments.withColumns(pair_metrics).filter(_is_request_row())


def _compute_weights_by_join(
    rows: DataFrame, is_visible: VisibilityFilter | None
) -> DataFrame:
    keys = list(PAIR_KEYS)
    candidates = rows.filter(_is_request_row())
    co_ratings = rows.filter(~_is_request_row())
    if is_visible:
        candidates = candidates.filter(is_visible(col("tag_2")))
        co_ratings = join_dimension(
            co_ratings.drop("view"),
            candidates.select(*PAIR_KEYS, "view").distinct(),
            PAIR_KEYS,
        )
        co_ratings = co_ratings.filter(
            is_visible(col("tag_1")) & is_visible(col("tag_2"))
        )
        keys.append("view")
    weights = (
        co_ratings.groupBy(keys)
        .agg(*_co_rating_moments())
        .select(*keys, "n_common", pearson_weight().alias("weight"))
    )
    return join_dimension(
        candidates.withColumnRenamed("stars_2", "stars"), weights, keys, "left"
    )


def _is_request_row() -> Column:
    """Return whether a row is a request's candidate neighbour. The other rows are co-ratings, with a null user id."""
    return col(USER).isNotNull()


def _co_rating_moments() -> list[Column]:
    return moment_aggregates(col("stars_1"), col("stars_2"))
