"""The user-by-business rating matrix and its per-user and per-business aggregates.

*Ratings* are raw rows, including duplicates and invalid records. *Cells* are the distinct user-business pairs,
regardless of their stars. The *matrix* has one valid rating per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    max_by,
    shiftright,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from tastemap.functions.columns import (
    explode_records,
    has_ids,
    is_finite,
    null_to_zero,
    floor_power_of_two,
)
from tastemap.names import CELL_KEYS, ITEM, USER
from tastemap.operators.joins import join_dimension
from tastemap.operators.ordering import with_row_index
from tastemap.workspace import checkpoint


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows with both ids and finite stars. Values outside the rating scale are kept unchanged."""
    return ratings.filter(has_ids() & is_finite("stars"))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the valid rating events that have a ``rated_at``, deduplicated by ``event_id``.

    On a stream, deduplication state has no watermark, so a duplicate is dropped however late it arrives.
    """
    return (
        filter_valid_ratings(events)
        .filter(col("rated_at").isNotNull())
        .dropDuplicates(["event_id"])
    )


def rated_cells(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs."""
    return ratings.filter(has_ids()).select(*CELL_KEYS).distinct()


def starred_cells(ratings: DataFrame) -> DataFrame:
    """Return each cell with its latest finite ``stars``, or null if it has none."""
    latest_stars = max_by("stars", when(is_finite("stars"), col("line_no")))
    return (
        ratings.filter(has_ids()).groupBy(*CELL_KEYS).agg(latest_stars.alias("stars"))
    )


def rating_matrix(ratings: DataFrame, order: Column | str = "line_no") -> DataFrame:
    """Deduplicate valid ratings to one row per cell, keeping the last ``stars`` by ``order``.

    ``n_rows`` and ``total_stars`` cover all of the cell's valid rows, because means include duplicates.
    """
    by_cell = filter_valid_ratings(ratings).groupBy(*CELL_KEYS)
    return by_cell.agg(
        max_by("stars", order).alias("stars"),
        count("*").alias("n_rows"),
        F.sum("stars").alias("total_stars"),
    )


def winning_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per cell, with only the ids and ``stars``."""
    return rating_matrix(ratings).select(*CELL_KEYS, "stars")


def star_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_rows`` and ``total_stars`` of the valid ratings per key, including duplicates."""
    by_key = filter_valid_ratings(ratings).groupBy(*keys)
    return by_key.agg(count("*").alias("n_rows"), F.sum("stars").alias("total_stars"))


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user, including repeat ratings of a business."""
    by_user = filter_valid_ratings(ratings).groupBy(USER)
    return by_user.agg(count("*").alias("n_ratings"), avg("stars").alias("mean_rating"))


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute each business's valid rating count, rater count, and mean and standard deviation of stars."""
    by_item = filter_valid_ratings(ratings).groupBy(ITEM)
    stddev = when(F.min("stars") < F.max("stars"), stddev_pop("stars")).otherwise(0.0)
    return by_item.agg(
        count("*").alias("n_ratings"),
        count_distinct(USER).alias("n_raters"),
        avg("stars").alias("mean_rating"),
        stddev.alias("stddev_rating"),
    )


def count_raters_per_item(cells: DataFrame) -> DataFrame:
    """Count each business's raters as ``n_users``."""
    return cells.groupBy(ITEM).agg(count("*").alias("n_users"))


def with_audience_size(cells: DataFrame) -> DataFrame:
    """Add the business's ``n_users`` to each cell, so pairs built from the cells need no join for their set sizes."""
    return join_dimension(
        cells.select(*CELL_KEYS), count_raters_per_item(cells), [ITEM]
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct users who have rated a business."""
    return ratings.filter(has_ids()).select(USER).distinct()


def item_count(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_items``, the number of businesses that have a rater."""
    return ratings.filter(has_ids()).agg(count_distinct(ITEM).alias("n_items"))


def user_index(ratings: DataFrame) -> DataFrame:
    """Assign each rater a zero-based ``user_index`` in id order."""
    return with_row_index(distinct_users(ratings), [USER], "user_index")


def incidence_matrix(ratings: DataFrame) -> DataFrame:
    """Return the cells as integer coordinates ``item_index`` and ``user_index``, both dense and in id order."""
    items = with_row_index(
        ratings.filter(has_ids()).select(ITEM).distinct(), [ITEM], "item_index"
    )
    indexed = join_dimension(
        join_dimension(rated_cells(ratings), user_index(ratings), [USER]), items, [ITEM]
    )
    return indexed.select("item_index", "user_index", ITEM)


def item_user_sets(ratings: DataFrame, block_size: int = 1000) -> DataFrame:
    """Collect each business's raters in ascending order, split into blocks to bound row size for popular businesses."""
    cells = checkpoint(rated_cells(ratings))
    indexed = with_row_index(cells, [USER], "position", groups=[ITEM])
    blocks = indexed.groupBy(
        ITEM, floor(col("position") / block_size).alias("block_no")
    ).agg(sort_array(collect_list(USER)).alias("user_ids"))
    return join_dimension(blocks, count_raters_per_item(cells), [ITEM])


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's distinct businesses into a sorted array, bounded by the total number of businesses.

    Cells are deduplicated first, so duplicates are never shuffled to the task that aggregates a user.
    """
    by_user = rated_cells(ratings).groupBy(USER)
    return by_user.agg(
        sort_array(collect_list(ITEM)).alias("business_ids"),
        count("*").alias("n_items"),
    )


def degrees(cells: DataFrame) -> DataFrame:
    """Count the cells of every user and business, as ``side``, ``id`` and ``degree``."""
    endpoints = explode_records(
        [{"side": "user", "id": col(USER)}, {"side": "business", "id": col(ITEM)}]
    )
    return cells.select(endpoints).groupBy("side", "id").agg(count("*").alias("degree"))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact user, business and cell counts and the matrix density."""
    is_user = col("side") == "user"
    shape = degrees(rated_cells(ratings)).agg(
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_items"),
        null_to_zero(F.sum(when(is_user, col("degree")))).alias("n_cells"),
    )
    n_possible_cells = col("n_users").cast("double") * col("n_items")
    return shape.withColumn("density", try_divide("n_cells", n_possible_cells))


def degree_distribution(ratings: DataFrame) -> DataFrame:
    """Group users and businesses into power-of-two degree buckets, counting the pairs a self-join would produce."""
    degree = col("degree")
    by_bucket = degrees(rated_cells(ratings)).groupBy(
        "side", floor_power_of_two("degree").alias("min_degree")
    )
    return by_bucket.agg(
        count("*").alias("n_ids"),
        F.sum(degree).alias("n_cells"),
        F.max(degree).alias("max_degree"),
        F.sum(shiftright(degree * (degree - 1), 1)).alias("n_pairs"),
    )
