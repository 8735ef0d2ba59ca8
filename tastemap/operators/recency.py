"""Temporal train/validation split: hold out each user's latest ratings to simulate predicting future ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros, when

from tastemap.names import CELL_KEYS, USER
from tastemap.operators.joins import join_dimension
from tastemap.operators.matrix import filter_valid_ratings
from tastemap.operators.ordering import with_row_index
from tastemap.workspace import checkpoint

TRAIN, VALIDATION = "train", "validation"
HOLDOUT_PCT = 20

_RECENCY_ORDER = ("is_event", "rated_micros", "number")


def split_by_recency(
    ratings: DataFrame, feed: DataFrame, holdout_pct: int = HOLDOUT_PCT
) -> DataFrame:
    """Return the latest valid ``stars`` per user and business, with the user's ``n_items``, ``recency`` and ``split_name``.

    Events sort after stored ratings, by ``rated_at`` and then id. ``recency`` ranks a user's ratings from 1, latest
    first. The latest ``holdout_pct`` percent, rounded down, go to validation, so every user keeps at least one training
    rating. Ranks are computed over range partitions to avoid sorting a heavy user's ratings in a single task.
    """
    if not 0 <= holdout_pct < 100:
        raise ValueError(f"holdout_pct must lie in [0, 100), not {holdout_pct}")
    stored = filter_valid_ratings(ratings).select(
        *CELL_KEYS, lit(False), lit(0).cast("long"), "line_no", "stars"
    )
    events = filter_valid_ratings(feed).filter(col("rated_at").isNotNull())
    events = events.select(
        *CELL_KEYS, lit(True), unix_micros("rated_at"), "event_id", "stars"
    )
    history = stored.union(events).toDF(*CELL_KEYS, *_RECENCY_ORDER, "stars")
    latest = history.groupBy(*CELL_KEYS).agg(
        F.max(struct(*_RECENCY_ORDER, "stars")).alias("latest")
    )
    latest = checkpoint(latest.select(*CELL_KEYS, "latest.*"))

    user_counts = latest.groupBy(USER).agg(count("*").alias("n_items"))
    indexed = join_dimension(
        with_row_index(latest, _RECENCY_ORDER, "n_earlier", groups=[USER]),
        user_counts,
        [USER],
    )
    recency = col("n_items") - col("n_earlier")
    split_name = when(
        100 * recency <= holdout_pct * col("n_items"), VALIDATION
    ).otherwise(TRAIN)
    return indexed.select(
        *CELL_KEYS,
        "stars",
        "n_items",
        recency.alias("recency"),
        split_name.alias("split_name"),
    )
