"""Tables maintained incrementally from the rating stream. Results don't depend on arrival order or batch boundaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, struct, window, xxhash64

from tastemap.functions.columns import null_to_zero, utc_date
from tastemap.jobs.pair_store import SimilarPairStore
from tastemap.names import CELL_KEYS, ITEM, USER
from tastemap.operators.matrix import (
    star_totals,
    filter_valid_events,
    filter_valid_ratings,
    winning_ratings,
)
from tastemap.operators.quality import event_fault
from tastemap.sources import tables
from tastemap.sources.keyed_table import KeyedTable, stored_index
from tastemap.streaming.runtime import LiveTable, append_to_table, for_each_batch


def ingest_ratings(
    feed: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Deduplicate events and append valid ones to ``landed``, partitioned by day, and the rest to ``quarantine``."""
    events = (
        filter_valid_events(feed)
        .drop("received_at")
        .withColumn("rated_on", utc_date("rated_at"))
    )
    # Write few files per day, but more than one: a live batch is heavily skewed toward the current day.
    writers_per_day = max(2, feed.sparkSession.sparkContext.defaultParallelism // 4)
    events = events.repartition(
        "rated_on", pmod(xxhash64("event_id"), lit(writers_per_day))
    )

    invalid_events = (
        feed.withColumn("reason", event_fault())
        .filter(col("reason").isNotNull())
        .dropDuplicates(["event_id"])
    )

    landed = append_to_table(
        events, f"{output}/landed", interval, partition_by=["rated_on"]
    )
    quarantine = append_to_table(invalid_events, f"{output}/quarantine", interval)
    return LiveTable([*landed.queries, *quarantine.queries], landed.read)


def maintain_rating_matrix(
    feed: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain the latest rating per user and business, with its source ``event_id``.

    Any event takes precedence over a stored rating. Events are ranked by latest ``rated_at``, then highest id,
    so a late-arriving event never overwrites a newer rating.
    """
    table = KeyedTable(feed.sparkSession, f"{output}/table", CELL_KEYS)
    table.create(
        lambda: winning_ratings(ratings).withColumn("event_id", lit(None).cast("long"))
    )
    events = filter_valid_ratings(feed).filter(col("rated_at").isNotNull())
    latest = events.groupBy(*CELL_KEYS).agg(
        F.max(struct("rated_at", "event_id", "stars")).alias("latest")
    )
    latest_ratings = latest.select(*CELL_KEYS, "latest.stars", "latest.event_id")
    return LiveTable(
        [for_each_batch(latest_ratings, table.upsert, output, interval, "update")],
        table.read,
    )


def maintain_user_means(
    feed: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain ``n_new``, ``n_ratings`` and ``mean_rating`` for each user in the feed, including stored ratings."""
    lookup_history = stored_index(star_totals(ratings, USER), [USER])
    stream_totals = (
        filter_valid_events(feed)
        .groupBy(USER)
        .agg(count("*").alias("n_new"), F.sum("stars").alias("total"))
    )

    def with_history(users: DataFrame) -> DataFrame:
        n_ratings = col("n_new") + null_to_zero("n_rows")
        mean_rating = (col("total") + null_to_zero("total_stars")) / n_ratings
        return users.join(lookup_history(users), USER, "left").select(
            USER,
            "n_new",
            n_ratings.alias("n_ratings"),
            mean_rating.alias("mean_rating"),
        )

    return _maintain_aggregate(stream_totals, [USER], output, interval, with_history)


def maintain_item_activity(
    feed: DataFrame, output: str, interval: str | None = None, days: int = 7
) -> LiveTable:
    """Maintain ``n_ratings`` and ``mean_stars`` per business over ``days``-day windows that slide by one UTC day."""
    windows = filter_valid_events(feed).groupBy(
        ITEM, window("rated_at", f"{days} days", "1 day")
    )
    window_stats = windows.agg(
        count("*").alias("n_ratings"), avg("stars").alias("mean_stars")
    )
    activity = window_stats.select(
        ITEM, utc_date("window.start").alias("window_start"), "n_ratings", "mean_stars"
    )
    return _maintain_aggregate(activity, [ITEM, "window_start"], output, interval)


def maintain_similar_items(
    feed: DataFrame, ratings: DataFrame, output: str, interval: str | None = None
) -> LiveTable:
    """Maintain the exact table of similar business pairs, inserting, updating and deleting pairs as ratings arrive."""
    store = SimilarPairStore(feed.sparkSession, output, lambda: ratings)
    return LiveTable(
        [for_each_batch(feed.select(*CELL_KEYS), store.add_ratings, output, interval)],
        store.pairs.read,
    )


def _maintain_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: str,
    interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert the groups updated by each micro-batch into an initially empty table."""
    spark = aggregate.sparkSession
    table = KeyedTable(spark, f"{output}/table", keys)
    table.create(
        lambda: finalize(tables.from_rows(spark, [], aggregate.schema.toDDL()))
    )

    def upsert(batch_label: str, updated_groups: DataFrame) -> None:
        table.upsert(batch_label, finalize(updated_groups))

    return LiveTable(
        [for_each_batch(aggregate, upsert, output, interval, "update")], table.read
    )
