"""Collaborative filtering on many subsets of one rating history at once, for cross-validation and backtests.

Each request has a ``view`` (a fold or a week), each rating has a ``tag``, and a predicate decides which tags are visible
to a view. Tagged ratings are shuffled to each business once, and each view that needs a pair aggregates only its
visible ratings. The history is therefore never replicated, regardless of the number of views.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lead,
    lit,
    max_by,
    pmod,
    struct,
)

from tastemap.functions.columns import utc_week_start
from tastemap.names import CELL_KEYS, ITEM, USER
from tastemap.operators import item_cf
from tastemap.operators.histories import UserHistories
from tastemap.operators.item_cf import CfSettings
from tastemap.operators.joins import join_dimension
from tastemap.operators.matrix import filter_valid_events, filter_valid_ratings
from tastemap.operators.neighbors import VisibilityFilter, aggregate_weighted_neighbors
from tastemap.workspace import checkpoint


def predict_out_of_fold(
    ratings: DataFrame, n_folds: int = 5, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Predict each cell's latest rating using only the other folds. Its ``fold`` is ``line_no`` modulo ``n_folds``."""
    fold = pmod(F.max("line_no"), lit(n_folds)).cast("int")
    latest_aggs = max_by("stars", "line_no").alias("stars"), fold.alias("tag")
    history = UserHistories.of(
        filter_valid_ratings(ratings),
        lambda rows: rows.groupBy(*CELL_KEYS).agg(*latest_aggs),
    )
    history, user_encoding = history.with_coded_users()
    totals = history.cells.withColumns({"n_rows": lit(1), "total_stars": col("stars")})
    requests = history.cells.withColumnRenamed("tag", "view")
    predictions = _predict(
        requests, history, totals, lambda tag: tag != col("view"), settings
    )
    return user_encoding.decode(predictions, USER).withColumnRenamed("view", "fold")


def predict_week_by_week(
    ratings: DataFrame, feed: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Predict each valid event from the stored ratings and the events before its ``week_start``."""
    events = filter_valid_events(feed).select(
        "event_id", *CELL_KEYS, "stars", "rated_at"
    )
    events = checkpoint(events.withColumn("view", utc_week_start("rated_at")))
    rows = filter_valid_ratings(ratings).select("line_no", *CELL_KEYS, "stars")
    versions = UserHistories.of(
        rows.unionByName(events, allowMissingColumns=True), _build_rating_versions
    )
    open_ended_tag = struct("tag.week", lit(None).cast("date").alias("replaced_in"))

    def is_current(tag: Column) -> Column:
        is_effective = tag["week"].isNull() | (tag["week"] < col("view"))
        return is_effective & (
            tag["replaced_in"].isNull() | (col("view") <= tag["replaced_in"])
        )

    totals = versions.cells.withColumn("tag", open_ended_tag)
    predictions = _predict(
        checkpoint(versions.items.encode(events, ITEM)),
        versions,
        totals,
        is_current,
        settings,
    )
    return predictions.withColumnRenamed("view", "week_start")


def _build_rating_versions(rows: DataFrame) -> DataFrame:
    """Return one version of each cell per week in which it was rated. The stored rating has a null week and sorts first."""
    versions = rows.groupBy(*CELL_KEYS, col("view").alias("week")).agg(
        max_by("stars", struct("line_no", "rated_at", "event_id")).alias("stars"),
        count("*").alias("n_rows"),
        F.sum("stars").alias("total_stars"),
    )
    replaced_in = lead("week").over(
        Window.partitionBy(*CELL_KEYS).orderBy(asc_nulls_first("week"))
    )
    return versions.withColumn(
        "tag", struct("week", replaced_in.alias("replaced_in"))
    ).drop("week")


def _predict(
    requests: DataFrame,
    history: UserHistories,
    totals: DataFrame,
    is_visible: VisibilityFilter,
    settings: CfSettings,
) -> DataFrame:
    """Predict each request from the ratings visible to its view, computing means from ``totals``.

    ``history`` must have at most one visible rating per cell and view. Its business codes are decoded in the result.
    """
    keys = [*CELL_KEYS, "view"]
    history = history.keeping("stars", "tag")
    pairs = requests.select(*keys).distinct()
    heavy_candidates = item_cf.heavy_user_candidates(pairs, history.raters, settings.k)
    aggregate_votes = partial(item_cf.cast_votes, settings=settings, keys=keys)
    votes = aggregate_weighted_neighbors(
        pairs, history, heavy_candidates, aggregate_votes, is_visible
    )
    user_means = _visible_means(requests, totals, USER, is_visible)
    item_means = _visible_means(requests, totals, ITEM, is_visible).withColumnRenamed(
        "mean_rating", "item_mean"
    )
    enriched = join_dimension(requests, user_means, [USER, "view"], "left")
    enriched = join_dimension(enriched, item_means, [ITEM, "view"], "left")
    enriched = join_dimension(enriched, votes, keys, "left").withColumn(
        "item_known", col("item_mean").isNotNull()
    )
    predictions = item_cf.with_prediction(enriched, settings).select(
        *requests.columns, "prediction", "branch"
    )
    return history.items.decode(predictions, ITEM)


def _visible_means(
    requests: DataFrame, totals: DataFrame, key: str, is_visible: VisibilityFilter
) -> DataFrame:
    per_tag = totals.groupBy(key, "tag").agg(
        F.sum("n_rows").alias("n"), F.sum("total_stars").alias("total")
    )
    visible_totals = (
        requests.select(key, "view")
        .distinct()
        .join(per_tag, key)
        .filter(is_visible(col("tag")))
    )
    return visible_totals.groupBy(key, "view").agg(
        (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
