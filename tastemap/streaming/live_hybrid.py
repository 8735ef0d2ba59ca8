"""A serving table of hybrid predictions, updated from the request and rating streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, unix_micros

from tastemap.concurrency import run_concurrently
from tastemap.functions.columns import has_ids
from tastemap.models.store import RatingModel
from tastemap.names import CELL_KEYS, ITEM, USER
from tastemap.operators.blend import blend_predictions
from tastemap.operators.features import FeatureTables
from tastemap.operators.item_cf import ItemCf
from tastemap.operators.joins import materialize_and_check_size, semi_join
from tastemap.operators.matrix import filter_valid_events, filter_valid_ratings
from tastemap.sources.keyed_table import KeyedTable, stored_index
from tastemap.sources.tables import from_rows
from tastemap.streaming.runtime import LiveTable, for_each_batch
from tastemap.workspace import checkpoint

_RECENCY_ORDER = ("is_event", "rated_micros", "number")
_SERVED_SCHEMA = (
    "user_id string, business_id string, n_requests bigint, branch string, "
    "cf_prediction double, model_prediction double, prediction double"
)


def maintain_hybrid_predictions(
    requests: DataFrame,
    feed: DataFrame,
    ratings: DataFrame,
    model: RatingModel,
    features: FeatureTables,
    output: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one row per requested pair, with its ``n_requests`` and its hybrid prediction from all ratings so far.

    Events are ordered after the stored ratings, by ``rated_at`` and then id. The model and the profiles are static.
    """
    valid_requests = (
        requests.filter(has_ids()).dropDuplicates(["request_id"]).select(*CELL_KEYS)
    )
    combined_stream = filter_valid_events(feed).unionByName(
        valid_requests, allowMissingColumns=True
    )
    state = _ServingState(ratings, model, features, output)
    return LiveTable(
        [for_each_batch(combined_stream, state.take_in, output, interval)],
        state.served.read,
    )


def prune_histories(pairs: DataFrame, history: KeyedTable) -> DataFrame:
    """Return at least the rating histories of the users in ``pairs`` and of everyone who rated their businesses.

    Other histories are pruned only if the scan can skip them. Shuffling all ratings would cost more than it saves.
    """
    ratings = history.read()
    items, is_broadcastable = materialize_and_check_size(pairs.select(ITEM).distinct())
    if not is_broadcastable:
        return ratings
    return history.covering(
        ratings.join(broadcast(items), ITEM, "left_semi")
        .select(USER)
        .union(pairs.select(USER))
    )


class _ServingState:
    """The rating history and the serving table, both bucketed by user."""

    def __init__(
        self,
        ratings: DataFrame,
        model: RatingModel,
        features: FeatureTables,
        output: str,
    ) -> None:
        self.spark = ratings.sparkSession
        self.model = model
        initial_ratings = filter_valid_ratings(ratings).select(
            *CELL_KEYS, "stars", lit(False), lit(0).cast("long"), "line_no"
        )
        empty_df = from_rows(self.spark, [], _SERVED_SCHEMA)
        self.history, self.served, self.users, self.items = run_concurrently(
            self.spark,
            partial(
                self._table,
                f"{output}/history",
                [*CELL_KEYS, *_RECENCY_ORDER],
                initial_ratings.toDF(*CELL_KEYS, "stars", *_RECENCY_ORDER),
            ),
            partial(self._table, f"{output}/table", CELL_KEYS, empty_df),
            partial(stored_index, features.users, [USER]),
            partial(stored_index, features.items, [ITEM]),
        )

    def take_in(self, batch_label: str, batch: DataFrame) -> None:
        """Append a batch's ratings, then upsert predictions for the pairs that it requests or its ratings can affect."""
        is_event = col("event_id").isNotNull()
        new_ratings = batch.filter(is_event).select(
            *CELL_KEYS, "stars", is_event, unix_micros("rated_at"), "event_id"
        )
        new_counts = (
            batch.filter(~is_event)
            .groupBy(*CELL_KEYS)
            .agg(count("*").alias("n_requests"))
        )
        self.history.versions.add_once(
            batch_label,
            partial(
                self.history.extend,
                rows=new_ratings.toDF(*CELL_KEYS, "stars", *_RECENCY_ORDER),
            ),
        )
        # A rating changes its user's predictions, and the weights between the businesses that this user has rated.
        affected_by_item = semi_join(
            self.served.read(), self.history.matching(new_ratings).select(ITEM)
        )
        affected_pairs = affected_by_item.unionByName(
            self.served.matching(new_ratings)
        ).select(*CELL_KEYS)
        pairs = checkpoint(
            affected_pairs.union(new_counts.select(*CELL_KEYS)).distinct()
        )
        previous_counts = (
            self.served.matching(pairs)
            .join(pairs, list(CELL_KEYS), "left_semi")
            .select(new_counts.columns)
        )
        total_counts = (
            previous_counts.union(new_counts)
            .groupBy(*CELL_KEYS)
            .agg(F.sum("n_requests").alias("n_requests"))
        )
        self.served.upsert(batch_label, self._predicted(checkpoint(total_counts)))

    def _predicted(self, pairs: DataFrame) -> DataFrame:
        predictions = ItemCf(
            prune_histories(pairs, self.history), order=struct(*_RECENCY_ORDER)
        ).predict(pairs)
        features = FeatureTables(
            self.users(pairs), self.items(pairs), self.model.as_of_year
        )
        predictions = features.attach(
            predictions.withColumnRenamed("prediction", "cf_prediction")
        )
        scored = self.model.trees.score(predictions, "model_prediction")
        return blend_predictions(
            scored.select(*pairs.columns, "branch", "cf_prediction", "model_prediction")
        )

    def _table(self, root: str, keys: list[str], rows: DataFrame) -> KeyedTable:
        return KeyedTable(self.spark, root, keys, [USER]).create(lambda: rows)
