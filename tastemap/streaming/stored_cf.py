"""Precomputed collaborative filtering for many small request batches over a static rating history."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from tastemap.concurrency import run_concurrently
from tastemap.functions.columns import null_to_zero
from tastemap.names import ITEM, NEIGHBOR, PAIR_KEYS, USER
from tastemap.operators.codes import CODE, ID, IdEncoding
from tastemap.operators.fans import partition_pairs
from tastemap.operators.item_cf import (
    CfSettings,
    ItemCf,
    user_means_from_histories,
    with_business_pair,
)
from tastemap.operators.joins import join_dimension
from tastemap.operators.neighbors import NeighborAggregator
from tastemap.operators.pairs import symmetrize_pairs, explode_pair_items
from tastemap.operators.pearson import moments_of, stored_weights_for, weights_of
from tastemap.operators.shortlist import CandidateIndex
from tastemap.sources.keyed_table import stored_index
from tastemap.workspace import checkpoint


class PrecomputedItemCf(ItemCf):
    """Gives the same predictions as :class:`ItemCf` for up to ``k`` neighbors, at a cost that scales with the batch.

    Item pair statistics are aggregated once and stored in buckets. A batch reads only the buckets for its own keys.
    """

    def __init__(self, ratings: DataFrame, k: int = CfSettings.k) -> None:
        super().__init__(ratings)
        self._k, self._shortlists = k, None
        histories = self.histories.keeping("stars")
        # With no heavy users to merge in later, the weights are final and much smaller than the moments.
        aggregate_pairs = weights_of if histories.busy is None else moments_of
        pair_stats = reduce(
            DataFrame.union,
            map(aggregate_pairs, partition_pairs(histories.canonical_fans())),
        )
        if histories.busy is not None:
            pair_stats = checkpoint(pair_stats)
            neighbor_index = stored_index(
                symmetrize_pairs(pair_stats.select(*PAIR_KEYS)).toDF(ITEM, NEIGHBOR),
                [ITEM],
            )
            self._shortlists = CandidateIndex(
                histories.busy, k, neighbor_index, stored_index
            )
        self._user_means, self._items, self._lists, self._of_pairs = run_concurrently(
            ratings.sparkSession,
            partial(stored_index, user_means_from_histories(self.histories), [USER]),
            partial(stored_index, histories.items.table, [ID]),
            partial(
                stored_index,
                histories.lists.drop(CODE).withColumnRenamed(ITEM, NEIGHBOR),
                [USER],
            ),
            partial(stored_index, pair_stats, PAIR_KEYS),
        )

    def candidates(self, requests: DataFrame, k: int | None = None) -> DataFrame:
        """For each distinct requested pair, return the user's other businesses that are top-``k`` candidates."""
        return self.neighbors(requests, k).drop("n_common", "weight")

    def _codes(self, requests: DataFrame) -> IdEncoding:
        return IdEncoding(self._items(requests.select(col(ITEM).alias(ID))))

    def _means(self, requests: DataFrame) -> DataFrame:
        return self._user_means(requests)

    def _weighed(
        self, pairs: DataFrame, k: int | None, aggregator: NeighborAggregator
    ) -> DataFrame:
        if k is None or k > self._k:
            raise ValueError(f"this history was stored for up to {self._k} neighbours")
        pairs = checkpoint(pairs)
        candidates = checkpoint(join_dimension(pairs, self._lists(pairs), [USER]))
        candidates = candidates.select(
            *pairs.columns, inline(arrays_zip(NEIGHBOR, "stars"))
        )
        if self._shortlists:
            candidates = candidates.unionByName(self._shortlists.neighbors(pairs))
        candidates = with_business_pair(candidates.filter(col(NEIGHBOR) != col(ITEM)))
        weights = self._of_pairs(candidates)
        if self._shortlists:
            weights = stored_weights_for(
                candidates,
                weights,
                self._shortlists.ratings_of(explode_pair_items(candidates)),
            )
        weighted_candidates = join_dimension(
            candidates, weights, PAIR_KEYS, "left"
        ).withColumn("n_common", null_to_zero("n_common"))
        return aggregator(
            weighted_candidates.select(
                *pairs.columns, NEIGHBOR, "n_common", "weight", "stars"
            )
        )
