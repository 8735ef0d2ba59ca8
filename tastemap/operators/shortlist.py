"""Prune candidate neighbours when heavy users connect a large number of businesses.

Businesses with identical ratings from the same heavy users form an equivalence class (the ``kind`` column). Two
businesses are *linked* if they share a light user. For a given business, all unlinked members of a class have the same
weight and number of common raters, and ties are broken by smallest id. The top ``k`` neighbours, and one with too few
common raters if any exists, are therefore among the linked businesses and the first ``k`` unlinked members of each
class. Pruning the rest does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from tastemap.functions.columns import null_to_zero
from tastemap.functions.metrics import moment_aggregates, pearson_weight
from tastemap.names import ITEM, ITEM_1, ITEM_2, NEIGHBOR, PAIR_KEYS, USER
from tastemap.operators.audiences import fingerprint
from tastemap.operators.joins import LookupFn, join_dimension, salted_join
from tastemap.operators.ordering import with_row_index
from tastemap.operators.overlap import RatersByActivity
from tastemap.operators.pairs import add_side_suffix, symmetrize_pairs, canonical_pairs
from tastemap.workspace import checkpoint


class CandidateIndex:
    """Heavy-user ratings, grouped into equivalence classes once and reused across requests.

    ``lookup_links`` returns, per business, the ``neighbor_id`` of every linked business. ``build_index`` may store
    a table by the given keys, so that small request batches avoid a full scan.
    """

    def __init__(
        self,
        busy: DataFrame,
        k: int,
        lookup_links: LookupFn,
        build_index: Callable[
            [DataFrame, Sequence[str]], LookupFn
        ] = lambda table, _: lambda _: table,
    ) -> None:
        classes = _assign_equivalence_classes(busy).withColumnRenamed(ITEM, NEIGHBOR)
        user_items = checkpoint(
            join_dimension(
                busy.select(USER, col(ITEM).alias(NEIGHBOR)).distinct(),
                classes,
                [NEIGHBOR],
            )
        )
        # Keep k + 1 members per class: one may be the requested business, which is not its own neighbour.
        is_head = col("place") <= k
        tail = user_items.filter(~is_head).select(USER, NEIGHBOR)
        self.k = k
        self._links = lookup_links
        self.ratings_of = build_index(busy, [ITEM])
        self._early = build_index(
            user_items.filter(is_head).select(USER, NEIGHBOR), [USER]
        )
        self._later = build_index(tail, [USER])
        self._n_later = build_index(
            tail.groupBy(USER).agg(count("*").alias("n_later")), [USER]
        )
        self._places = build_index(user_items, [NEIGHBOR])
        self._at_place = build_index(classes, ["kind", "place"])

    def neighbors(self, pairs: DataFrame) -> DataFrame:
        """Expand heavy users' request ``pairs`` to one row per candidate ``neighbor_id``, with its rating columns."""
        candidates = checkpoint(
            salted_join(pairs, self._early(pairs), [USER]).unionByName(
                self._later_places(pairs)
            )
        )
        ratings = self.ratings_of(candidates.select(col(NEIGHBOR).alias(ITEM)))
        return checkpoint(
            join_dimension(
                candidates, ratings.withColumnRenamed(ITEM, NEIGHBOR), [USER, NEIGHBOR]
            )
        )

    def _later_places(self, pairs: DataFrame) -> DataFrame:
        """Return the candidates from the tail of each class (``place`` greater than ``k``).

        These are the linked neighbours, plus one backfill member for each linked one that may displace an unlinked one.
        If a request's business has at least as many links as its user has tail entries, the whole tail is returned.
        """
        request_cols, k = pairs.columns, self.k
        pairs = join_dimension(pairs, self._n_later(pairs), [USER])
        links = checkpoint(self._links(pairs))
        pairs = checkpoint(
            join_dimension(
                pairs,
                links.groupBy(ITEM).agg(count("*").alias("n_links")),
                [ITEM],
                "left",
            )
        )
        use_full_tail = null_to_zero("n_links") >= col("n_later")

        linked = salted_join(
            pairs.filter(~use_full_tail).drop("n_later"), links, [ITEM]
        )
        linked = checkpoint(
            join_dimension(linked, self._places(linked), [USER, NEIGHBOR])
        )
        backfill_counts = (
            linked.filter(col("place") <= k + col("n_links"))
            .groupBy(*request_cols, "kind")
            .count()
        )
        backfill = backfill_counts.withColumn(
            "place", explode(sequence(lit(k + 1), k + col("count")))
        )
        backfill = join_dimension(
            backfill, self._at_place(backfill), ["kind", "place"]
        ).select(*request_cols, NEIGHBOR)
        candidates = (
            linked.filter(col("place") > k)
            .select(*request_cols, NEIGHBOR)
            .union(backfill)
            .distinct()
        )
        full_tail_requests = pairs.filter(use_full_tail).select(request_cols)
        return candidates.unionByName(
            salted_join(full_tail_requests, self._later(full_tail_requests), [USER])
        )


def select_candidate_neighbors(
    pairs: DataFrame, raters: RatersByActivity, k: int
) -> DataFrame:
    """Run :meth:`CandidateIndex.neighbors` for a single batch, computing links only for its businesses."""

    def lookup_links(requests: DataFrame) -> DataFrame:
        return symmetrize_pairs(
            raters.casual_pairs(requests).select(*PAIR_KEYS).distinct()
        ).toDF(ITEM, NEIGHBOR)

    return CandidateIndex(raters.busy, k, lookup_links).neighbors(pairs)


def select_candidate_pairs(
    busy: DataFrame, links: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Return canonical pairs covering each business's top ``k`` positive weights with at least ``min_common`` heavy raters.

    ``links`` holds the distinct pairs that share a light user; the caller must add them to the result.

    Weights are computed once per pair of classes, and each class ranks the others by weight, then smallest id. A class's
    first business outranks all members of lower-ranked classes, unless it is linked or is the target business itself,
    so only a few classes need to be expanded.
    """
    classes = _assign_equivalence_classes(busy).filter(
        col("kind.n_raters") >= min_common
    )
    representatives = classes.groupBy("kind").agg(
        F.min(ITEM).alias("first_id"), F.max("place").alias("last_place")
    )
    classes = checkpoint(
        join_dimension(classes, representatives, ["kind"]).drop("kind")
    )
    representative_ratings = join_dimension(
        busy, classes.filter(col("place") == 0), [ITEM]
    )
    cells = checkpoint(
        representative_ratings.select(USER, "first_id", "last_place", "stars")
    )
    co_ratings = salted_join(
        add_side_suffix(cells, 1, [USER]),
        add_side_suffix(cells, 2, [USER]),
        [USER],
        same_keys=True,
    )
    moments = co_ratings.groupBy("first_id_1", "first_id_2", "last_place_2").agg(
        *moment_aggregates(col("stars_1"), col("stars_2"))
    )
    is_eligible = (col("n_common") >= min_common) & (col("weight") > 0)
    class_weights = moments.withColumn("weight", pearson_weight()).filter(is_eligible)
    class_rank = row_number().over(
        Window.partitionBy("first_id_1").orderBy(desc("weight"), "first_id_2")
    )
    ranked = class_weights.select(
        "first_id_1", class_rank.alias("turn"), "first_id_2", "last_place_2"
    )

    linked = join_dimension(
        symmetrize_pairs(links), add_side_suffix(classes, 2), [ITEM_2]
    )
    link_counts = checkpoint(
        linked.groupBy(ITEM_1, "first_id_2").agg(count("*").alias("n_linked"))
    )
    linked_class_counts = link_counts.groupBy(ITEM_1).agg(count("*").alias("n_touched"))
    required_ranks = explode(sequence(lit(1), k + 1 + null_to_zero("n_touched"))).alias(
        "turn"
    )
    candidate_classes = (
        add_side_suffix(classes, 1)
        .join(linked_class_counts, ITEM_1, "left")
        .select(ITEM_1, "first_id_1", required_ranks)
    )
    candidate_classes = join_dimension(
        candidate_classes, ranked, ["first_id_1", "turn"]
    ).join(link_counts, [ITEM_1, "first_id_2"], "left")
    positions = sequence(lit(0), least(k + null_to_zero("n_linked"), "last_place_2"))
    members = add_side_suffix(classes.drop("last_place"), 2)
    pairs = join_dimension(
        candidate_classes.withColumn("place_2", explode(positions)),
        members,
        ["first_id_2", "place_2"],
    )
    return canonical_pairs(pairs.filter(col(ITEM_1) != col(ITEM_2)).select(*PAIR_KEYS))


def _assign_equivalence_classes(busy: DataFrame) -> DataFrame:
    """Assign each business with a heavy rater a class (``kind``) and a zero-based index in it (``place``), ordered by id.

    A single common rater always gives weight 0, so stars only distinguish classes with at least two heavy raters.
    """

    def build_class_key(columns: list[str]) -> Column:
        return struct(*fingerprint(to_json(struct(*columns))))

    key_with_stars = build_class_key(busy.drop(ITEM).columns)
    key_without_stars = build_class_key(busy.drop(ITEM, "stars").columns)
    class_key = when(F.min(USER) < F.max(USER), key_with_stars).otherwise(
        key_without_stars
    )
    return checkpoint(
        with_row_index(
            busy.groupBy(ITEM).agg(class_key.alias("kind")),
            [ITEM],
            "place",
            groups=["kind"],
        )
    )
