"""Item-based collaborative filtering.

The neighbours of a request are the other businesses that its user has rated, weighted by their correlation
with the requested one. The first matching branch gives the prediction:

===============  ================================================  ======================================
``cold_user``    the user has no usable rating                     the default stars
``cold_item``    the business has none                             the user's mean
``no_overlap``   some neighbour has too few raters in common       the user's mean
``zero_weight``  there is no neighbour, or the top weights are 0   the default stars
``neighbors``    otherwise, over the ``k`` highest signed weights  sum(weight * stars) / sum(abs(weight))
===============  ================================================  ======================================
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    desc,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tastemap.functions.columns import clamp
from tastemap.names import (
    CELL_KEYS,
    DEFAULT_STARS,
    ITEM,
    ITEM_1,
    ITEM_2,
    NEIGHBOR,
    PAIR_KEYS,
    USER,
)
from tastemap.operators.codes import IdEncoding
from tastemap.operators.histories import UserHistories
from tastemap.operators.joins import join_dimension, semi_join, salted_join
from tastemap.operators.matrix import (
    rated_cells,
    rating_matrix,
    filter_valid_ratings,
    user_mean_rating,
)
from tastemap.operators.neighbors import (
    NeighborAggregator,
    aggregate_weighted_neighbors,
)
from tastemap.operators.ordering import top_k
from tastemap.operators.overlap import RatersByActivity, flag_items, split_by_activity
from tastemap.operators.shortlist import select_candidate_neighbors
from tastemap.workspace import checkpoint

USER_MEAN, SKIP = "user_mean", "skip"
COLD_START_BRANCHES = ("cold_user", "cold_item")

# The code of every requested business that has no rating.
_UNRATED = -1
_ITEM_CODE = "_item_code"


@dataclass(frozen=True)
class CfSettings:
    """How neighbours are chosen.

    A neighbour with fewer than ``min_common`` common raters is thin. Under ``on_no_overlap="user_mean"`` one
    thin neighbour makes the prediction fall back; under ``"skip"`` thin neighbours are left out. Negative
    weights can carry a prediction off the star scale unless ``clamp`` gives its limits.
    """

    k: int = 3
    min_common: int = 1
    on_no_overlap: str = USER_MEAN
    default: float = DEFAULT_STARS
    clamp: tuple[float, float] | None = None

    def __post_init__(self) -> None:
        if self.on_no_overlap not in (USER_MEAN, SKIP):
            raise ValueError(
                f"on_no_overlap must be {USER_MEAN!r} or {SKIP!r}, not {self.on_no_overlap!r}"
            )
        if self.k < 1 or self.min_common < 1:
            raise ValueError("k and min_common must be at least 1")


class ItemCf:
    """A rating history that answers batches of requests, computing just the weights that they need.

    Of several ratings of one cell the last in ``order`` counts, while a user's mean counts them all.
    """

    def __init__(self, ratings: DataFrame, order: Column | str = "line_no") -> None:
        self.ratings = filter_valid_ratings(ratings)
        self._to_matrix = partial(rating_matrix, order=order)
        self.histories = UserHistories.of(self.ratings, self._to_matrix)

    @cached_property
    def matrix(self) -> DataFrame:
        """The rating matrix under its real ids. Predictions don't need it, so it is computed on first use."""
        return checkpoint(self.histories.items.decode(self.histories.cells, ITEM))

    def candidates(self, requests: DataFrame, k: int | None = None) -> DataFrame:
        """Per distinct requested pair, the user's other businesses as ``neighbor_id`` and ``stars``.

        With ``k``, those that can change neither the top ``k`` nor the fallback may be left out.
        """
        return neighbor_candidates(
            rated_cells(requests),
            split_by_activity(self.matrix.select(*CELL_KEYS, "stars")),
            k,
        )

    def neighbors(self, requests: DataFrame, k: int | None = None) -> DataFrame:
        """The :meth:`candidates` with ``n_common`` and ``weight``, which is null without a common rater.

        Each weight is computed once, however many requests need it.
        """
        return self.summarize(requests, k, lambda neighbors, _: neighbors)

    def summarize(
        self,
        requests: DataFrame,
        k: int | None,
        summary: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Reduce the :meth:`neighbors` of each pair where they are weighed, which spares shuffling them.

        ``summary`` gets neighbours and the columns that identify a pair, which it must keep. It sees ``neighbor_id`` as
        a code that sorts like the id.
        """
        pairs = rated_cells(requests).withColumn("requested_id", col(ITEM))
        pairs = (
            self._codes(requests)
            .encode(pairs, ITEM, how="left")
            .fillna({ITEM: _UNRATED})
        )
        rows = self._weighed(
            pairs, k, lambda neighbors: summary(neighbors, [*CELL_KEYS, "requested_id"])
        )
        rows = rows.drop(ITEM).withColumnRenamed("requested_id", ITEM)
        return (
            self.histories.items.decode(rows, NEIGHBOR)
            if NEIGHBOR in rows.columns
            else rows
        )

    def with_summary(
        self,
        requests: DataFrame,
        k: int | None,
        summary: Callable[[DataFrame, list[str]], DataFrame],
    ) -> DataFrame:
        """Every request :meth:`with_fallbacks`, and with the one row that ``summary`` makes of its pair's neighbours.

        See :meth:`summarize`. A business is looked up once, and only its code travels to the neighbours and back.
        """
        rows = self._codes(requests).encode(
            requests.withColumn(_ITEM_CODE, col(ITEM)), _ITEM_CODE, how="left"
        )
        rows = checkpoint(join_dimension(rows, self._means(requests), [USER], "left"))
        pairs = rated_cells(
            rows.filter(col("mean_rating").isNotNull()).select(
                USER, col(_ITEM_CODE).alias(ITEM)
            )
        )
        summaries = self._weighed(
            pairs, k, lambda neighbors: summary(neighbors, list(CELL_KEYS))
        )
        rows = join_dimension(
            rows,
            summaries.withColumnRenamed(ITEM, _ITEM_CODE),
            [USER, _ITEM_CODE],
            "left",
        )
        return rows.withColumn("item_known", col(_ITEM_CODE).isNotNull()).drop(
            _ITEM_CODE
        )

    def with_fallbacks(self, requests: DataFrame) -> DataFrame:
        """Add ``mean_rating``, null for an unknown user, and ``item_known``."""
        return with_fallbacks(
            requests, self._means(requests), self._codes(requests).ids(ITEM)
        )

    def top_neighbors(self, requests: DataFrame, k: int = CfSettings.k) -> DataFrame:
        """Per distinct pair, the ``k`` neighbours with a common rater that have the highest signed weights."""

        def best(neighbors: DataFrame, keys: list[str]) -> DataFrame:
            return top_k(
                neighbors.filter(col("n_common") > 0),
                keys,
                [desc("weight"), NEIGHBOR],
                k,
            )

        return self.summarize(requests, k, best)

    def votes(
        self, requests: DataFrame, settings: CfSettings = CfSettings()
    ) -> DataFrame:
        """:func:`cast_votes` for each distinct pair that has a neighbour."""
        return self.summarize(
            requests,
            settings.k,
            lambda neighbors, keys: cast_votes(neighbors, settings, keys),
        )

    def predict(
        self, requests: DataFrame, settings: CfSettings = CfSettings()
    ) -> DataFrame:
        """Every row of ``requests`` with its ``prediction`` and ``branch``."""
        evidence = self.with_summary(
            requests, settings.k, lambda rows, keys: cast_votes(rows, settings, keys)
        )
        return with_prediction(evidence, settings).select(
            *requests.columns, "prediction", "branch"
        )

    def overlap_fallbacks(
        self, requests: DataFrame, min_common: int = CfSettings.min_common
    ) -> DataFrame:
        """The distinct pairs of the ``no_overlap`` branch, with their first thin neighbour and the mean."""

        def first_thin(neighbors: DataFrame, keys: list[str]) -> DataFrame:
            return (
                neighbors.filter(col("n_common") < min_common)
                .groupBy(keys)
                .agg(F.min(NEIGHBOR).alias(NEIGHBOR))
            )

        known = self.with_fallbacks(self.summarize(requests, 1, first_thin)).filter(
            col("item_known")
        )
        return known.select(
            *CELL_KEYS, NEIGHBOR, col("mean_rating").alias("prediction")
        )

    def _codes(self, requests: DataFrame) -> IdEncoding:
        return self.histories.items

    def _means(self, requests: DataFrame) -> DataFrame:
        return user_means_from_histories(self.histories)

    def _weighed(
        self, pairs: DataFrame, k: int | None, summary: NeighborAggregator
    ) -> DataFrame:
        histories = self.histories.keeping("stars")
        return aggregate_weighted_neighbors(
            pairs, histories, heavy_user_candidates(pairs, histories.raters, k), summary
        )


def neighbor_candidates(
    pairs: DataFrame, raters: RatersByActivity, k: int | None = None
) -> DataFrame:
    """Expand each pair to the user's other rated businesses, as ``neighbor_id`` with the rating's columns.

    With ``k``, a busy user's businesses are narrowed to those that can matter to the top ``k``.
    """
    candidates = join_dimension(
        pairs, raters.casual.withColumnRenamed(ITEM, NEIGHBOR), [USER]
    )
    if raters.busy is not None:
        candidates = candidates.unionByName(heavy_user_candidates(pairs, raters, k))
    return candidates.filter(col(NEIGHBOR) != col(ITEM))


def heavy_user_candidates(
    pairs: DataFrame, raters: RatersByActivity, k: int | None
) -> DataFrame | None:
    """The busy users' part of :func:`neighbor_candidates`, which may still hold the requested business; else None."""
    if raters.busy is None:
        return None
    pairs = checkpoint(semi_join(pairs, raters.busy.select(USER)))
    if k is None:
        return salted_join(pairs, raters.busy.withColumnRenamed(ITEM, NEIGHBOR), [USER])
    return select_candidate_neighbors(pairs, raters, k)


def with_business_pair(neighbors: DataFrame) -> DataFrame:
    """Add the canonical pair of the requested business and the neighbour, under which weights are kept."""
    return neighbors.withColumns(
        {ITEM_1: least(ITEM, NEIGHBOR), ITEM_2: greatest(ITEM, NEIGHBOR)}
    )


def weighted_rating(included: Column) -> Column:
    """Aggregate: ``sum(weight * stars) / sum(abs(weight))`` of the included rows; null without weight."""
    weight = when(included, col("weight"))
    return try_divide(F.sum(weight * col("stars")), F.sum(F.abs(weight)))


def cast_votes(
    neighbors: DataFrame, settings: CfSettings, keys: Sequence[str] = CELL_KEYS
) -> DataFrame:
    """Per request, the ``weighted`` rating of its top neighbours and whether it ``falls_back``.

    Thin neighbours rank first. The top ``k`` then hold one if there is any, and the rest needn't be seen.
    """
    thin = col("n_common") < settings.min_common
    if settings.on_no_overlap == SKIP:
        neighbors = neighbors.filter(~thin)
    top = top_k(neighbors, keys, [thin.desc(), desc("weight"), NEIGHBOR], settings.k)
    return top.groupBy(*keys).agg(
        weighted_rating(~thin).alias("weighted"), bool_or(thin).alias("falls_back")
    )


def with_prediction(
    evidence: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Add ``branch`` and ``prediction`` to rows that hold their fallbacks and votes."""
    branch = (
        _cold_start_branch()
        .when(col("falls_back"), "no_overlap")
        .when(col("weighted").isNull(), "zero_weight")
        .otherwise("neighbors")
    )
    is_weighted = col("branch") == "neighbors"
    prediction = when(is_weighted, col("weighted")).otherwise(
        _fallback_prediction(settings.default)
    )
    if settings.clamp:
        prediction = clamp(prediction, *settings.clamp)
    return evidence.withColumn("branch", branch).withColumn("prediction", prediction)


def with_cold_start(
    requests: DataFrame, ratings: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Add ``prediction`` and ``branch`` where the user or the business has no usable rating, else nulls."""
    means = user_mean_rating(ratings).select(USER, "mean_rating")
    branched = with_fallbacks(
        requests, means, filter_valid_ratings(ratings)
    ).withColumn("branch", _cold_start_branch())
    prediction = when(col("branch").isNotNull(), _fallback_prediction(default))
    return branched.select(*requests.columns, prediction.alias("prediction"), "branch")


def user_means(matrix: DataFrame) -> DataFrame:
    """Each user's ``mean_rating`` over all rows behind a rating matrix, repeats included."""
    return matrix.groupBy(USER).agg(
        (F.sum("total_stars") / F.sum("n_rows")).alias("mean_rating")
    )


def user_means_from_histories(histories: UserHistories) -> DataFrame:
    """The :func:`user_means` of a compact matrix. A casual user's come from their own row, without a shuffle."""
    stars, n_rows = (
        aggregate(name, lit(0.0), lambda total, x: total + x)
        for name in ("total_stars", "n_rows")
    )
    means = histories.lists.select(USER, (stars / n_rows).alias("mean_rating"))
    return means if histories.busy is None else means.union(user_means(histories.busy))


def with_fallbacks(
    requests: DataFrame, means: DataFrame, rated_items: DataFrame
) -> DataFrame:
    """Add ``mean_rating``, null for a user without one, and ``item_known``, whether the business is a rated one."""
    return flag_items(
        join_dimension(requests, means, [USER], "left"), rated_items, "item_known"
    )


def _cold_start_branch() -> Column:
    return when(col("mean_rating").isNull(), "cold_user").when(
        ~col("item_known"), "cold_item"
    )


def _fallback_prediction(default: float) -> Column:
    takes_mean = col("branch").isin("cold_item", "no_overlap")
    return when(takes_mean, col("mean_rating")).otherwise(float(default))
