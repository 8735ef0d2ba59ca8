"""Find the users who rated both businesses of a pair.

There are two strategies. A self-join on user is quadratic in the user's rating count: cheap for light users, and
independent of business popularity. Probing scans the raters of a given pair's smaller business, which is linear
in any user's rating count. Operators use the self-join for light users and probing for heavy users.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tastemap.names import ITEM, ITEM_1, ITEM_2, PAIR_KEYS, SIZE_COLUMNS, USER
from tastemap.operators.joins import (
    join_dimension,
    broadcast_if_small,
    semi_join,
    split_hot_keys,
    salted_join,
)
from tastemap.operators.pairs import (
    add_side_suffix,
    canonical_pairs,
    self_join_small_groups,
    swap_sides,
    join_both_sides,
)
from tastemap.workspace import checkpoint

# Users with more ratings than this are heavy users. The threshold selects a join strategy and never affects results.
MAX_CASUAL_RATINGS = 1000


@dataclass(frozen=True)
class RatersByActivity:
    """Ratings split into light users (``casual``) and heavy users (``busy``, or None if there are none)."""

    casual: DataFrame
    busy: DataFrame | None

    def casual_pairs(self, focus: DataFrame | None = None) -> DataFrame:
        """Return each light user's business pairs, optionally limited to pairs with a business in ``focus``.

        With ``focus``, only the ratings of those businesses are joined, and only to their raters' other ratings.
        """
        if focus is None:
            return self_join_small_groups(self.casual, [USER])
        focus_items = broadcast_if_small(focus.select(ITEM).distinct())
        focus_ratings = join_dimension(self.casual, focus_items, [ITEM], "left_semi")
        user_ratings = semi_join(self.casual, focus_ratings.select(USER))
        flagged = join_dimension(
            user_ratings, focus_items.withColumn("in_focus", lit(True)), [ITEM], "left"
        )
        joined = (
            add_side_suffix(focus_ratings, 1, [USER])
            .hint("merge")
            .join(add_side_suffix(flagged, 2, [USER]), USER)
        )
        dedup_condition = (col(ITEM_1) < col(ITEM_2)) | col("in_focus_2").isNull()
        return canonical_pairs(joined.filter(dedup_condition).drop("in_focus_2"))


def split_by_activity(ratings: DataFrame) -> RatersByActivity:
    """Split ratings into light and heavy users. ``ratings`` is scanned several times and should be cheap to read."""
    return RatersByActivity(*split_hot_keys(ratings, USER, MAX_CASUAL_RATINGS))


def flag_items(rows: DataFrame, items: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's business appears in ``items``."""
    flagged = join_dimension(
        rows,
        items.select(ITEM).distinct().withColumn(flag_col, lit(True)),
        [ITEM],
        "left",
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def count_shared_raters(co_ratings: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``n_common`` from one row per pair and shared rater, keeping the size columns and ``extra_cols``."""
    return co_ratings.groupBy(*PAIR_KEYS, *SIZE_COLUMNS, *extra_cols).agg(
        count("*").alias("n_common")
    )


def find_shared_raters(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per canonical pair and user who rated both businesses, using the probing strategy.

    The columns of ``pairs`` are preserved, and extra ``ratings`` columns are returned once per side. To limit skew,
    a popular business is only looked up by a join key that includes the user, unless its partner is even more popular.
    """
    sizes = ratings.groupBy(ITEM).agg(count("*").alias("_size"))
    smaller_first = swap_sides(
        join_both_sides(pairs, sizes), col("_size_1") > col("_size_2")
    )
    smaller_first = checkpoint(smaller_first.drop("_size_1", "_size_2"))
    candidate_raters = salted_join(
        smaller_first, add_side_suffix(ratings, 1, [USER]), [ITEM_1]
    )
    return canonical_pairs(
        join_dimension(
            candidate_raters, add_side_suffix(ratings, 2, [USER]), [USER, ITEM_2]
        )
    )
