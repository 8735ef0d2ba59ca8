"""Exact Jaccard similarity (intersection over union) between the rater sets of businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, least, lit, struct, when

from tastemap.functions.columns import floor_power_of_two
from tastemap.names import ITEM, ITEM_1, ITEM_2, PAIR_KEYS, SIZE_COLUMNS, USER
from tastemap.operators.audiences import RaterSets
from tastemap.operators.histories import UserHistories
from tastemap.operators.joins import join_dimension, salted_join
from tastemap.operators.matrix import starred_cells, with_audience_size
from tastemap.operators.overlap import (
    count_shared_raters,
    flag_items,
    find_shared_raters,
)
from tastemap.operators.pairs import (
    add_side_suffix,
    canonical_pairs,
    self_join_skewed_groups,
    filter_rows_by_pairs,
    join_both_sides,
)
from tastemap.workspace import checkpoint

THRESHOLD = 0.5


def jaccard(n_common: Column) -> Column:
    """Return the Jaccard similarity of a pair with ``n_users_1`` and ``n_users_2`` raters, ``n_common`` of them shared."""
    return n_common / (col("n_users_1") + col("n_users_2") - n_common)


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` for a threshold outside (0, 1], which would match either every pair or none."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")


def duplicate_pair_metrics() -> dict[str, Column]:
    """Return the ``n_common`` and ``similarity`` expressions for two businesses with identical rater sets."""
    return {"n_common": col("n_users"), "similarity": lit(1.0)}


def filter_similar(pairs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the pairs whose ``similarity`` is at or above the threshold."""
    return pairs.filter(col("similarity") >= threshold)


def compute_overlaps(cells: DataFrame) -> DataFrame:
    """Compute the set sizes, ``n_common`` and ``similarity`` of every pair of businesses that share a rater.

    The output necessarily contains all pairs of each user's businesses. Heavy users' pairs are generated in tiles.
    """
    overlaps = count_shared_raters(
        self_join_skewed_groups(checkpoint(with_audience_size(cells)), [USER])
    )
    return overlaps.withColumn("similarity", jaccard(col("n_common")))


def verify_pairs(
    rater_sets: RaterSets, sized_pairs: DataFrame, threshold: float = 0.0
) -> DataFrame:
    """Compute the exact ``n_common`` and ``similarity`` of distinct rater set pairs that include their set sizes.

    Pairs with no shared rater or below ``threshold`` are dropped. A size filter prunes pairs before counting.
    """
    overlaps = rater_sets.count_common(
        sized_pairs.filter(jaccard(least(*SIZE_COLUMNS)) >= threshold)
    )
    pairs = overlaps.select(
        *PAIR_KEYS, "n_common", jaccard(col("n_common")).alias("similarity")
    )
    return filter_similar(pairs.filter(col("n_common") > 0), threshold)


def find_similar_rater_sets(
    rater_sets: RaterSets, threshold: float, focus: DataFrame | None = None
) -> DataFrame:
    """Find every pair of distinct rater sets at or above ``threshold``, with ``n_common`` and ``similarity``."""
    return verify_pairs(
        rater_sets, prefix_candidates(rater_sets, threshold, focus), threshold
    )


def prefix_candidates(
    rater_sets: RaterSets, threshold: float, focus: DataFrame | None = None
) -> DataFrame:
    """Generate candidate pairs of distinct rater sets, with their sizes, covering every pair at or above ``threshold``.

    Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007). With users ordered by ascending activity, two
    similar sets must share a user in their prefixes, so only prefixes are joined and heavy users rarely
    generate pairs. The prefix overlap gives an upper bound on the total overlap, leaving few pairs to verify.
    """
    validate_threshold(threshold)
    prefixes = _build_prefixes(rater_sets, threshold)
    size_1, size_2 = map(col, SIZE_COLUMNS)
    pair_filter = (size_1 < size_2) | ((size_1 == size_2) & (col(ITEM_1) < col(ITEM_2)))
    if focus is not None:
        prefixes = flag_items(prefixes, rater_sets.containing(focus), "in_focus")
        pair_filter &= col("in_focus_1") | col("in_focus_2")
    prefixes = checkpoint(prefixes)
    short_prefixes = prefixes.filter(col("activity") <= col("short.end"))
    matches = salted_join(
        add_side_suffix(short_prefixes, 1, [USER]),
        add_side_suffix(prefixes, 2, [USER]),
        [USER],
    )

    # Shared raters missed by the join must be in the suffix of the set whose prefix ends at the lower activity.
    short_prefix = col("short_1")
    long_prefix = col("long_2")
    max_suffix_overlap = least(
        when(short_prefix["end"] <= long_prefix["end"], short_prefix["n_beyond"]),
        when(long_prefix["end"] <= short_prefix["end"], long_prefix["n_beyond"]),
    )
    overlap_bounds = (
        matches.filter(pair_filter & (jaccard(size_1) >= threshold))
        .groupBy(*PAIR_KEYS, *SIZE_COLUMNS)
        .agg((count("*") + F.min(max_suffix_overlap)).alias("most_common"))
    )
    return canonical_pairs(
        overlap_bounds.filter(
            jaccard(least("most_common", *SIZE_COLUMNS)) >= threshold
        ).drop("most_common")
    )


def similar_pairs(
    cells: DataFrame | UserHistories,
    threshold: float = THRESHOLD,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Find every pair of businesses at or above ``threshold``, with ``n_common`` and ``similarity``.

    ``focus``, a table of business ids, restricts the search to pairs that contain one of them. Given
    ``UserHistories``, the search runs on encoded ids and shuffles far less data.
    """
    if isinstance(cells, UserHistories):
        focus = focus and checkpoint(
            cells.items.encode(focus.select(ITEM).distinct(), ITEM)
        )
        return cells.items.decode(
            similar_pairs(cells.with_coded_users()[0].cells, threshold, focus),
            *PAIR_KEYS,
        )
    rater_sets = RaterSets.of(cells)
    pairs = rater_sets.expand(
        find_similar_rater_sets(rater_sets, threshold, focus), duplicate_pair_metrics()
    )
    return pairs if focus is None else filter_pairs_by_items(pairs, focus)


def filter_pairs_by_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the pairs with at least one business in ``items``."""
    flagged = join_both_sides(
        pairs, items.select(ITEM, lit(True).alias("_listed")).distinct(), "left"
    )
    return flagged.filter(coalesce("_listed_1", "_listed_2")).select(pairs.columns)


def co_raters(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each pair's shared raters with their latest finite stars for each business, or null if there are none."""
    pairs = checkpoint(pairs.select(*PAIR_KEYS))
    cells = checkpoint(starred_cells(filter_rows_by_pairs(ratings, pairs)))
    return find_shared_raters(pairs, cells).select(
        *PAIR_KEYS, USER, "stars_1", "stars_2"
    )


def _build_prefixes(rater_sets: RaterSets, threshold: float) -> DataFrame:
    """Build each set's prefix: enough of its least active raters that the rest alone cannot reach ``threshold``.

    The ``long`` prefix is needed to match a smaller set; the ``short`` one is enough otherwise.
    Activity is bucketed by powers of two and buckets are included whole, so no set has to be sorted: the window
    processes one row per bucket. A prefix's ``end`` is its last bucket, and ``n_beyond`` is the suffix size.
    """
    activity = (
        rater_sets.cells.groupBy(USER)
        .count()
        .select(USER, floor_power_of_two("count").alias("activity"))
    )
    cells = checkpoint(join_dimension(rater_sets.cells, activity, [USER]))
    buckets = cells.groupBy(ITEM, "n_users", "activity").count()
    buckets = buckets.withColumn(
        "n_left",
        F.sum("count").over(Window.partitionBy(ITEM).orderBy(desc("activity"))),
    )
    n_remaining = col("n_left")
    n_users = col("n_users")

    def prefix_bound(max_similarity: Column) -> Column:
        in_prefix = max_similarity >= threshold
        end = F.max(when(in_prefix, col("activity")))
        suffix_size = F.min(when(in_prefix, n_remaining - col("count")))
        return struct(end.alias("end"), suffix_size.alias("n_beyond"))

    bounds = buckets.groupBy(ITEM).agg(
        prefix_bound(n_remaining / n_users).alias("long"),
        prefix_bound(n_remaining / (2 * n_users - n_remaining)).alias("short"),
    )
    return join_dimension(cells, bounds, [ITEM]).filter(
        col("activity") <= col("long.end")
    )
