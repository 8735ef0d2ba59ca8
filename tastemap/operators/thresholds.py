"""Count the pairs and businesses that each similarity threshold would keep.

A user who has rated much of the catalogue makes all businesses with few raters slightly similar, so a low threshold
can match far too many pairs to materialize. They are counted by equivalence class instead: businesses with the same
rater count and the same heavy raters form a class, and all pairs between two classes have the same similarity unless
they are *linked* by a shared light user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftright,
    when,
)

from tastemap.functions.columns import explode_records, null_to_zero
from tastemap.names import CELL_KEYS, ITEM, ITEM_1, ITEM_2, PAIR_KEYS, USER
from tastemap.operators.audiences import FINGERPRINT, fingerprint
from tastemap.operators.jaccard import validate_threshold, jaccard
from tastemap.operators.joins import join_dimension, salted_join
from tastemap.operators.matrix import with_audience_size
from tastemap.operators.overlap import (
    count_shared_raters,
    find_shared_raters,
    split_by_activity,
)
from tastemap.operators.pairs import add_side_suffix
from tastemap.workspace import checkpoint

_EQUIVALENCE_KEYS = (*FINGERPRINT, "n_users")


def threshold_sweep(
    cells: DataFrame, threshold_pcts: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Count the pairs at or above each ``threshold_pct`` (``n_pairs``) and the businesses in them (``n_items``)."""
    min_threshold = min(threshold_pcts) / 100
    validate_threshold(min_threshold)
    raters = split_by_activity(checkpoint(with_audience_size(cells)))
    linked_pairs = count_shared_raters(raters.casual_pairs())
    if raters.busy is None:
        partner_counts = _credit_pair_endpoints(linked_pairs, col("n_common"), 1)
    else:
        partner_counts = _adjust_for_heavy_users(
            checkpoint(linked_pairs), raters.busy, min_threshold
        )
    counts_by_threshold = {
        pct: when(col("similarity") >= pct / 100, col("n_partners"))
        for pct in threshold_pcts
    }
    item_counts = partner_counts.groupBy(ITEM).agg(
        *[F.sum(n).alias(f"at_{pct}") for pct, n in counts_by_threshold.items()]
    )
    return item_counts.agg(
        explode_records(
            {
                "threshold_pct": pct,
                "n_pairs": shiftright(null_to_zero(F.sum(f"at_{pct}")), 1),
                "n_items": count_if(col(f"at_{pct}") > 0),
            }
            for pct in threshold_pcts
        )
    )


def _credit_pair_endpoints(
    pairs: DataFrame, n_common: Column, n_partners: int
) -> DataFrame:
    """Emit a row for both businesses of each pair, with ``n_partners`` and the Jaccard similarity for ``n_common``."""
    return pairs.select(
        explode(array(*PAIR_KEYS)).alias(ITEM),
        jaccard(n_common).alias("similarity"),
        lit(n_partners).alias("n_partners"),
    )


def _adjust_for_heavy_users(
    linked_pairs: DataFrame, heavy_ratings: DataFrame, min_threshold: float
) -> DataFrame:
    """Count partners by class, with corrections that move each linked pair from its class's similarity to its exact one."""
    heavy_counts = (
        find_shared_raters(
            linked_pairs.select(*PAIR_KEYS), heavy_ratings.select(*CELL_KEYS)
        )
        .groupBy(*PAIR_KEYS)
        .count()
    )
    linked_pairs = checkpoint(
        linked_pairs.join(heavy_counts, list(PAIR_KEYS), "left").fillna({"count": 0})
    )
    corrections = _credit_pair_endpoints(
        linked_pairs, col("n_common") + col("count"), 1
    ).union(_credit_pair_endpoints(linked_pairs, col("count"), -1))
    return corrections.union(_count_partners_by_class(heavy_ratings, min_threshold))


def _count_partners_by_class(
    heavy_ratings: DataFrame, min_threshold: float
) -> DataFrame:
    """Count each business's partners per similarity of at least ``min_threshold``, assuming only heavy users are shared."""
    items = heavy_ratings.groupBy(ITEM, "n_users").agg(*fingerprint())
    items = checkpoint(items.filter(col("n_raters") / col("n_users") >= min_threshold))
    classes = checkpoint(
        items.groupBy(*_EQUIVALENCE_KEYS).agg(
            F.min(ITEM).alias(ITEM), count("*").alias("n_members")
        )
    )
    cells = checkpoint(
        join_dimension(heavy_ratings, classes.select(ITEM, "n_members"), [ITEM])
    )
    co_ratings = salted_join(
        add_side_suffix(cells, 1, [USER]),
        add_side_suffix(cells, 2, [USER]),
        [USER],
        same_keys=True,
    )
    self_match = (col(ITEM_1) == col(ITEM_2)).cast("int")
    partner_counts = (
        count_shared_raters(co_ratings, "n_members_2")
        .withColumn("similarity", jaccard(col("n_common")))
        .filter(col("similarity") >= min_threshold)
        .groupBy(col(ITEM_1).alias(ITEM), "similarity")
        .agg(F.sum(col("n_members_2") - self_match).alias("n_partners"))
    )
    return join_dimension(
        items, partner_counts.join(classes, ITEM).drop(ITEM), _EQUIVALENCE_KEYS
    ).select(ITEM, "similarity", "n_partners")
