"""Rating and distinct-rater counts per business category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    split,
    transform,
    xxhash64,
)

from tastemap.functions.columns import clean_label, has_ids
from tastemap.names import ITEM, USER
from tastemap.operators.features import get_latest_profiles

# Sketches have 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def item_categories(business_profiles: DataFrame) -> DataFrame:
    """Return one row per business and distinct ``category`` in its latest profile, trimmed and lowercased."""
    labels = array_distinct(
        array_compact(transform(split("categories", ","), clean_label))
    )
    profiles = get_latest_profiles(business_profiles, ITEM, "categories")
    return profiles.select(ITEM, explode(labels).alias("category"))


def approx_category_raters(
    ratings: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Return the exact rating count and approximate distinct rater count for each category.

    Raters are pre-aggregated into one HyperLogLog sketch per business, so only sketches are joined to the categories.
    """
    by_item = ratings.filter(has_ids()).groupBy(ITEM)
    sketches = by_item.agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg(xxhash64(USER), SKETCH_BITS).alias("raters"),
    )
    by_category = sketches.join(item_categories(business_profiles), ITEM).groupBy(
        "category"
    )
    return by_category.agg(
        F.sum("n_ratings").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
    )
