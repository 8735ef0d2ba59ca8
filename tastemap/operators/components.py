"""Connected components of the business similarity graph and the user-business rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tastemap.names import ITEM, ITEM_1, ITEM_2, PAIR_KEYS, USER
from tastemap.operators import jaccard
from tastemap.operators.audiences import RaterSets
from tastemap.operators.connectivity import label_components
from tastemap.operators.joins import join_dimension
from tastemap.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each business in ``edges`` with its ``component_id`` (the smallest member id) and size, ``n_items``."""
    return label_components(edges.select(*PAIR_KEYS)).toDF(
        ITEM, "component_id", "n_items"
    )


def similar_item_clusters(
    cells: DataFrame, threshold: float = jaccard.THRESHOLD
) -> DataFrame:
    """Return ``cluster_id`` and ``cluster_size`` for each business connected to others in the similarity graph.

    Businesses with identical rater sets are deduplicated into one node, so pairs among them are never generated.
    """
    rater_sets = RaterSets.of(cells)
    edges = (
        jaccard.find_similar_rater_sets(rater_sets, threshold)
        .select(*PAIR_KEYS)
        .union(rater_sets.self_pairs({}))
    )
    clusters = connected_components(edges).select(
        ITEM, col("component_id").alias("cluster_id")
    )
    members = join_dimension(rater_sets.members, clusters, [ITEM]).select(
        col("member_id").alias(ITEM), "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_dimension(members, sizes, ["cluster_id"]).select(
        ITEM, "cluster_id", "cluster_size"
    )


def rating_graph_components(cells: DataFrame) -> DataFrame:
    """Count the businesses, users and cells in each connected component of the user-business graph.

    Each of a user's businesses is linked to the one with the smallest id, which preserves connectivity
    with one edge per cell. The user is then counted under that business.
    """
    cells = checkpoint(cells)
    with_min_item = join_dimension(
        cells, cells.groupBy(USER).agg(F.min(ITEM).alias(ITEM_1)), [USER]
    )
    edges = checkpoint(with_min_item.groupBy(ITEM_1, col(ITEM).alias(ITEM_2)).count())
    item_counts = edges.groupBy(col(ITEM_2).alias(ITEM)).agg(
        F.sum(when(col(ITEM_1) == col(ITEM_2), col("count"))).alias("n_users"),
        F.sum("count").alias("n_cells"),
    )
    by_component = (
        connected_components(edges)
        .join(item_counts, ITEM)
        .groupBy("component_id", "n_items")
    )
    return by_component.agg(
        F.sum("n_users").alias("n_users"), F.sum("n_cells").alias("n_cells")
    )
