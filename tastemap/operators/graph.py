"""K-core extraction and PageRank-style centrality on the user-business graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit

from tastemap.functions.columns import null_to_zero
from tastemap.names import CELL_KEYS, ITEM, ITEM_1, ITEM_2, USER
from tastemap.operators.components import connected_components
from tastemap.operators.histories import UserHistories, to_user_histories
from tastemap.operators.joins import join_dimension, broadcast_if_small
from tastemap.operators.matrix import degrees
from tastemap.operators.propagation import propagated
from tastemap.workspace import checkpoint, checkpoint_with_metrics

# Number of cheap peeling passes to try before cascading removals through connected components.
PLAIN_PASSES = 5

_SIDES = {USER: "user", ITEM: "business"}


def k_core(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Return the largest subset of ``matrix`` in which every user and every business has at least ``k`` rows.

    Removing a user can push a business's degree below ``k`` and vice versa, so peeling repeats until convergence.
    After a few passes, what is left is typically chains that lose one edge per pass; these are removed all at once.

    Degrees are computed once and then decremented, so a pass that removes few edges shuffles little data.
    """
    core = checkpoint(matrix)
    nodes = checkpoint(degrees(core).dropna())
    for n_passes in count():
        to_remove = nodes.filter(col("degree") < k)
        if to_remove.isEmpty():
            return core.select(matrix.columns)
        if n_passes >= PLAIN_PASSES:
            to_remove = _cascade_removals(
                to_remove, core, nodes.filter(col("degree") <= k)
            )
        flagged = checkpoint(_count_matching_endpoints(core, to_remove))
        core = flagged.filter(col("n_listed") == 0).drop("n_listed")
        decrements = broadcast_if_small(
            degrees(flagged.filter(col("n_listed") > 0)).withColumnRenamed(
                "degree", "n_lost"
            )
        )
        nodes = join_dimension(nodes, decrements, ["id", "side"], "left").withColumn(
            "degree", col("degree") - null_to_zero("n_lost")
        )
        nodes = checkpoint(nodes.filter(col("degree") > 0).drop("n_lost"))


def walk_rank(
    cells: DataFrame | UserHistories, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``n_raters`` and a PageRank-style random walk ``score`` for each business. The scores sum to 1.

    Each step moves from a business to one of its raters and then to one of that user's businesses. With probability
    ``1 - damping`` the walk teleports to a random business instead.
    """
    histories, _ = to_user_histories(cells).with_coded_users()
    rater_counts = histories.cells.groupBy(ITEM).agg(F.count("*").alias("n_raters"))
    rater_counts, n_items = checkpoint_with_metrics(
        rater_counts, greatest(F.count("*"), lit(1))
    )
    initial = rater_counts.withColumn("value", lit(1 / n_items))
    score = (1 - damping) / n_items + damping * col("received")
    with propagated(
        histories.raters, initial, col("value") / col("n_raters"), score, iterations
    ) as (scores, _):
        return histories.items.decode(scores.withColumnRenamed("value", "score"), ITEM)


def _count_matching_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``n_listed``, the number of each edge's endpoints that are in ``nodes``."""
    edges = edges.withColumn("n_listed", lit(0))
    for key in reversed(CELL_KEYS):
        flags = nodes.filter(col("side") == _SIDES[key]).select(
            col("id").alias(key), lit(1).alias("listed")
        )
        edges = join_dimension(edges, broadcast_if_small(flags), [key], "left")
        edges = edges.withColumn(
            "n_listed", col("n_listed") + null_to_zero("listed")
        ).drop("listed")
    return edges


def _cascade_removals(
    below_k: DataFrame, core: DataFrame, at_most_k: DataFrame
) -> DataFrame:
    """Return the ``below_k`` nodes and all nodes reachable from them within ``at_most_k`` (degree <= k).

    Such a node cannot stay in the core once it loses a neighbor, so their whole connected component is removed at once.
    """

    def node_key(side: Column, id_col: str) -> Column:
        return concat_ws(" ", side, id_col)

    edges = _count_matching_endpoints(core.select(*CELL_KEYS), at_most_k).filter(
        col("n_listed") == 2
    )
    edges = edges.select(
        *[node_key(lit(side), key) for key, side in _SIDES.items()]
    ).toDF(ITEM_1, ITEM_2)
    components = connected_components(checkpoint(edges))
    below_k, at_most_k = (
        nodes.select("side", "id", node_key(col("side"), "id").alias(ITEM))
        for nodes in (below_k, at_most_k)
    )
    to_remove = join_dimension(
        components,
        components.join(below_k, ITEM).select("component_id").distinct(),
        ["component_id"],
    )
    return checkpoint(
        at_most_k.join(
            to_remove.select(ITEM).union(below_k.select(ITEM)), ITEM, "left_semi"
        )
    )
