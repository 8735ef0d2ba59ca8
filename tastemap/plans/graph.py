"""Queries over the bipartite rating graph of users and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import components, graph
from tastemap.operators.histories import UserHistories
from tastemap.operators.matrix import rated_cells, winning_ratings
from tastemap.plans import common_sql as sql
from tastemap.sources.tables import read_table

# Label each business with the minimum id in its connected component. The links table must hold both edge directions.
_SMALLEST_REACHED = """reached(business_id, source_id) AS (
    SELECT business_id_1, business_id_1 FROM links GROUP BY ALL HAVING business_id_1 < min(business_id_2)
    UNION
    SELECT business_id_2, source_id FROM reached JOIN links ON business_id_1 = business_id
),
smallest AS (SELECT business_id, min(source_id) AS smallest_id FROM reached GROUP BY business_id)"""


def similar_item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses connected by similar pairs, such as duplicate listings or stalls with the same raters."""
    return components.similar_item_clusters(
        rated_cells(read_table(spark, data_dir, "ratings"))
    )


SIMILAR_ITEM_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE}, {sql.overlap_cte()},
links AS (SELECT * FROM overlap WHERE similarity >= 0.5), {_SMALLEST_REACHED}
SELECT business_id, smallest_id AS cluster_id, count(*) OVER (PARTITION BY smallest_id) AS cluster_size
FROM smallest
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the graph's connected components. Collaborative filtering cannot share information across them."""
    return components.rating_graph_components(
        rated_cells(read_table(spark, data_dir, "ratings"))
    )


RATING_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE}, {sql.overlap_cte(name="links")}, {_SMALLEST_REACHED}
SELECT coalesce(smallest_id, business_id) AS component_id, count(DISTINCT business_id) AS n_items,
    count(DISTINCT user_id) AS n_users, count(*) AS n_cells
FROM cells LEFT JOIN smallest USING (business_id) GROUP BY component_id
"""


def rating_k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the rating graph, in which every user and business has at least five ratings."""
    return graph.k_core(winning_ratings(read_table(spark, data_dir, "ratings")))


RATING_K_CORE_SQL = f"""
WITH RECURSIVE {sql.MATRIX_CTE},
peeled(user_id, business_id, stars, stable) AS (
    SELECT user_id, business_id, stars, false FROM matrix
    UNION ALL
    SELECT user_id, business_id, stars, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY business_id)) >= 5
            AS stays
        FROM peeled WHERE NOT stable
    )
    QUALIFY stays
)
SELECT user_id, business_id, stars FROM peeled WHERE stable
"""


def item_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score businesses by PageRank centrality, a popularity signal that goes beyond raw rating counts."""
    return graph.walk_rank(UserHistories.of(read_table(spark, data_dir, "ratings")))


ITEM_WALK_RANK_SQL = f"""
WITH RECURSIVE {sql.CELLS_CTE},
items AS (SELECT business_id, count(*) AS n_raters, count(*) OVER () AS n FROM cells GROUP BY business_id),
walk(business_id, score, step) AS (
    SELECT business_id, 1::DOUBLE / n, 0 FROM items
    UNION ALL
    SELECT business_id, 0.15::DOUBLE / n + 0.85 * sum(passed_on), step + 1
    FROM (
        SELECT business_id, n, step, avg(score / n_raters) OVER (PARTITION BY user_id) AS passed_on
        FROM walk JOIN items USING (business_id) JOIN cells USING (business_id) WHERE step < 20
    )
    GROUP BY business_id, n, step
)
SELECT business_id, n_raters, score FROM walk JOIN items USING (business_id) WHERE step = 20
"""
