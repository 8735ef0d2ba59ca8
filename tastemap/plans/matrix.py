"""Queries that build the rating matrix and compute its shape and per-user and per-business statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import categories, matrix
from tastemap.plans import common_sql as sql
from tastemap.sources.tables import read_table


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and business, with the row count before deduplication."""
    return matrix.rating_matrix(read_table(spark, data_dir, "ratings")).drop(
        "total_stars"
    )


RATING_MATRIX_SQL = (
    f"WITH {sql.MATRIX_CTE} SELECT user_id, business_id, stars, n_rows FROM matrix"
)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, businesses and non-empty cells, and compute the matrix density."""
    return matrix.matrix_shape(read_table(spark, data_dir, "ratings"))


MATRIX_SHAPE_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_items, count(*) AS n_cells,
    n_cells::DOUBLE / nullif(n_users * n_items, 0) AS density
FROM cells
"""


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who have rated a business."""
    return matrix.distinct_users(read_table(spark, data_dir, "ratings"))


DISTINCT_USERS_SQL = f"WITH {sql.CELLS_CTE} SELECT DISTINCT user_id FROM cells"


def item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses with at least one rater."""
    return matrix.item_count(read_table(spark, data_dir, "ratings"))


ITEM_COUNT_SQL = (
    f"WITH {sql.CELLS_CTE} SELECT count(DISTINCT business_id) AS n_items FROM cells"
)


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rater a contiguous zero-based index, ordered by user id."""
    return matrix.user_index(read_table(spark, data_dir, "ratings"))


USER_INDEX_SQL = f"""
WITH {sql.CELLS_CTE} SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index FROM cells
"""


def incidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business-user incidence matrix in sparse coordinate (COO) format."""
    return matrix.incidence_matrix(read_table(spark, data_dir, "ratings"))


INCIDENCE_MATRIX_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT dense_rank() OVER (ORDER BY business_id) - 1 AS item_index,
    dense_rank() OVER (ORDER BY user_id) - 1 AS user_index, business_id
FROM cells
"""


def item_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each business's raters into sorted blocks of 1,000, to bound row size for heavily rated businesses."""
    return matrix.item_user_sets(read_table(spark, data_dir, "ratings"))


ITEM_USER_SETS_SQL = f"""
WITH {sql.CELLS_CTE},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS block_no,
        count(*) OVER (PARTITION BY business_id) AS n_users
    FROM cells
)
SELECT business_id, block_no, list(user_id ORDER BY user_id) AS user_ids, n_users FROM numbered GROUP BY ALL
"""


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of businesses that each user has rated."""
    return matrix.user_item_sets(read_table(spark, data_dir, "ratings"))


USER_ITEM_SETS_SQL = f"""
WITH {sql.CELLS_CTE}
SELECT user_id, list(business_id ORDER BY business_id) AS business_ids, count(*) AS n_items
FROM cells GROUP BY user_id
"""


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, the fallback prediction for collaborative filtering."""
    return matrix.user_mean_rating(read_table(spark, data_dir, "ratings"))


USER_MEAN_RATING_SQL = f"""
WITH {sql.VALID_RATINGS_CTE} SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_rating FROM usable GROUP BY user_id
"""


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating count, distinct rater count, mean rating and standard deviation."""
    return matrix.item_rating_stats(read_table(spark, data_dir, "ratings"))


ITEM_RATING_STATS_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    avg(stars) AS mean_rating, stddev_pop(stars) AS stddev_rating
FROM usable GROUP BY business_id
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and businesses by degree to measure skew, and count the pairs each bucket generates."""
    return matrix.degree_distribution(read_table(spark, data_dir, "ratings"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.CELLS_CTE},
degrees AS (
    SELECT 'user' AS side, count(*) AS n FROM cells GROUP BY user_id
    UNION ALL SELECT 'business', count(*) FROM cells GROUP BY business_id
)
SELECT side, {sql.size_class("n")} AS min_degree, count(*) AS n_ids, sum(n)::BIGINT AS n_cells,
    max(n) AS max_degree, sum(n * (n - 1) // 2)::BIGINT AS n_pairs
FROM degrees GROUP BY ALL
"""


def approx_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per business category using sketches."""
    ratings = read_table(spark, data_dir, "ratings")
    profiles = read_table(spark, data_dir, "business_profiles")
    return categories.approx_category_raters(ratings, profiles)
