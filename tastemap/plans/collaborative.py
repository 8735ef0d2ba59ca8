"""Queries for item-based collaborative filtering: the end-to-end pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tastemap.jobs import predict
from tastemap.names import CELL_KEYS, DEFAULT_STARS, NEIGHBOR, STAR_SCALE
from tastemap.operators import item_cf, pearson
from tastemap.operators.item_cf import CfSettings, ItemCf
from tastemap.operators.matrix import winning_ratings
from tastemap.plans import common_sql as sql
from tastemap.plans.storing import stored
from tastemap.sources.sinks import read_predictions
from tastemap.sources.tables import read_table, table_path
from tastemap.workspace import new_temp_path

_PREDICTED = f"{sql.VALID_RATINGS_CTE}, {sql.item_cf_ctes()}"
_WEIGHTS = f"""{sql.MATRIX_CTE},
weights AS (
    SELECT x.business_id AS business_id_1, y.business_id AS business_id_2, count(*) AS n_common,
        {sql.WEIGHT_EXPR} AS weight
    FROM matrix x JOIN matrix y ON x.user_id = y.user_id AND x.business_id <> y.business_id
    GROUP BY x.business_id, y.business_id
)"""


def predict_item_cf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a rating for each request from the user's three most correlated businesses, and write the CSV."""
    ratings_path = table_path(data_dir, "ratings")
    requests_path = table_path(data_dir, "score_requests")
    output = output or new_temp_path(spark, "predict_item_cf")
    return predict.predict_item_cf(
        spark, ratings_path, requests_path, output
    ).read_table()


PREDICT_ITEM_CF_SQL = f"WITH {_PREDICTED} SELECT line_no, user_id, business_id, prediction, branch FROM predicted"


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`predict_item_cf` and read back the exported CSV files."""
    ratings_path = table_path(data_dir, "ratings")
    requests_path = table_path(data_dir, "score_requests")
    exported = predict.predict_item_cf(
        spark,
        ratings_path,
        requests_path,
        output or new_temp_path(spark, "write_predictions"),
    )
    return read_predictions(spark, f"{exported.path}/csv")


WRITE_PREDICTIONS_SQL = (
    f"WITH {_PREDICTED} SELECT user_id, business_id, prediction FROM predicted"
)


def predict_item_cf_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings, skipping neighbours with no common rater and clamping results to the star scale."""
    settings = CfSettings(on_no_overlap=item_cf.SKIP, clamp=STAR_SCALE)
    return _load_item_cf(spark, data_dir).predict(
        _load_requests(spark, data_dir), settings
    )


PREDICT_ITEM_CF_SKIP_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.item_cf_ctes(settings="VALUES (3, 1, 'skip')")}
SELECT line_no, user_id, business_id, least(greatest(prediction, 1), 5) AS prediction, branch FROM predicted
"""


def pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for every pair of businesses with a common rater."""
    return pearson.weight_table(winning_ratings(read_table(spark, data_dir, "ratings")))


PEARSON_SIMILARITY_SQL = (
    f"WITH {_WEIGHTS} SELECT * FROM weights WHERE business_id_1 < business_id_2"
)


def item_neighbor_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Precompute and store each business's twenty most correlated neighbours for serving."""

    def build_neighbor_table(ratings: DataFrame) -> DataFrame:
        return pearson.neighbor_table(winning_ratings(ratings))

    return stored(
        spark,
        data_dir,
        output,
        "item_neighbor_table",
        ["ratings"],
        build_neighbor_table,
    )


ITEM_NEIGHBOR_TABLE_SQL = f"""
WITH {_WEIGHTS}
SELECT business_id_1 AS business_id,
    row_number() OVER (PARTITION BY business_id_1 ORDER BY weight DESC, business_id_2) AS rank,
    business_id_2 AS neighbor_id, n_common, weight
FROM weights WHERE n_common >= 3 AND weight > 0 QUALIFY rank <= 20
"""


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested pair to its candidate neighbours: all of the user's other ratings."""
    return _load_item_cf(spark, data_dir).candidates(_load_requests(spark, data_dir))


NEIGHBOR_CANDIDATES_SQL = (
    f"WITH {_PREDICTED} SELECT user_id, business_id, neighbor_id, stars FROM neighbors"
)


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-weighted neighbours that the user has rated, for each requested pair."""
    neighbors = _load_item_cf(spark, data_dir).top_neighbors(
        _load_requests(spark, data_dir)
    )
    return neighbors.select(*CELL_KEYS, "rank", NEIGHBOR, "n_common", "weight", "stars")


TOP_NEIGHBORS_SQL = f"""
WITH {_PREDICTED}
SELECT user_id, business_id, place AS rank, neighbor_id, n_common, weight, stars
FROM ranked WHERE NOT thin AND place <= 3
"""


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair from the weighted ratings of its :func:`top_neighbors`, without falling back to a mean."""
    votes = _load_item_cf(spark, data_dir).votes(
        _load_requests(spark, data_dir), CfSettings(on_no_overlap=item_cf.SKIP)
    )
    return votes.select(
        *CELL_KEYS, coalesce("weighted", lit(DEFAULT_STARS)).alias("prediction")
    )


WEIGHTED_RATING_SQL = f"""
SELECT user_id, business_id, coalesce(sum(weight * stars) / nullif(sum(abs(weight)), 0), 3.5) AS prediction
FROM ({TOP_NEIGHBORS_SQL}) GROUP BY user_id, business_id
"""


def overlap_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that fall back to the user's mean, each with the first neighbour that has no common rater."""
    return _load_item_cf(spark, data_dir).overlap_fallbacks(
        _load_requests(spark, data_dir)
    )


OVERLAP_FALLBACK_SQL = f"""
WITH {_PREDICTED}
SELECT user_id, business_id, min(neighbor_id) FILTER (n_common = 0) AS neighbor_id, prediction
FROM neighbors
JOIN (SELECT DISTINCT user_id, business_id, prediction FROM predicted WHERE branch = 'no_overlap')
    USING (user_id, business_id)
GROUP BY user_id, business_id, prediction
"""


def cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback predictions for requests whose user or business has no valid rating."""
    predictions = item_cf.with_cold_start(
        _load_requests(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
    return predictions.filter(col("branch").isNotNull())


COLD_START_SQL = (
    f"SELECT * FROM ({PREDICT_ITEM_CF_SQL}) WHERE branch IN ('cold_user', 'cold_item')"
)


def _load_item_cf(spark: SparkSession, data_dir: str) -> ItemCf:
    return ItemCf(read_table(spark, data_dir, "ratings"))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").drop("stars")
