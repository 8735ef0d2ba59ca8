"""Queries that validate inputs, ingest delivered files and merge them into the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastemap.jobs import delivery, erasure, nightly, preparation, refresh
from tastemap.operators import quality
from tastemap.operators.features import item_features, user_features
from tastemap.operators.profile_keys import build_key_report
from tastemap.plans import common_sql as sql
from tastemap.plans import delivery_sql
from tastemap.sources import formats
from tastemap.sources.tables import read_table, table_path
from tastemap.sources.versions import Version, publish
from tastemap.workspace import checkpoint, new_temp_path

_FORMATS = {
    "rating_lines": formats.RATINGS,
    "request_lines": formats.REQUESTS,
    "user_lines": formats.USER_PROFILES,
    "business_lines": formats.ITEM_PROFILES,
}


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the delivered ratings file, excluding the header and any duplicates of it."""
    return formats.drop_header_rows(read_table(spark, data_dir, "rating_lines"))


DROP_HEADER_ROWS_SQL = """
SELECT * FROM rating_lines WHERE raw_line <> (SELECT arg_min(raw_line, line_no) FROM rating_lines)
"""


def read_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered ratings into a typed table and quarantine malformed lines."""
    return _load_delivered_table(spark, data_dir, "rating_lines", output)


READ_RATINGS_SQL = f"WITH {delivery_sql.RATINGS_CTE} SELECT * FROM delivered_ratings"


def read_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered pairs to score, preserving order and duplicates, and quarantine malformed lines."""
    return _load_delivered_table(spark, data_dir, "request_lines", output)


READ_PAIRS_SQL = f"WITH {delivery_sql.REQUESTS_CTE} SELECT * FROM delivered_requests"


def read_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest delivered profile for each user and quarantine malformed lines."""
    return _load_delivered_table(spark, data_dir, "user_lines", output)


READ_USER_PROFILES_SQL = f"WITH {delivery_sql.USERS_CTE} SELECT * FROM delivered_users"


def read_item_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the latest delivered profile for each business and quarantine malformed lines."""
    return _load_delivered_table(spark, data_dir, "business_lines", output)


READ_ITEM_PROFILES_SQL = (
    f"WITH {delivery_sql.BUSINESSES_CTE} SELECT * FROM delivered_businesses"
)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, skipped and rejected lines of a four-file delivery, accounting for every input line."""
    reports = []
    for name, file_format in _FORMATS.items():
        parsed = checkpoint(file_format.parse(read_table(spark, data_dir, name)))
        reports.append(
            quality.line_outcomes(parsed, file_format).select(
                lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.unionByName, reports)


DELIVERY_REPORT_SQL = f"""
WITH {delivery_sql.RATINGS_CTE}, {delivery_sql.REQUESTS_CTE}, {delivery_sql.USERS_CTE}, {delivery_sql.BUSINESSES_CTE}
SELECT table_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, outcome, line_no FROM classified_{t}" for t in _FORMATS)})
GROUP BY table_name, outcome
"""


def profile_key_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the JSON keys in the delivered profiles and how often each model feature would be missing."""
    feature_builders = {"user_lines": user_features, "business_lines": item_features}

    def build_table_report(table: str) -> DataFrame:
        report = build_key_report(
            read_table(spark, data_dir, table), _FORMATS[table], feature_builders[table]
        )
        return report.select(lit(table).alias("table_name"), "*")

    def write(version: Version) -> None:
        report = version.write_table(
            reduce(DataFrame.union, map(build_table_report, feature_builders))
        )
        version.write_json(
            {
                "n_missing": dict(
                    report.select("feature", "n_missing").dropna().collect()
                )
            }
        )

    output = output or new_temp_path(spark, "profile_key_report")
    inputs = [table_path(data_dir, name) for name in feature_builders]
    return (
        publish(spark, output, inputs, "profile_key_report", write)
        .read_table()
        .drop("feature")
    )


PROFILE_KEY_REPORT_SQL = f"""
WITH {delivery_sql.USERS_CTE}, {delivery_sql.BUSINESSES_CTE}, {delivery_sql.MISSING_FEATURES_CTE},
held AS (
    SELECT table_name, key_name, count(*) AS n_present
    FROM (SELECT table_name, unnest(list_distinct(json_keys(doc))) AS key_name FROM accepted) GROUP BY ALL
)
SELECT table_name, key_name, (SELECT count(*) FROM accepted a WHERE a.table_name = k.table_name) AS n_lines,
    coalesce(n_present, 0) AS n_present, n_missing, CASE
        WHEN n_missing IS NULL AND key_name <> replace(table_name, 'lines', 'id') THEN 'ignored'
        WHEN n_missing = (SELECT count(*) FROM accepted a WHERE a.table_name = k.table_name) THEN 'all_missing'
        ELSE 'read' END AS status
FROM (SELECT * FROM held FULL JOIN missing USING (table_name, key_name)) k
"""


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the four stored input tables before a run."""
    names = ("ratings", "score_requests", "user_profiles", "business_profiles")
    return quality.validate_inputs(
        *[read_table(spark, data_dir, name) for name in names]
    )


VALIDATE_INPUTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows FROM {table} t WHERE {predicate}"
    for table, checks in delivery_sql.QUALITY_CHECKS.items()
    for check, predicate in checks.items()
)


def profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each business profile against the stored ratings to find stale or missing features."""
    profiles = read_table(spark, data_dir, "business_profiles")
    return quality.profile_reconciliation(
        read_table(spark, data_dir, "ratings"), profiles
    )


PROFILE_RECONCILIATION_SQL = f"""
WITH {sql.MATRIX_CTE}, {sql.LATEST_BUSINESSES_CTE},
held AS (SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM matrix GROUP BY business_id)
SELECT business_id,
    CASE WHEN line_no IS NULL THEN 'no_profile' WHEN n IS NULL THEN 'no_ratings' ELSE 'matched' END AS status,
    coalesce(n, 0) AS n_raters, mean_stars,
    if(isfinite(review_count), review_count - n_raters, NULL) AS count_gap,
    if(isfinite(stars), stars - mean_stars, NULL) AS stars_gap
FROM held FULL JOIN last_businesses USING (business_id)
"""


def upsert_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered ratings into the stored matrix, keeping the latest rating per user and business."""
    output = output or new_temp_path(spark, "upsert_ratings")
    return delivery.upsert_ratings(
        spark, *_table_paths(data_dir, "ratings", "rating_lines"), output
    )


UPSERT_RATINGS_SQL = f"WITH {delivery_sql.MERGED_RATINGS_CTE} SELECT * FROM merged"


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered user profiles into the stored user table."""
    output = output or new_temp_path(spark, "upsert_user_profiles")
    paths = _table_paths(data_dir, "user_profiles", "user_lines")
    return delivery.upsert_profiles(spark, *paths, formats.USER_PROFILES, output)


UPSERT_USER_PROFILES_SQL = (
    f"WITH {sql.LATEST_USERS_CTE}, {delivery_sql.USERS_CTE}"
    + delivery_sql.upsert_sql(
        "last_users",
        "delivered_users",
        "user_id",
        ["review_count", "member_since", "average_stars"],
    )
)


def upsert_item_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered business profiles, including closed businesses, into the stored business table."""
    output = output or new_temp_path(spark, "upsert_item_profiles")
    paths = _table_paths(data_dir, "business_profiles", "business_lines")
    return delivery.upsert_profiles(spark, *paths, formats.ITEM_PROFILES, output)


UPSERT_ITEM_PROFILES_SQL = (
    f"WITH {sql.LATEST_BUSINESSES_CTE}, {delivery_sql.BUSINESSES_CTE}"
    + delivery_sql.upsert_sql(
        "last_businesses",
        "delivered_businesses",
        "business_id",
        ["stars", "review_count", "is_open"],
    )
)


def prepare_data_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the prediction jobs' input files from stored and live ratings, holding out each user's latest 20%."""
    output = output or new_temp_path(spark, "prepare_data_folder")
    return preparation.prepare_data_folder(
        spark, data_dir, table_path(data_dir, "rating_feed"), output
    ).read_table()


PREPARE_DATA_FOLDER_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {sql.EVENTS_CTE},
history AS (
    SELECT user_id, business_id, stars, 0 AS source, line_no AS place FROM usable
    UNION ALL SELECT user_id, business_id, stars, 1, row_number() OVER (ORDER BY rated_at, event_id) FROM usable_events
),
winners AS (
    FROM history QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY source DESC, place DESC) = 1
)
SELECT user_id, business_id, stars, count(*) OVER (PARTITION BY user_id) AS n_items,
    row_number() OVER (PARTITION BY user_id ORDER BY source DESC, place DESC) AS recency,
    CASE WHEN 100 * recency <= 20 * n_items THEN 'validation' ELSE 'train' END AS split_name
FROM winners
"""


def merge_delivery_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the nightly job: add the delivered ratings to the history, then score the delivered requests."""
    output = output or new_temp_path(spark, "merge_delivery_and_score")
    paths = _table_paths(data_dir, "ratings", "rating_lines", "request_lines")
    return nightly.merge_delivery_and_score(spark, *paths, output).read_table()


_MERGED_HISTORY = """SELECT user_id, business_id, stars, [0, line_no] AS seq, 0 AS part FROM usable
    UNION ALL SELECT user_id, business_id, stars, [1, line_no], 0 FROM delivered_ratings"""
MERGE_DELIVERY_AND_SCORE_SQL = f"""
WITH {sql.VALID_RATINGS_CTE}, {delivery_sql.RATINGS_CTE}, {delivery_sql.REQUESTS_CTE},
{sql.item_cf_ctes("SELECT *, 0 AS part FROM delivered_requests", _MERGED_HISTORY)}
SELECT line_no, user_id, business_id, prediction, branch FROM predicted
"""


def refresh_similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored similar pairs after a ratings delivery and return each pair with its change type."""
    output = output or new_temp_path(spark, "refresh_similar_items")
    return refresh.refresh_similar_items(
        spark, *_table_paths(data_dir, "ratings", "rating_lines"), output
    )


REFRESH_SIMILAR_ITEMS_SQL = f"""
WITH {sql.CELLS_CTE}, {delivery_sql.RATINGS_CTE},
later_cells AS (SELECT * FROM cells UNION SELECT user_id, business_id FROM delivered_ratings),
{sql.overlap_cte("cells", "earlier")}, {sql.overlap_cte("later_cells", "later")}
SELECT business_id_1, business_id_2,
    coalesce(earlier.similarity, 0) AS old_similarity, later.similarity AS new_similarity,
    CASE WHEN old_similarity < 0.5 THEN 'added' WHEN new_similarity < 0.5 THEN 'removed'
        WHEN old_similarity <> new_similarity THEN 'changed' ELSE 'kept' END AS change_type
FROM later LEFT JOIN earlier USING (business_id_1, business_id_2)
WHERE business_id_1 < business_id_2 AND (earlier.similarity >= 0.5 OR later.similarity >= 0.5)
"""


def refresh_pearson_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored Pearson weights and return only those affected by a ratings delivery."""
    output = output or new_temp_path(spark, "refresh_pearson_weights")
    return refresh.refresh_pearson_weights(
        spark, *_table_paths(data_dir, "ratings", "rating_lines"), output
    )


REFRESH_PEARSON_WEIGHTS_SQL = f"""
WITH {delivery_sql.MERGED_RATINGS_CTE}
SELECT x.business_id AS business_id_1, y.business_id AS business_id_2, count(*) AS n_common,
    {sql.WEIGHT_EXPR} AS weight
FROM merged x JOIN merged y ON x.user_id = y.user_id AND x.business_id < y.business_id
GROUP BY x.business_id, y.business_id HAVING bool_or(x.change_type <> 'kept' OR y.change_type <> 'kept')
"""


def erase_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Erase raters without a profile from the stored tables and return the changed weights and similar pairs."""
    output = output or new_temp_path(spark, "erase_users")
    return erasure.erase_users(
        spark, *_table_paths(data_dir, "ratings", "user_profiles"), output
    ).read_table()


_PAIR_TABLES = f"""WITH {sql.MATRIX_CTE}, {sql.CELLS_CTE}, {sql.overlap_cte()}
SELECT 'pearson_similarity' AS table_name, x.business_id AS business_id_1, y.business_id AS business_id_2,
    count(*) AS n_common, {sql.WEIGHT_EXPR} AS value
FROM matrix x JOIN matrix y ON x.user_id = y.user_id AND x.business_id < y.business_id
GROUP BY x.business_id, y.business_id
UNION ALL SELECT 'similar_items_exact', business_id_1, business_id_2, n_common, similarity
FROM overlap WHERE business_id_1 < business_id_2 AND similarity >= 0.5"""
ERASE_USERS_SQL = f"""
WITH of_members AS (SELECT * FROM ratings SEMI JOIN user_profiles USING (user_id)),
earlier AS ({_PAIR_TABLES}), later AS (WITH ratings AS (FROM of_members) FROM ({_PAIR_TABLES}))
SELECT table_name, business_id_1, business_id_2,
    CASE WHEN later.value IS NULL THEN 'deleted' WHEN earlier.value IS NULL THEN 'inserted'
        ELSE 'updated' END AS change_type,
    earlier.n_common AS old_n_common, later.n_common AS new_n_common,
    earlier.value AS old_value, later.value AS new_value
FROM earlier FULL JOIN later USING (table_name, business_id_1, business_id_2)
WHERE old_n_common IS DISTINCT FROM new_n_common OR old_value <> new_value
"""


def _load_delivered_table(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> DataFrame:
    output = output or new_temp_path(spark, table)
    return delivery.load_delivery(
        spark, table_path(data_dir, table), _FORMATS[table], output
    ).records


def _table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]
