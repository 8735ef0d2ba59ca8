"""Shared common table expressions (CTEs) used to build the ``*_SQL`` reference queries.

The SQL is deliberately unoptimized: it compares all pairs and ranks whole tables. That makes it an
independent check on the Spark plans, which avoid both.
"""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"

VALID_RATINGS_CTE = (
    f"usable AS (SELECT * FROM ratings WHERE {HAS_IDS} AND isfinite(stars))"
)

MATRIX_CTE = f"""{VALID_RATINGS_CTE},
matrix AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no, count(*) AS n_rows
    FROM usable GROUP BY user_id, business_id
)"""

EVENTS_CTE = f"""usable_events AS (
    SELECT DISTINCT event_id, user_id, business_id, stars, rated_at,
        CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_on
    FROM rating_feed WHERE {HAS_IDS} AND isfinite(stars) AND rated_at IS NOT NULL
)"""

CELLS_CTE = (
    f"cells AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE {HAS_IDS})"
)

LATEST_USERS_CTE = """last_users AS (
    SELECT * FROM user_profiles WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
)"""

LATEST_BUSINESSES_CTE = """last_businesses AS (
    SELECT * FROM business_profiles WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1
)"""

# Rounded Pearson correlation of stars between two joined rating tables, aliased x and y.
WEIGHT_EXPR = """CASE WHEN min(x.stars) < max(x.stars) AND min(y.stars) < max(y.stars)
    THEN round(corr(x.stars, y.stars), 9) ELSE 0 END"""


def size_class(count_expr: str) -> str:
    """Build a SQL expression for the largest power of two that doesn't exceed ``count_expr``."""
    return f"(1::BIGINT << (length(bin({count_expr})) - 1))"


def overlap_cte(cells_table: str = "cells", name: str = "overlap") -> str:
    """Build CTEs for the rater counts and Jaccard similarity of all business pairs with a shared rater, in both directions."""
    return f"""{name}_sizes AS (SELECT business_id, count(*) AS n FROM {cells_table} GROUP BY business_id),
{name} AS (
    SELECT x.business_id AS business_id_1, y.business_id AS business_id_2, a.n AS n_users_1, b.n AS n_users_2,
        count(*) AS n_common, count(*)::DOUBLE / (a.n + b.n - count(*)) AS similarity
    FROM {cells_table} x
    JOIN {cells_table} y ON x.user_id = y.user_id AND x.business_id <> y.business_id
    JOIN {name}_sizes a ON a.business_id = x.business_id
    JOIN {name}_sizes b ON b.business_id = y.business_id
    GROUP BY x.business_id, y.business_id, a.n, b.n
)"""


def item_cf_ctes(
    requests_sql: str = "SELECT *, 0 AS part FROM score_requests",
    history_sql: str = "SELECT user_id, business_id, stars, line_no AS seq, 0 AS part FROM usable",
    settings: str = "VALUES (3, 1, 'user_mean')",
) -> str:
    """Build the item-based collaborative filtering CTEs, including ``neighbors``, ``votes`` and ``predicted``.

    Each ``requests_sql`` row is predicted from the ``history_sql`` rows with the same ``part``, once per ``settings`` row.
    """
    return f"""asked AS ({requests_sql}),
history AS ({history_sql}),
settings(k, min_common, on_no_overlap) AS ({settings}),
latest AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY part, user_id, business_id ORDER BY seq DESC) = 1
),
weights AS (
    SELECT x.part, x.business_id, y.business_id AS neighbor_id, count(*) AS n_common, {WEIGHT_EXPR} AS weight
    FROM latest x JOIN latest y ON x.part = y.part AND x.user_id = y.user_id
    GROUP BY x.part, x.business_id, y.business_id
),
neighbors AS (
    SELECT p.*, r.business_id AS neighbor_id, r.stars, coalesce(w.n_common, 0) AS n_common, w.weight
    FROM (SELECT DISTINCT part, user_id, business_id FROM asked) p
    JOIN latest r ON r.part = p.part AND r.user_id = p.user_id AND r.business_id <> p.business_id
    LEFT JOIN weights w ON w.part = p.part AND w.business_id = p.business_id AND w.neighbor_id = r.business_id
),
ranked AS (
    SELECT *, n_common < min_common AS thin, row_number() OVER (
        PARTITION BY part, user_id, business_id, k, min_common, on_no_overlap, n_common < min_common
        ORDER BY weight DESC, neighbor_id
    ) AS place
    FROM neighbors, settings
),
votes AS (
    SELECT part, user_id, business_id, k, min_common, on_no_overlap, bool_or(thin) AS any_thin,
        sum(weight * stars) FILTER (NOT thin AND place <= k)
            / nullif(sum(abs(weight)) FILTER (NOT thin AND place <= k), 0) AS weighted
    FROM ranked GROUP BY part, user_id, business_id, k, min_common, on_no_overlap
),
branched AS (
    SELECT *, CASE
        WHEN mean_rating IS NULL THEN 'cold_user'
        WHEN known IS NULL THEN 'cold_item'
        WHEN any_thin AND on_no_overlap = 'user_mean' THEN 'no_overlap'
        WHEN weighted IS NULL THEN 'zero_weight'
        ELSE 'neighbors' END AS branch
    FROM (SELECT * FROM asked, settings)
    LEFT JOIN (SELECT part, user_id, avg(stars) AS mean_rating FROM history GROUP BY ALL) USING (part, user_id)
    LEFT JOIN (SELECT DISTINCT part, business_id, true AS known FROM history) USING (part, business_id)
    LEFT JOIN votes USING (part, user_id, business_id, k, min_common, on_no_overlap)
),
predicted AS (
    SELECT *, CASE
        WHEN branch = 'neighbors' THEN weighted
        WHEN branch IN ('cold_item', 'no_overlap') THEN mean_rating
        ELSE 3.5 END AS prediction
    FROM branched
)"""
