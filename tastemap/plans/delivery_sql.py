"""SQL fragments that parse, validate and merge delivered files, used by the delivery queries' ``*_SQL`` constants."""

from __future__ import annotations

from collections.abc import Sequence

from tastemap.plans import common_sql as sql

_PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def upsert_sql(
    stored_table: str, delivered_table: str, keys: str, value_columns: Sequence[str]
) -> str:
    """Build a query that upserts delivered rows into stored rows and adds a ``change_type`` column.

    Both tables must have a ``line_no`` column.
    """
    merged_columns = ", ".join(
        f"if(d.line_no IS NULL, s.{name}, d.{name}) AS {name}" for name in value_columns
    )
    is_changed = " OR ".join(
        f"s.{name} IS DISTINCT FROM d.{name}" for name in value_columns
    )
    return f"""
    SELECT {keys}, {merged_columns}, CASE WHEN s.line_no IS NULL THEN 'inserted'
        WHEN d.line_no IS NOT NULL AND ({is_changed}) THEN 'updated' ELSE 'kept' END AS change_type
    FROM {stored_table} s FULL JOIN {delivered_table} d USING ({keys})"""


def _classified_csv_cte(table: str, valid_condition: str) -> str:
    return f"""classified_{table} AS (
    SELECT line_no, string_split(raw_line, ',') AS fields, CASE
        WHEN raw_line = (SELECT arg_min(raw_line, line_no) FROM {table}) THEN 'header'
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN fields[1] <> '' AND fields[2] <> '' AND {valid_condition} THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM {table}
)"""


def _classified_json_cte(table: str, key: str) -> str:
    return f"""classified_{table} AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN coalesce(id, '') = '' THEN 'rejected'
        WHEN line_no < max(line_no) OVER (PARTITION BY id) THEN 'superseded'
        ELSE 'loaded' END AS outcome
    FROM (
        SELECT *, {_json_string(key)} AS id
        FROM (SELECT *, if(json_valid(raw_line), raw_line, 'null') AS doc FROM {table})
    )
)"""


def _json_string(key: str) -> str:
    return f"if(json_type(doc, '$.{key}') = 'VARCHAR', json_extract_string(doc, '$.{key}'), NULL)"


def _json_double(key: str) -> str:
    return f"""if(
        json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({_json_string(key)}, {_PLAIN_DECIMAL}),
        try_cast(json_extract_string(doc, '$.{key}') AS DOUBLE), NULL
    ) AS {key}"""


def _json_integer(key: str) -> str:
    text = f"json_extract_string(doc, '$.{key}')"
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS INTEGER), NULL) AS {key}"


def _key_checks(table: str, *keys: str) -> dict[str, str]:
    join_condition = " AND ".join(f"o.{key} = t.{key}" for key in keys)
    return {
        "total": "true",
        "null_id": " OR ".join(f"{key} IS NULL" for key in keys),
        "repeated": f"EXISTS (SELECT 1 FROM {table} o WHERE {join_condition} AND o.line_no < t.line_no)",
    }


RATINGS_CTE = f"""{_classified_csv_cte("rating_lines", f"regexp_full_match(trim(fields[3], ' '), {_PLAIN_DECIMAL})")},
delivered_ratings AS (
    SELECT line_no, fields[1] AS user_id, fields[2] AS business_id, try_cast(fields[3] AS DOUBLE) AS stars
    FROM classified_rating_lines WHERE outcome = 'loaded'
)"""

REQUESTS_CTE = f"""{_classified_csv_cte("request_lines", "true")},
delivered_requests AS (
    SELECT line_no, fields[1] AS user_id, fields[2] AS business_id
    FROM classified_request_lines WHERE outcome = 'loaded'
)"""

USERS_CTE = f"""{_classified_json_cte("user_lines", "user_id")},
delivered_users AS (
    SELECT id AS user_id, line_no, {_json_double("review_count")}, {_json_string("member_since")} AS member_since,
        {_json_double("average_stars")}
    FROM classified_user_lines WHERE outcome = 'loaded'
)"""

BUSINESSES_CTE = f"""{_classified_json_cte("business_lines", "business_id")},
delivered_businesses AS (
    SELECT id AS business_id, line_no, {_json_double("stars")}, {_json_double("review_count")}, {_json_integer("is_open")}
    FROM classified_business_lines WHERE outcome = 'loaded'
)"""

_FEATURE_VALUES = [
    *[
        ("user_lines", key, _json_double(key))
        for key in ("review_count", "average_stars")
    ],
    (
        "user_lines",
        "member_since",
        f"if(regexp_matches({_json_string('member_since')}, '^[0-9]{{4}}'), 1, NULL)",
    ),
    *[("business_lines", key, _json_double(key)) for key in ("stars", "review_count")],
    ("business_lines", "is_open", _json_integer("is_open")),
]
_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_name, count(*) - count(*) FILTER (isfinite(x)) AS n_missing
    FROM (SELECT {value_expr} FROM accepted WHERE table_name = '{table}') lines(x)"""
    for table, key, value_expr in _FEATURE_VALUES
)
MISSING_FEATURES_CTE = f"""accepted AS (
    SELECT 'user_lines' AS table_name, doc FROM classified_user_lines WHERE outcome IN ('loaded', 'superseded')
    UNION ALL SELECT 'business_lines', doc FROM classified_business_lines WHERE outcome IN ('loaded', 'superseded')
),
missing AS ({_MISSING_COUNTS_SQL})"""

MERGED_RATINGS_CTE = f"""{sql.MATRIX_CTE}, {RATINGS_CTE},
last_delivered AS (
    SELECT * FROM delivered_ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no DESC) = 1
),
merged AS ({upsert_sql("matrix", "last_delivered", "user_id, business_id", ["stars"])})"""

_RATING_CHECKS = {
    "bad_stars": "NOT coalesce(isfinite(stars), false)",
    "off_scale": "isfinite(stars) AND stars NOT BETWEEN 1 AND 5",
    "no_user_profile": (
        "user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.user_id = t.user_id)"
    ),
    "no_business_profile": (
        "business_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM business_profiles p WHERE p.business_id = t.business_id)"
    ),
}
_ALREADY_RATED = "EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = t.user_id AND r.business_id = t.business_id)"

# Table name -> check name -> predicate selecting the rows to count. The table must be aliased as t.
QUALITY_CHECKS = {
    "ratings": {**_key_checks("ratings", "user_id", "business_id"), **_RATING_CHECKS},
    "score_requests": {
        **_key_checks("score_requests", "user_id", "business_id"),
        **_RATING_CHECKS,
        "already_rated": _ALREADY_RATED,
    },
    "user_profiles": _key_checks("user_profiles", "user_id"),
    "business_profiles": _key_checks("business_profiles", "business_id"),
}
