"""The Parquet input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "line_no bigint, user_id string, business_id string, stars double"
LINES_SCHEMA = "line_no bigint, raw_line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "score_requests": RATINGS_SCHEMA,
    "user_profiles": (
        "line_no bigint, user_id string, user_name string, "
        "review_count double, member_since string, average_stars double"
    ),
    "business_profiles": (
        "line_no bigint, business_id string, business_name string, city string, categories string, "
        "stars double, review_count double, is_open int"
    ),
    "rating_feed": (
        "event_id bigint, user_id string, business_id string, stars double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "request_feed": (
        "request_id bigint, user_id string, business_id string, requested_at timestamp, received_at timestamp"
    ),
    "rating_lines": LINES_SCHEMA,
    "request_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
}


def is_parquet(path: str) -> bool:
    """Return whether ``path`` is a file or directory name ending in ``.parquet``."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow to avoid starting Python workers on the executors."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
