"""Writers and readers for the CSV outputs.

Rows are globally sorted: reading the part files in name order yields the rows in order. Each part file starts
with a header. Ids are written verbatim and quoted only if they contain a comma, a quote or a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_replace, when

from tastemap.names import CELL_KEYS, PAIR_KEYS
from tastemap.operators.pairs import sort_pairs
from tastemap.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quotes are literal characters in raw input files. This empty file marks a ratings directory that uses CSV quoting.
_QUOTED_MARKER = "_QUOTED"


def write_similar_pairs(pairs: DataFrame, path: str) -> None:
    """Write ``business_id_1, business_id_2, similarity``, sorted by both ids, to a new directory."""
    _write_csv(sort_pairs(pairs).select(*PAIR_KEYS, "similarity"), path)


def write_predictions(
    predictions: DataFrame, path: str, order: str | None = "line_no"
) -> None:
    """Write ``user_id, business_id, prediction`` to a new folder; ``order=None`` saves the sort."""
    ordered = predictions.orderBy(order) if order else predictions
    _write_csv(ordered.select(*CELL_KEYS, "prediction"), path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write ``user_id,business_id,stars`` of distinct pairs, sorted by both ids, to a new folder that jobs can read."""
    stars_str = col("stars").cast("string")
    # The ratings parser rejects scientific notation. No double needs more than 340 decimal places to round-trip.
    fixed_point_str = regexp_replace(
        format_string("%.340f", "stars"), r"(?<!\.)0+$", ""
    )
    stars = (
        when(stars_str.contains("E"), fixed_point_str)
        .otherwise(stars_str)
        .alias("stars")
    )
    ratings.orderBy(*CELL_KEYS).select(*CELL_KEYS, stars).write.csv(
        path, **_CSV_OPTIONS
    )
    files.write_text(ratings.sparkSession, f"{path}/{_QUOTED_MARKER}", "")


def is_ratings_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` was written by :func:`write_ratings`."""
    return files.exists(spark, f"{path}/{_QUOTED_MARKER}")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_ratings`."""
    return _read_csv(spark, path, "user_id string, business_id string, stars double")


def read_similar_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_similar_pairs`."""
    return _read_csv(
        spark, path, "business_id_1 string, business_id_2 string, similarity double"
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_predictions`."""
    return _read_csv(
        spark, path, "user_id string, business_id string, prediction double"
    )


def _write_csv(df: DataFrame, path: str) -> None:
    first_col, *other_cols = df.columns
    df.toDF(first_col, *[f" {name}" for name in other_cols]).write.csv(
        path, **_CSV_OPTIONS
    )


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Override nullValue so a quoted empty id isn't read as null. Unquoted empty fields are null either way.
    return spark.read.schema(schema).csv(
        path, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
