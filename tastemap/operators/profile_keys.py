"""Detect schema drift in delivered profiles, so that a renamed JSON key can't silently null out a model feature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnull,
    json_object_keys,
    lit,
    when,
)

from tastemap.functions.columns import null_to_zero
from tastemap.sources.formats import ACCEPTED, JsonFormat
from tastemap.sources.tables import from_rows
from tastemap.workspace import checkpoint


def build_key_report(
    lines: DataFrame,
    file_format: JsonFormat,
    extract_features: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per top-level ``key_name`` that appears in the accepted lines or is expected by a ``feature``.

    Out of ``n_lines`` accepted lines, including superseded ones, ``n_present`` contain the key and ``n_missing`` have a
    null feature. ``status`` is ``ignored`` if the key isn't read, ``all_missing`` if no line supplies the feature, and
    ``read`` otherwise. ``extract_features`` must map profiles to one feature per column of the format, in the same order.
    """
    accepted = checkpoint(file_format.parse(lines).filter(col("outcome") == ACCEPTED))
    json_key_by_column = {
        name: file_format.renamed.get(name, name) for name in file_format.schema
    }
    id_key = json_key_by_column.pop(file_format.key)

    features = extract_features(
        accepted.withColumn(file_format.key, col("line_no"))
    ).drop(file_format.key)
    n_lines, *n_missing = features.agg(
        count("*"), *[count_if(isnull(name)) for name in features.columns]
    ).first()
    expected_keys = list(
        zip(json_key_by_column.values(), features.columns, n_missing, strict=True)
    )
    expected_keys = from_rows(
        lines.sparkSession,
        expected_keys,
        "key_name string, feature string, n_missing bigint",
    )

    keys_per_line = lines.select(
        "line_no", array_distinct(json_object_keys("raw_line")).alias("keys")
    )
    observed_keys = keys_per_line.join(accepted, "line_no", "left_semi").select(
        explode("keys").alias("key_name")
    )
    is_ignored = col("feature").isNull() & (col("key_name") != id_key)
    status = (
        when(is_ignored, "ignored")
        .when(col("n_missing") == n_lines, "all_missing")
        .otherwise("read")
    )
    return (
        observed_keys.groupBy("key_name")
        .count()
        .join(expected_keys, "key_name", "full")
        .select(
            "key_name",
            "feature",
            lit(n_lines).cast("long").alias("n_lines"),
            null_to_zero("count").alias("n_present"),
            "n_missing",
            status.alias("status"),
        )
    )
