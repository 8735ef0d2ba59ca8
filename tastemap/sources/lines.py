"""Read text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tastemap.operators.joins import join_dimension
from tastemap.operators.ordering import with_exclusive_prefix_sums
from tastemap.sources import tables
from tastemap.workspace import checkpoint


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``raw_line`` from a text file, a directory of text files, or a Parquet table of lines.

    Text is read in parallel splits. Per-split line counts give each line its global line number, starting at 1
    and continuing across files in name order. Last-record-wins deduplication depends on this ordering.
    """
    if tables.is_parquet(path):
        return spark.read.schema(tables.LINES_SCHEMA).parquet(path)
    split_keys = ["file_path", "file_block_start"]
    raw_lines = checkpoint(
        spark.read.text(path).select(
            *[col(f"_metadata.{name}") for name in split_keys],
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("raw_line"),
        )
    )
    splits = raw_lines.groupBy(split_keys).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("n_lines")
    )
    split_offsets = with_exclusive_prefix_sums(
        splits, split_keys, {"lines_before": col("n_lines")}
    )
    line_no = col("lines_before") + (col("row_id") - col("first_row_id")) + 1
    return join_dimension(raw_lines, split_offsets, split_keys).select(
        line_no.alias("line_no"), "raw_line"
    )
