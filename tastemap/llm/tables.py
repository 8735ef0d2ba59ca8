"""Schemas and reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory. It is expected to have at least the columns listed in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))
