"""Helpers for small metadata files on any file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import fnmatch
import hashlib
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the entry names in ``folder`` that match a glob pattern. Return an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fnmatch.filter(
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)], pattern
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if the file exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def digest(*parts: object) -> str:
    """Return a short, deterministic hash of the given values, which must have a stable ``repr``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes whenever a file under ``paths`` is added, removed or modified.

    Only file metadata is read, not file contents.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(sorted(set(paths)))
    )
    listing = listing.coalesce(spark.sparkContext.defaultParallelism)
    summary = listing.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return digest(*paths, *summary.first())
