"""Test helpers for building small tables, running SQL in DuckDB and comparing results."""

from __future__ import annotations

import csv
import os
import random
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, sha2

from tastemap.sources import tables

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples as one Parquet file with the schema of ``table``."""
    fields = [column.split() for column in tables.SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, rows_by_table) -> str:
    """Write every table to a data directory; tables missing from ``rows_by_table`` are written empty."""
    for table in tables.SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def write_lines(path: Path, lines) -> str:
    """Write a UTF-8 text file."""
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def ratings_of(spark, rows):
    """Create a ratings DataFrame from (user, business, stars) tuples, numbered in input order."""
    return tables.from_rows(
        spark,
        [(line_no, *row) for line_no, row in enumerate(rows)],
        tables.RATINGS_SCHEMA,
    )


def create_ratings_from_raters(spark, raters):
    """Create a ratings DataFrame from a mapping of each business to its raters."""
    return ratings_of(
        spark, [(user, item, 4.0) for item, users in raters.items() for user in users]
    )


def create_random_ratings(spark, n_users, n_items, per_user):
    """Generate random ratings with synthetic ids that match real ones in length and entropy."""
    rng = random.Random(3)
    users, items = (
        [rng.randbytes(11).hex() for _ in range(n)] for n in (n_users, n_items)
    )
    cells = [(user, item) for user in users for item in rng.sample(items, per_user)]
    return ratings_of(spark, [(*cell, float(rng.randint(1, 5))) for cell in cells])


def with_long_ids(rows, column):
    """Replace the ids in ``column`` with 1,024-character hashes so that they dominate the shuffle size."""
    return rows.withColumn(
        column,
        concat(*[sha2(concat(column, lit(str(salt))), 512) for salt in range(8)]),
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in tables.SCHEMAS:
        path = tables.table_path(data_dir, table)
        pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return pa.table(connection.sql(sql))


def to_sorted_tuples(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by their non-float values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_rows_equal(result, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats approximately."""
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(result.columns, row)) for row in expected]
        )
    actual_rows = to_sorted_tuples(result)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == [
            _approx_if_float(value) for value in expected_row
        ], f"{actual_row} != {expected_row}"


def assert_matches_sql(result, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query returns."""
    expected = run_sql(data_dir, sql)
    assert (
        result.schema.names == expected.schema.names
    ), f"{result.schema.names} != {expected.schema.names}"
    assert_rows_equal(result, expected)


@contextmanager
def spark_jobs(spark):
    """Yield a list that is filled on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def track_shuffle_rows(spark):
    """Yield a list that is filled on exit with the shuffle write row count of each stage run in the block."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_shuffle_bytes(spark):
    """Like :func:`track_shuffle_rows`, but record shuffle write bytes."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


@contextmanager
def _track_stage_metric(spark, figure):
    sc, stage_metrics = spark.sparkContext, []
    with spark_jobs(spark) as job_ids:
        yield stage_metrics
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # In a long session Spark evicts skipped stages from its status store first. They ran no tasks, so wrote nothing.
    stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stage_metrics += [
        figure(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
        for stage_id in stage_ids
    ]


def read_csv_parts(output_dir: str) -> tuple[set[str], list[list[str]]]:
    """Read all CSV part files in filename order and return their distinct header lines and their rows."""
    headers, rows = set(), []
    for part_path in sorted(Path(output_dir).glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            headers.add(csv_file.readline().rstrip("\n"))
            rows += csv.reader(csv_file)
    return headers, rows


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=2e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
