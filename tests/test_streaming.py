"""Tests for streaming jobs with out-of-order events, multiple micro-batches, a restart and a replayed batch."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tastemap.plans.catalog import all_queries
from tastemap.plans.collaborative import PREDICT_ITEM_CF_SQL
from tastemap.streaming import ratings as live
from tastemap.streaming.runtime import read_feed
from tests import odd_tables
from tests.support import assert_matches_sql, write_rows

FEED_TABLES = ("rating_feed", "request_feed")
STREAMING_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if name.startswith("stream_") and query.sql
}


def make_feed_writer(tmp_path):
    """Write the static tables and return a function that appends one of ``n_parts`` part files to each feed."""
    rows_by_table = odd_tables.build_tables()
    for table in rows_by_table.keys() - set(FEED_TABLES):
        write_rows(tmp_path / f"{table}.parquet", table, rows_by_table[table])

    def write_part(part, n_parts):
        for feed in FEED_TABLES:
            write_rows(
                tmp_path / f"{feed}.parquet" / f"{part}.parquet",
                feed,
                rows_by_table[feed][part::n_parts],
            )

    return write_part


def run_with_restart(spark, query, tmp_path):
    data_dir = str(tmp_path)
    output_dir = tmp_path / "out"
    write_part = make_feed_writer(tmp_path)
    write_part(0, 2)
    query.run(spark, data_dir, str(output_dir))

    # Delete the batch's commit log entry to simulate a crash just after the output was written.
    commit_files = list(output_dir.glob("**/progress/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    write_part(1, 2)
    return query.run(spark, data_dir, str(output_dir))


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    """Return each selected stream's data directory and result future. Small streams mostly wait, so run them concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "restarted" in item.fixturenames
    ]
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in names}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: (
                path,
                pool.submit(run_with_restart, spark, STREAMING_QUERIES[name], path),
            )
            for name, path in data_dirs.items()
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restart_does_not_drop_or_duplicate_records(restarted, name):
    data_dir, future = restarted[name]
    assert_matches_sql(future.result(), str(data_dir), STREAMING_QUERIES[name].sql)


def test_ingestion_partitions_by_date_and_quarantines_invalid_records_once(
    spark, tmp_path
):
    write_part = make_feed_writer(tmp_path)
    write_part(0, 3)
    feed = read_feed(
        spark, str(tmp_path / "rating_feed.parquet"), "rating_feed", files_per_batch=1
    )
    write_part(1, 3)
    write_part(2, 3)
    job = live.ingest_ratings(feed, str(tmp_path / "out"), interval="100 milliseconds")
    try:
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()

    assert_matches_sql(
        job.read(), str(tmp_path), STREAMING_QUERIES["stream_land_ratings"].sql
    )
    assert (tmp_path / "out/landed/table/rated_on=2025-01-12").is_dir()
    quarantined = spark.read.parquet(str(tmp_path / "out/quarantine/table")).collect()
    assert sorted(row.reason for row in quarantined) == ["bad_stars"] * 2 + [
        "null_id"
    ] * 2 + ["null_rated_at"]
