"""Shared streaming utilities: the file source, exactly-once sinks, and a handle to a running job.

The feeds have at-least-once delivery and unbounded lateness, so no job sets a watermark. Every job checkpoints
its progress under its output directory and resumes from there. With ``interval=None`` it processes the available
data and stops; with an interval such as ``"1 minute"`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemap.sources import files, tables
from tastemap.workspace import scratch_tables, working_files

# A backlog is processed in micro-batches of about this size.
MAX_BATCH_BYTES = 8 * 2**30


@dataclass(frozen=True)
class LiveTable:
    """The streaming ``queries`` of a job, and a function to ``read`` their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job; a restart resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from a directory or a single file, using the schema of ``table``."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob; braces make a glob that matches only this file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(tables.SCHEMAS[table])
        .options(**rate_limit)
        .parquet(path)
    )


def append_to_table(
    stream: DataFrame,
    output: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append a stream to the Parquet table ``output/table``, whose metadata log ensures exactly-once writes."""
    path = f"{output}/table"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    query = _start_query(writer, output, interval)
    return LiveTable(
        [query], lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[str, DataFrame], object],
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with the label and rows of each micro-batch. A replayed batch has the same label.

    The batch is first materialized and read back in the caller's session. This runs the stateful operators
    exactly once, and gives ``handler`` adaptive query execution, which is disabled in a stateful stream's session.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with working_files(spark), scratch_tables(spark) as materialize:
            handler(f"batch-{batch_id}", materialize(batch))

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output,
        interval,
    )


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
