"""Manage checkpoints and temporary files in the shared checkpoint directory.

Files created inside :func:`working_files` are deleted when the block exits. Files created outside it may still
back a lazily evaluated result, so they are kept until the application ends.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemap.concurrency import run_concurrently
from tastemap.sources import files

_checkpoint_dir_lock = threading.Lock()
_job_temp_paths: ContextVar[list[str] | None] = ContextVar("made_in_job", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to every executor.

    Only a local session may omit the setting; it then gets a temporary directory that is deleted on exit.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tastemap-")
            _remove_at_exit(spark, checkpoint_dir)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@contextmanager
def working_files(spark: SparkSession) -> Iterator[Callable[..., Any]]:
    """Delete the checkpoints and temporary tables created in the block on exit; write out any results before then.

    Yields a function that runs a callable with the given arguments in the outer context, so that its files are kept.
    """
    temp_paths: list[str] = []
    outer_context = copy_context()
    token = _job_temp_paths.set(temp_paths)
    try:
        yield outer_context.run
    finally:
        _job_temp_paths.reset(token)
        for path in temp_paths:
            _remove_path(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, where it survives executor loss.

    Upstream shuffle files are cleaned up. Spark would otherwise keep them until garbage collection happens to run.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    df.rdd.cleanShuffleDependencies()
    _schedule_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """:func:`checkpoint` ``df`` and return it with the aggregate ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_names = [f"measure_{i}" for i in range(len(metrics))]
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            *[metric.alias(name) for metric, name in zip(metrics, metric_names)],
        )
    )
    return checkpointed_df, *map(observation.get.get, metric_names)


def remove_checkpoint(spark: SparkSession, rdd: JavaObject) -> None:
    """Delete the checkpoint files of an RDD that the caller no longer needs."""
    if rdd.getCheckpointFile().isDefined():
        _remove_path(spark, rdd.getCheckpointFile().get())


def release_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by :func:`checkpoint` that the caller no longer needs."""
    remove_checkpoint(
        checkpointed_df.sparkSession, checkpointed_df._jdf.logicalPlan().rdd()
    )


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`checkpoint` independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpoint, df) for df in dfs]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. An already cached DataFrame is left as is."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tastemap/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory at a :func:`new_temp_path` that is cleaned up like a checkpoint."""
    path = new_temp_path(spark, purpose)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    _schedule_cleanup(spark, path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table under the checkpoint directory.

    Unlike a checkpoint, the table is compressed and supports column pruning, which suits wide rows.
    """
    path = f"{create_temp_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to Parquet and reads it back in ``spark``.

    Unlike a checkpoint, the result has accurate size statistics. The tables are written to a new directory,
    which is deleted when the block exits.
    """
    scratch_dir = new_temp_path(spark, "scratch")

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        _remove_path(spark, scratch_dir)


def _schedule_cleanup(spark: SparkSession, path: str) -> None:
    temp_paths = _job_temp_paths.get()
    if temp_paths is None:
        _remove_at_exit(spark, path)
    else:
        temp_paths.append(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _remove_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
