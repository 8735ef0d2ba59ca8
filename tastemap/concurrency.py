"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], parallelism: int = 3
) -> list[Any]:
    """Run the steps in a thread pool and return their results in order.

    One step's tasks keep the cluster busy while another step is planning on the driver. Threads inherit the caller's
    job group and context variables, so they are cancelled with the job and share its temporary file scope.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
