"""Concurrent execution of independent writes."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 8


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. All steps finish before the first failure is raised. Steps inherit the
    caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=min(len(steps), MAX_WORKERS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
