"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently and return their results in order.

    This lets one action's scans use cores left idle by another's merge stages. Each action inherits
    the caller's job group, scheduler pool and checkpoint scope. Exceptions propagate only after all
    actions finish, so the caller cannot clean up data that is still being read.
    """
    # Wrap each action separately: a running query mutates its wrapper's copy of the job properties.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
