"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list[Any]:
    """Run the actions concurrently, so that each can use task slots the others leave idle.

    Waits for all actions and returns their results in argument order. Raises if any action fails.
    """
    with ThreadPoolExecutor(len(other_actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
