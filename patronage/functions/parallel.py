"""Running Spark jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def side_by_side(spark: SparkSession, *jobs: Callable) -> list:
    """Results of ``jobs`` that don't need each other, run together.

    A fit is a row of short Spark jobs that leave most cores idle; others fill them.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs))
