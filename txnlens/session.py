"""Helpers for configuring a Spark session and running actions on it."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. The tuning doesn't affect results."""
    builder = SparkSession.builder.appName("txnlens").config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A report generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # The JVM won't JIT-compile larger methods, which recipes on wide tables can generate.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # Recording a Python call site for every expression slows plan building severalfold.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to avoid idling on straggler tasks."""
    results = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for batch in batched(actions, 8 * MAX_CONCURRENT_ACTIONS):
            futures = [
                pool.submit(inheritable_thread_target(spark)(action))
                for action in batch
            ]
            results += [future.result() for future in futures]
    return results


def register_pickle_by_value() -> None:
    """Pickle the library's task functions by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
