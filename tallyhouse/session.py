"""Utilities for creating a Spark session and sharing it between concurrent steps."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution splits skewed date partitions in writes and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily load compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def create_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` threads, or the `spark-submit` master if None."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=_DEFAULTS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.artifact.isolation.enabled", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xms2g")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    All steps finish before the first exception is raised, so no writes overlap with a retry.
    """
    steps = list(steps)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it on the session.

    Contexts may overlap across threads. They are reference-counted, and the last one to exit
    unsets the value.
    """
    ref_key = (spark, name)
    with _lock:
        is_managed = ref_key in _conf_ref_counts or spark.conf.get(name, None) is None
        if is_managed:
            spark.conf.set(name, value)
            _conf_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _conf_ref_counts[ref_key] -= 1
                if not _conf_ref_counts[ref_key]:
                    del _conf_ref_counts[ref_key]
                    spark.conf.unset(name)
