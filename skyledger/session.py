"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from operator import call
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings required for correct results and data skew handling. Every job applies them.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults that every job applies unless the session already sets them. With few partitions, Spark's
# default skew factor of 5 would miss a hot key that holds a third of the rows.
SUGGESTED_SETTINGS = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
SUGGESTED_LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Settings for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 12


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to an existing session and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    apply_default_settings(spark, SUGGESTED_SETTINGS)
    if is_local(spark):
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        apply_default_settings(spark, SUGGESTED_LOCAL_SETTINGS | shuffle_settings)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their names."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    return unset_names


@contextmanager
def suggested(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` as defaults for the duration of the ``with`` block."""
    applied_names = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_names:
            spark.conf.unset(name)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    return prepare(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as it does in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool, so small tables don't wait for large ones.

    Results preserve the order of ``items``. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` with ``map_concurrently`` and return their results."""
    return map_concurrently(spark, call, steps)
