"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. It is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    This computes ``df`` once and truncates its lineage. Downstream steps get column pruning and
    accurate size statistics, which Spark uses to plan broadcast joins. The table is read with
    ``spark`` if given, otherwise with the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block when it exits.

    Use only for blocks that persist all their results to stored tables. Tables materialized outside
    such a block are kept until the application exits.
    """
    folder = TemporaryFolder(spark, _get_application_folder(spark))
    token = _scoped_folder.set(folder.qualified())
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    return _get_application_folder_in(spark, get_shared_folder(spark))


@cache
def _get_application_folder_in(spark: SparkSession, shared: str) -> str:
    folder = TemporaryFolder(spark, shared)
    folder.remove_at_exit()
    return folder.qualified()
