"""Distribute the library to executors so that Python code running there can import it."""

from __future__ import annotations

from functools import cache
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_contexts: set[SparkContext] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors through the shared folder, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    folder = Folder(spark, new_scratch_path(spark))
    zip_name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    folder.create(zip_name, _build_archive())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{zip_name}")
    _shipped_contexts.add(spark.sparkContext)


@cache
def _build_archive() -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
