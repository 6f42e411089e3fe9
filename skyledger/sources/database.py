"""Versioned Parquet table storage with atomic commits.

A table is read from its read-only extract until a job writes to it. Every write is a plain Spark
write to a new Parquet folder under the *store*; nothing is overwritten. A small versioned manifest
lists the folders that make up each table. Readers use the latest manifest, so multi-table commits
are atomic and appends never rewrite existing data.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from os import PathLike, fspath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from skyledger.model.bookings import BOOKINGS
from skyledger.model.feeds import FEEDS
from skyledger.model.table import Model
from skyledger.operators.columns import with_derived_columns
from skyledger.session import map_concurrently, prepare
from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_scratch_path

MANIFEST_DIR = "_manifests"


class UnknownTableError(LookupError):
    """Raised for a table that has been neither written nor declared with an extract."""


@dataclass
class _Manifest:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    steps: dict[str, int] = field(default_factory=dict)


class Database:
    """A consistent snapshot of the tables as of opening, plus this instance's own writes.

    ``extracts`` is a folder containing ``<name>.parquet`` for each table and feed. ``store`` is the
    output location for written tables. It defaults to the cluster's shared scratch folder, where
    data lasts for the lifetime of the application. A store supports a single writer at a time: a
    commit fails if another writer has committed since the store was opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: str | PathLike | None = None,
        store: str | PathLike | None = None,
        model: Model = BOOKINGS,
    ) -> None:
        self.spark = prepare(spark)
        self.extracts = extracts and Folder(spark, fspath(extracts)).qualified()
        self.model = model
        self._given_store = store and fspath(store)
        self._manifest = self._newest_manifest() if store else _Manifest()
        self._committing = False
        self._opened: dict[str, tuple[list[str], DataFrame]] = {}

    @cached_property
    def store(self) -> str:
        return Folder(
            self.spark, self._given_store or new_scratch_path(self.spark)
        ).qualified()

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table or feed using its declared or stored schema."""
        folders = self.folders(name)
        cached_folders, df = self._opened.get(name, (None, None))
        # File listing is slow for large tables, so reuse it. Only feeds get new files in place.
        if folders != cached_folders or name in FEEDS:
            df = self.spark.read.schema(self._schema(name)).parquet(*folders)
            self._opened[name] = folders, df
        return df

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run Spark SQL with each table and feed as a temporary view, including derived columns."""
        for name in {
            *(table.name for table in self.model),
            *FEEDS,
            *self._manifest.folders,
        }:
            if self.is_written(name) or self._has_extract(name):
                df = self[name]
                df = (
                    with_derived_columns(df, self.model[name])
                    if name in self.model
                    else df
                )
                df.createOrReplaceTempView(name)
        return self.spark.sql(query, args=parameters)

    def is_written(self, name: str) -> bool:
        return name in self._manifest.folders

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet paths, for use by external readers."""
        if self.is_written(name):
            return list(self._manifest.folders[name])
        if self.extracts and (name in self.model or name in FEEDS):
            return [f"{self.extracts}/{name}.parquet"]
        return []

    def highest_id(self, name: str) -> int:
        """Return the table's maximum id, or 0 if it is empty. New ids start after this value."""
        return self[name].agg(F.max(self.model[name].id)).first()[0] or 0

    def replace(self, name: str, df: DataFrame, **writer_options: object) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write(name, df, [], **writer_options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables atomically."""
        with self.commit():
            map_concurrently(
                self.spark, lambda item: self.replace(*item), tables.items()
            )

    def append(self, name: str, df: DataFrame, **writer_options: object) -> DataFrame:
        """Append ``df`` to a table, matching columns by name, and return the written rows.

        Extra columns are dropped for tables in the model. Other tables allow schema evolution: the
        new columns are added and are null in existing rows.
        """
        if folders := self.folders(name):
            schema = self._schema(name)
            new_columns = [
                c
                for c in df.columns
                if c not in schema.names and name not in self.model
            ]
            df = df.select(
                *(col(f.name).cast(f.dataType) for f in schema), *new_columns
            )
        return self._write(name, df, folders, **writer_options)

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables atomically."""
        with self.commit():
            map_concurrently(
                self.spark, lambda item: self.append(*item), tables.items()
            )

    @contextmanager
    def commit(self, step: str | None = None, position: int = 0) -> Iterator[None]:
        """Commit all writes in the block atomically on exit, or roll back if it raises.

        A nested block joins the outer transaction. If ``step`` is given, the same commit records
        the step as complete up to ``position``, so a restarted job can skip it.
        """
        is_outermost = not self._committing
        previous_manifest = self._manifest
        if is_outermost:
            self._committing = True
            self._manifest = _Manifest(
                **{
                    **asdict(previous_manifest),
                    "version": previous_manifest.version + 1,
                }
            )
        try:
            manifest_dir = self._manifests
            yield
            if step is not None:
                self._manifest.steps[step] = position
            if is_outermost:
                manifest_json = json.dumps(asdict(self._manifest), indent=1)
                manifest_dir.create(
                    _manifest_file_name(self._manifest.version), manifest_json.encode()
                )
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            if is_outermost:
                self._committing = False

    def is_done(self, step: str, position: int = 0) -> bool:
        return self._manifest.steps.get(step, -1) >= position

    def superseded_folders(self) -> list[str]:
        """Return folders left by replaced tables and failed writes, for retention cleanup."""
        active_paths = {
            path for paths in self._manifest.folders.values() for path in paths
        }
        return [
            p
            for p in Folder(self.spark, self.store).matching("*/v[0-9]*")
            if p not in active_paths
        ]

    def _has_extract(self, name: str) -> bool:
        return bool(self.extracts) and Folder(self.spark, self.extracts).has(
            f"{name}.parquet"
        )

    def _schema(self, name: str) -> StructType:
        if self.is_written(name):
            return StructType.fromJson(self._manifest.schemas[name])
        if not self.folders(name):
            raise UnknownTableError(f"the database has no table named {name}")
        return StructType.fromDDL((FEEDS.get(name) or self.model[name]).schema)

    def _write(
        self,
        name: str,
        df: DataFrame,
        existing_folders: list[str],
        **writer_options: object,
    ) -> DataFrame:
        for derived in self.model[name].derived if name in self.model else ():
            if derived.name in df.columns:
                df = df.withColumn(derived.name, expr(derived.expression))
        with self.commit():
            path = (
                f"{self.store}/{name}/v{self._manifest.version:08d}-{uuid4().hex[:12]}"
            )
            df.write.options(**writer_options).parquet(path)
            self._manifest.folders[name] = [*existing_folders, path]
            self._manifest.schemas[name] = df.schema.jsonValue()
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.store}/{MANIFEST_DIR}")

    def _newest_manifest(self) -> _Manifest:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        def is_missing(version: int) -> bool:
            return not self._manifests.has(_manifest_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if latest_version := bisect_left(range(1, upper_bound), True, key=is_missing):
            return _Manifest(
                **json.loads(
                    self._manifests.read_text(_manifest_file_name(latest_version))
                )
            )
        return _Manifest()


Source = str | PathLike | Database


def connect(spark: SparkSession, source: Source) -> Database:
    """Return ``source`` if it is a ``Database``; otherwise open one on that extracts folder."""
    return source if isinstance(source, Database) else Database(spark, extracts=source)


def _manifest_file_name(version: int) -> str:
    return f"{version:08d}.json"
