"""State tables whose read and write cost scales with the size of the micro-batch.

Tables are sorted by their lookup column and written with small Parquet pages. A lookup pushes the
batch's keys down to the scan, which skips pages whose min/max range contains none of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.operators.joins import lookup
from skyledger.operators.keys import get_latest_per_key
from skyledger.sources.database import Database

MAX_FOLDERS = 16
# Above this many distinct values, only their min/max range is pushed down.
MAX_IN_LIST_VALUES = 64

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


def store_sorted(db: Database, name: str, df: DataFrame, *sort_columns: str) -> None:
    """Overwrite a table with ``df``, sorted for lookups on the first of ``sort_columns``."""
    db.replace(name, df.orderBy(*sort_columns), **_SMALL_PAGE_OPTIONS)


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a scan predicate matching at least the non-null values of ``column`` in ``keys_df``."""
    values_df = keys_df.select(column).dropna()
    distinct_values = [
        value
        for (value,) in values_df.distinct().limit(MAX_IN_LIST_VALUES + 1).collect()
    ]
    if len(distinct_values) <= MAX_IN_LIST_VALUES:
        # OR together equality checks, because Parquet pushdown would reduce an IN list to a range.
        return reduce(
            or_, (col(column) == value for value in distinct_values), lit(False)
        )
    return col(column).between(*values_df.agg(F.min(column), F.max(column)).first())


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each batch appends rows, and reads return the latest row per key.

    The table is compacted into one folder once it reaches ``max_folders``. Rows are sorted by
    ``sorted_by``, which must be immutable for a given key, or by the key if it is unset.
    """

    db: Database
    name: str
    key: Sequence[str]
    max_folders: int = MAX_FOLDERS
    sorted_by: str | None = None

    @property
    def exists(self) -> bool:
        return self.db.is_written(self.name)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key."""
        sort_columns = [self.sorted_by, *self.key] if self.sorted_by else self.key
        df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        with self.db.commit():
            self.db.append(
                self.name, df.sortWithinPartitions(*sort_columns), **_SMALL_PAGE_OPTIONS
            )
            if len(self.db.folders(self.name)) >= self.max_folders:
                compacted_df = get_latest_per_key(self.versions(), self.key, "batch_id")
                store_sorted(self.db, self.name, compacted_df, *sort_columns)

    def versions(self) -> DataFrame:
        """Return all row versions, including superseded ones (fewer than ``max_folders`` per key)."""
        return self.db[self.name]

    def current(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally semi-joined with ``matching``.

        ``matching`` must have distinct rows and only columns that are immutable for a given key.
        The join runs first, so that the rest of the table is not aggregated. ``where`` is a
        predicate on such columns, pushed down to the scan for page skipping.
        """
        df = self.versions() if where is None else self.versions().filter(where)
        if matching is not None:
            df = lookup(df, matching, matching.columns, "semi")
        if len(self.db.folders(self.name)) > 1:
            df = get_latest_per_key(df, self.key, "batch_id")
        return df.drop("batch_id")
