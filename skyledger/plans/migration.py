"""Migrate tables written with an older schema to the declared schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, rtrim

from skyledger.model.bookings import AS_OF
from skyledger.model.table import Table
from skyledger.operators.columns import default_value, with_derived_columns
from skyledger.operators.joins import union_all
from skyledger.operators.measures import profile_columns
from skyledger.sources.database import Database, Source, connect

# Formerly fixed-width columns, whose values were padded with spaces.
LEGACY_PADDED_COLUMNS = {"reservation": ("reference_code",)}

_UNPAD_STEP = "migration/unpadded"


def migrate_schema(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Add missing declared columns to stored tables, and trim the padding from legacy codes.

    Existing rows are backfilled with each new column's default, or null, and derived columns are
    computed. Each affected table is rewritten once, all in a single commit, and a rerun is a no-op.
    Returns a profile of every column migrated so far, which is stored as ``migrated_columns``.
    """
    db = connect(spark, source)
    pending = {
        table: columns
        for table in db.model
        if (columns := _get_columns_to_migrate(db, table))
    }
    if pending:
        with db.commit(_UNPAD_STEP):
            db.replace_all(
                {
                    t.name: _migrate_columns(db[t.name], t, pending[t], as_of)
                    for t in pending
                }
            )
            profiles = (
                profile_columns(db[t.name], t.name, pending[t]) for t in pending
            )
            db.append("migrated_columns", union_all(profiles))
    return db["migrated_columns"]


def _get_columns_to_migrate(db: Database, table: Table) -> list[str]:
    # Use the Parquet files' schema, because the declared schema reads a missing column as nulls.
    stored_columns = db.spark.read.parquet(*db.folders(table.name)).columns
    declared_columns = [*table.columns, *(derived.name for derived in table.derived)]
    padded_columns = (
        () if db.is_done(_UNPAD_STEP) else LEGACY_PADDED_COLUMNS.get(table.name, ())
    )
    return [
        column
        for column in declared_columns
        if column not in stored_columns or column in padded_columns
    ]


def _migrate_columns(
    df: DataFrame, table: Table, columns: list[str], as_of: datetime
) -> DataFrame:
    padded_columns = LEGACY_PADDED_COLUMNS.get(table.name, ())
    column_exprs = {
        f.name: (
            rtrim(f.name)
            if f.name in padded_columns
            else default_value(f, now=lit(as_of))
        )
        for f in table.fields
        if f.name in columns
    }
    df = with_derived_columns(df.withColumns(column_exprs), table)
    return df.select(*table.columns, *(c for c in df.columns if c not in table.columns))
