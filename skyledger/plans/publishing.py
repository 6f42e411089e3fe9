"""Handing data to others: table dumps and the published reports.

Each goes to a plain Parquet folder ``<target>/<name>`` that any tool can read, and replaces the
earlier edition there. Spark commits a folder's files together, so a stopped run can leave a folder
empty until the rerun, but not half written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
)

from skyledger.operators.joins import union_all
from skyledger.operators.measures import profile_columns
from skyledger.plans.reports import STANDARD_REPORTS
from skyledger.session import map_concurrently
from skyledger.sources.database import MANIFEST_DIR, Database, Source, connect
from skyledger.sources.files import Folder
from skyledger.sources.scratch import discarding_intermediates, materialize

# Tables that are listed in a total order.
REPORT_SORT_KEYS = {"reservation": "reservation_id"}

_PUBLICATION_MARKER = "_edition"


def scan_table(
    spark: SparkSession, source: Source, *, table: str = "reservation"
) -> DataFrame:
    """Every row and column of one table; bookings come in id order."""
    rows = connect(spark, source)[table]
    return (
        rows.orderBy(asc_nulls_last(REPORT_SORT_KEYS[table]))
        if table in REPORT_SORT_KEYS
        else rows
    )


def export_tables(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Dump every table unchanged as Parquet, and profile each column of what is read back.

    ``target`` defaults to the folder ``exports`` in the database's store.
    """
    db = connect(spark, source)
    tables = {table.name: scan_table(spark, db, table=table.name) for table in db.model}
    paths = _replace_publication(db, target or f"{db.store}/exports", tables)
    dump = {
        table: spark.read.schema(table.schema).parquet(paths[table.name])
        for table in db.model
    }
    return union_all(
        profile_columns(rows, table.name, table.columns) for table, rows in dump.items()
    )


def publish_reports(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Store the twelve standard reports from one state of the tables, and count their contents.

    All are computed before the first is replaced, so a report that fails leaves the earlier edition
    whole. ``target`` defaults to the folder ``reports`` in the database's store.
    """
    db = connect(spark, source)

    def stage(
        report: Callable[[SparkSession, Source], DataFrame],
    ) -> tuple[str, DataFrame]:
        numbered = report(spark, db).withColumn("line", monotonically_increasing_id())
        return report.__name__, materialize(numbered).orderBy("line").drop("line")

    def count(name: str) -> DataFrame:
        rows = spark.read.schema(edition[name].schema).parquet(paths[name])
        return rows.agg(
            lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in rows.columns).alias(
                "null_cells"
            ),
        )

    with discarding_intermediates(spark):
        edition = dict(map_concurrently(spark, stage, STANDARD_REPORTS))
        paths = _replace_publication(db, target or f"{db.store}/reports", edition)
    return union_all(map(count, edition))


def _replace_publication(
    db: Database, target: str, parts: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Nothing but an earlier edition is ever overwritten."""
    folder = Folder(db.spark, target)
    is_foreign = not folder.has(_PUBLICATION_MARKER) and any(map(folder.has, parts))
    if is_foreign or folder.has(MANIFEST_DIR):
        raise ValueError(
            f"{target} holds tables that are no edition; choose another target"
        )
    if not folder.has(_PUBLICATION_MARKER):
        folder.create(
            _PUBLICATION_MARKER, b"Folders here are replaced by each new edition.\n"
        )
    paths = {name: f"{folder.qualified()}/{name}" for name in parts}
    map_concurrently(
        db.spark,
        lambda name: parts[name].write.parquet(paths[name], "overwrite"),
        parts,
    )
    return paths
