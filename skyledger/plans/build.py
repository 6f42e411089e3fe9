"""Build validated tables from raw extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.choices import first_match
from skyledger.model.bookings import AS_OF, SCHEDULE_COLUMNS
from skyledger.model.rules import NoOverlap, RowRule, UniqueKey, violates_any
from skyledger.model.table import Table
from skyledger.operators.changes import update_where
from skyledger.operators.columns import with_derived_columns
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.keys import find_duplicate_key_rows
from skyledger.operators.measures import compute_table_stats
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    find_min_overlapping_id,
    overlapping,
)
from skyledger.operators.violations import get_rule_intervals, with_orphan_flag
from skyledger.plans import ledger
from skyledger.plans.business_rules import (
    apply_maintenance_status,
    enrich_with_flight_times,
)
from skyledger.session import map_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

STAGES = ("bad_row", "orphaned", "duplicated", "overlapping")

_PASSES = "stage IS NULL"
_FAILS = "stage IS NOT NULL"


def build_database(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the extract rows that satisfy every declared rule, and quarantine the rest.

    Parent tables are loaded first, so a row whose parent was quarantined is an orphan. When rows
    share a unique key or overlap, the one with the lowest id is kept. Rejected rows are written to
    ``<table>_quarantine`` with the first stage they failed. All tables are written in one commit.
    Returns per-table counts of the rows read, rejected at each stage and loaded.
    """
    db = connect(spark, source)
    raw_db = Database(spark, db.extracts, model=db.model)

    def load_table(table: Table) -> None:
        ledger.reset_ledger(db, table.name)
        rows = _validate_rows(db, table, raw_db[table.name])
        valid, rejected = (
            _resolve_conflicts(table, rows) if table.id else _deduplicate_rows(rows)
        )
        if table.name == "aircraft":
            valid = apply_maintenance_status(valid, lit(as_of))
        db.replace_all(
            {
                table.name: with_derived_columns(valid.select(*table.columns), table),
                f"{table.name}_quarantine": rejected,
            }
        )

    with discarding_intermediates(spark), db.commit():
        for dependency_level in db.model.generations():
            map_concurrently(spark, load_table, dependency_level)
    return _reconcile_row_counts(raw_db, db)


def _validate_rows(db: Database, table: Table, extract: DataFrame) -> DataFrame:
    """Add ``stage``, the first row-level or foreign key check failed, and a ``copies`` count.

    ``stage`` is null for rows that pass. Ids are unique in the extracts, so only junction tables
    can contain duplicate rows.
    """
    if table.id:
        rows = extract.withColumn("copies", lit(1).cast("bigint"))
    else:
        rows = extract.groupBy(*table.columns).agg(count("*").alias("copies"))
    failure_cases = [
        (violates_any(table.rules_of(RowRule)), "bad_row"),
        (col("orphan"), "orphaned"),
    ]
    rows = with_orphan_flag(db, rows, table, extract).withColumn(
        "stage", first_match(failure_cases)
    )
    if table.name == "ticket":
        rows = _with_flight_times(rows, db["flight"])
    return materialize(rows.select(*table.columns, "stage", "copies"))


def _with_flight_times(tickets: DataFrame, flight: DataFrame) -> DataFrame:
    """Copy flight times to the tickets that are valid so far. Rejected tickets keep their own."""
    enriched = enrich_with_flight_times(
        tickets.withColumn("as_read", struct(*SCHEDULE_COLUMNS)), flight
    )
    original_times = {column: col("as_read")[column] for column in SCHEDULE_COLUMNS}
    return update_where(enriched, expr(_FAILS), **original_times)


def _deduplicate_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = rows.filter(_PASSES)
    duplicates = valid.withColumns(
        {"stage": lit("duplicated"), "copies": col("copies") - 1}
    )
    return valid, union_all([rows.filter(_FAILS), duplicates.filter("copies > 0")])


def _resolve_conflicts(table: Table, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the unique key and overlap rules, and return the valid and rejected rows.

    Conflicts are detected on the key columns alone. Only the rejected ids are joined back to the
    full rows, which avoids shuffling those rows when there are few rejections.
    """
    valid, rejected_id_dfs = rows.filter(_PASSES), []
    for stage, rule_type, find_rejected_ids in (
        ("duplicated", UniqueKey, _find_duplicate_key_ids),
        ("overlapping", NoOverlap, _find_overlapping_ids),
    ):
        if rules := table.rules_of(rule_type):
            rejected_ids = union_all(
                find_rejected_ids(valid, rule, table.id) for rule in rules
            )
            rejected_ids = materialize(rejected_ids.distinct())
            rejected_id_dfs.append(rejected_ids.withColumn("lost_at", lit(stage)))
            valid = lookup(valid, rejected_ids, table.id, "anti")
    if rejected_id_dfs:
        rows = lookup(rows, materialize(union_all(rejected_id_dfs)), table.id)
        rows = rows.withColumn("stage", coalesce("stage", "lost_at")).drop("lost_at")
    return valid, rows.filter(_FAILS)


def _find_duplicate_key_ids(rows: DataFrame, key: UniqueKey, row_id: str) -> DataFrame:
    duplicates = find_duplicate_key_rows(rows, key.expressions, row_id)
    return duplicates.filter(col(row_id) > col("first_holder")).select(row_id)


def _find_overlapping_ids(rows: DataFrame, rule: NoOverlap, row_id: str) -> DataFrame:
    intervals = materialize(
        get_rule_intervals(rows, rule, row_id).select(*INTERVAL_COLUMNS, "id")
    )
    overlaps = materialize(overlapping(intervals))
    with_min_id = lookup(
        overlaps, find_min_overlapping_id(overlaps), INTERVAL_COLUMNS, "inner"
    )
    return with_min_id.filter("lowest < id").select(col("id").alias(row_id))


def _reconcile_row_counts(raw_db: Database, db: Database) -> DataFrame:
    stage_counts = [
        zeroifnull(F.sum(when(col("stage") == stage, col("copies")))).alias(stage)
        for stage in STAGES
    ]
    rejected_counts = union_all(
        db[f"{table.name}_quarantine"].agg(
            lit(table.name).alias("table_name"), *stage_counts
        )
        for table in db.model
    )
    read_counts = compute_table_stats(raw_db).select(
        "table_name", col("row_count").alias("rows_read")
    )
    loaded_counts = compute_table_stats(db).select(
        "table_name", col("row_count").alias("rows_loaded")
    )
    return read_counts.join(rejected_counts, "table_name").join(
        loaded_counts, "table_name"
    )
