"""Ingestion jobs for the inserts that users submitted to the statement log.

Each job runs as a single batch, but gives the same result as processing the inserts sequentially in
``log_id`` order. ``log`` overrides the database's statement log, to load a subset of it or
statements from another source. Inserts processed by an earlier run keep their verdict. With
``strict``, any rejection raises ``IntegrityError`` and nothing is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from skyledger.functions.choices import first_match
from skyledger.functions.instants import elapsed_micros, micros_to_seconds
from skyledger.model.bookings import ROUTE_COLUMNS, SCHEDULE_COLUMNS
from skyledger.model.rules import UniqueKey
from skyledger.model.table import Table
from skyledger.operators.changes import update_from, upsert
from skyledger.operators.keys import with_key_conflict_flag
from skyledger.operators.violations import with_orphan_flag
from skyledger.plans import ledger
from skyledger.plans.business_rules import apply_maintenance_status
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.offers import get_insertable_fields
from skyledger.sources.scratch import materialize

# Columns that the upsert overwrites when the registration number already exists.
AIRCRAFT_UPSERT_COLUMNS = (
    "aircraft_status",
    "last_maintenance_date",
    "next_maintenance_date",
)


def upsert_aircraft(
    spark: SparkSession,
    source: Source,
    *,
    log: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new aircraft, or update the status and maintenance dates of existing registrations.

    An aircraft that is due for maintenance at ``logged_at`` is set to status Maintenance before
    validation. Returns the full updated table with each row's ``outcome``.
    """
    db = connect(spark, source)
    table = db.model["aircraft"]
    inserts = apply_maintenance_status(
        ledger.get_pending_inserts(db, table, log), col("logged_at")
    )
    inserts = ledger.reject_invalid_rows(inserts, table)
    if strict:
        ledger.raise_on_rejection(inserts, "log_id")
    with db.commit():
        verdicts = ledger.commit_verdicts(db, table, inserts)
        merged = upsert(
            db[table.name],
            verdicts.filter(ledger.is_accepted()),
            key="registration_no",
            order="log_id",
            overwrite=AIRCRAFT_UPSERT_COLUMNS,
            id_column=table.id,
            highest_id=db.highest_id(table.name),
        )
        merged = materialize(merged)
        db.replace(table.name, merged.drop("outcome"))
    return merged


def register_passengers(
    spark: SparkSession,
    source: Source,
    *,
    log: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert new passengers, skipping duplicate emails and rejecting duplicate passport numbers.

    Returns each insert with its verdict: invalid, skipped, passport_clash or inserted.
    """
    db = connect(spark, source)
    table = db.model["passenger"]
    inserts = ledger.reject_invalid_rows(
        ledger.get_pending_inserts(db, table, log), table
    )
    inserts = materialize(inserts.withColumn("valid", ledger.is_pending()))
    keys = inserts.filter("valid").select("log_id", "verdict", "email", "passport_no")
    for column, verdict in (
        ("email", ledger.SKIPPED),
        ("passport_no", "passport_clash"),
    ):
        keys = with_key_conflict_flag(
            keys, [column], "log_id", ledger.is_pending(), db[table.name]
        )
        keys = ledger.assign_verdicts(keys, **{verdict: col("taken")}).drop("taken")
    inserts = update_from(inserts, keys.select("log_id", "verdict"), "log_id")
    ledger.insert_pending_rows(db, table, inserts, "log_id", strict=strict)
    verdict_labels = [(~col("valid"), "invalid"), (ledger.is_accepted(), "inserted")]
    return db["passenger_verdicts"].select(
        "log_id",
        first_match(verdict_labels, col("verdict")).alias("verdict"),
        table.id,
        *_null_unless(col("valid"), ["email", "passport_no", "date_of_birth"]),
    )


def append_flights(
    spark: SparkSession,
    source: Source,
    *,
    log: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append new flights whose aircraft and airports exist, and store their duration.

    Returns each insert with its verdict, and the new flight's values if it was accepted.
    """
    db = connect(spark, source)
    table = db.model["flight"]
    apply_inserts(db, table, validate_new_inserts(db, table, log), strict)
    duration = micros_to_seconds(elapsed_micros(*SCHEDULE_COLUMNS))
    verdicts = db["flight_verdicts"].withColumn("duration_seconds", duration)
    output_columns = [
        "flight_number",
        "aircraft_id",
        *ROUTE_COLUMNS,
        *SCHEDULE_COLUMNS,
        "flight_status",
        "duration_seconds",
    ]
    return verdicts.select(
        "log_id",
        "verdict",
        table.id,
        *_null_unless(ledger.is_accepted(), output_columns),
    )


def append_baggage(
    spark: SparkSession,
    source: Source,
    *,
    log: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append new bags, rejecting duplicate tags and unknown tickets.

    Returns each insert with its verdict, and the new bag's values if it was accepted.
    """
    db = connect(spark, source)
    return _append_and_get_verdicts(db, db.model["baggage"], log, strict)


def append_reservations(
    spark: SparkSession,
    source: Source,
    *,
    log: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append new bookings, rejecting duplicate booking codes and unknown passengers.

    Returns each insert with its verdict, and the new booking's values if it was accepted.
    """
    db = connect(spark, source)
    return _append_and_get_verdicts(db, db.model["reservation"], log, strict)


def validate_new_inserts(
    db: Database, table: Table, log: DataFrame | None
) -> DataFrame:
    """Apply the row rules to unprocessed inserts. Missing parents only set the ``orphan`` flag."""
    inserts = ledger.reject_invalid_rows(
        ledger.get_pending_inserts(db, table, log), table
    )
    return with_orphan_flag(db, inserts, table)


def apply_inserts(
    db: Database, table: Table, inserts: DataFrame, strict: bool = False
) -> DataFrame:
    """Reject duplicates and orphans among the validated inserts, and insert the remaining rows."""
    unique_keys = table.rules_of(UniqueKey)
    if len(unique_keys) > 1:
        raise ValueError(
            f"offers to {table.name} can be checked against one unique key only"
        )
    for key in unique_keys:
        # An orphan will be rejected, so its key stays available to a later insert.
        reserves_key = ledger.is_pending() & ~col("orphan")
        inserts = materialize(inserts)
        inserts = with_key_conflict_flag(
            inserts, key.expressions, "log_id", reserves_key, db[table.name]
        )
        inserts = ledger.assign_verdicts(inserts, duplicate=col("taken")).drop("taken")
    inserts = ledger.assign_verdicts(inserts, orphan=col("orphan")).drop("orphan")
    return ledger.insert_pending_rows(db, table, inserts, "log_id", strict=strict)


def _append_and_get_verdicts(
    db: Database, table: Table, log: DataFrame | None, strict: bool
) -> DataFrame:
    apply_inserts(db, table, validate_new_inserts(db, table, log), strict)
    output_columns = _null_unless(
        ledger.is_accepted(), [field.name for field in get_insertable_fields(table)]
    )
    return db[f"{table.name}_verdicts"].select(
        "log_id", "verdict", table.id, *output_columns
    )


def _null_unless(condition: Column, columns: Sequence[str]) -> list[Column]:
    return [when(condition, col(column)).alias(column) for column in columns]
