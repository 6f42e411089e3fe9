"""Bulk insert, update and delete operations on any table, with constraint enforcement.

Each call is atomic, like a single statement in a relational database. Defaults, business rules and
cascades are applied. If a written row then violates a declared rule, ``IntegrityError`` is raised
and nothing changes. Violations in rows that the statement didn't write are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, struct

from skyledger.model.bookings import AS_OF
from skyledger.model.table import Table
from skyledger.operators.cascade import plan_delete
from skyledger.operators.changes import update_where
from skyledger.operators.columns import conform_to_schema, with_derived_columns
from skyledger.operators.joins import lookup
from skyledger.operators.keys import with_sequential_ids
from skyledger.operators.violations import (
    IntegrityError,
    raise_on_violations,
    row_key,
    violations,
)
from skyledger.plans import business_rules as rules
from skyledger.sources.database import Database
from skyledger.sources.scratch import discarding_intermediates, materialize


def insert(
    db: Database,
    name: str,
    rows: DataFrame,
    *,
    order: Sequence[str] | None = None,
    now: datetime = AS_OF,
    update_totals: bool = True,
) -> DataFrame:
    """Insert ``rows``, which may omit columns, and return them as stored.

    If the id column is missing, sequential ids are assigned by ``order`` (default: all columns).
    Set ``update_totals=False`` to skip recomputing booking totals for new tickets, for example
    during a bulk load.
    """
    table = db.model[name]
    _require_columns(
        table, [column for column in rows.columns if column not in (order or ())]
    )
    with discarding_intermediates(db.spark), db.commit():
        if table.id and table.id not in rows.columns:
            max_id = db.highest_id(name)
            rows = with_sequential_ids(
                materialize(rows), table.id, order or rows.columns, max_id
            )
        rows = with_derived_columns(conform_to_schema(rows, table, lit(now)), table)
        if name == "aircraft":
            rows = rules.apply_maintenance_status(rows, lit(now))
        if name == "ticket":
            rows = materialize(rules.enrich_with_flight_times(rows, db["flight"]))
            if (
                rejection := rows.filter("flight_cancelled")
                .select(rules.format_rejection_reason())
                .first()
            ):
                raise IntegrityError(rejection[0])
        inserted = db.append(name, rows)
        _enforce_rules(db, table, inserted)
        if name == "ticket" and update_totals:
            rules.recompute_totals(db, inserted)
    return inserted


def update(
    db: Database,
    name: str,
    where: Column,
    values: Mapping[str, object],
    *,
    now: datetime = AS_OF,
) -> int:
    """Update the rows matching ``where`` and return the number of matched rows.

    Each value is a constant or an expression evaluated on the pre-update row. Ids are immutable.
    """
    table, existing = db.model[name], db[name]
    _require_columns(table, list(values))
    if table.id in values:
        raise ValueError(f"{table.id} can't be changed")
    with discarding_intermediates(db.spark), db.commit():
        matched = existing.filter(where).withColumn("old", struct(*existing.columns))
        updated = update_where(matched, lit(True), **values)
        if name == "aircraft":
            updated = rules.apply_maintenance_status(updated, lit(now))
        if name == "ticket" and "flight_id" in values:
            updated = rules.enrich_with_flight_times(updated, db["flight"])
        updated = materialize(updated)
        unmatched = existing.filter(~where.eqNullSafe(True))
        db.replace(name, unmatched.unionByName(updated.select(*existing.columns)))
        _enforce_rules(db, table, updated)
        if name == "ticket":
            _cascade_ticket_update(db, updated, set(values), now)
        return updated.count()


def delete(db: Database, name: str, where: Column) -> dict[str, int]:
    """Delete the rows matching ``where``, with cascades, and return deleted counts per table."""
    with discarding_intermediates(db.spark), db.commit():
        delete_plan = plan_delete(db, name, where)
        if (
            referenced_row := delete_plan.kept[name]
            .filter(where)
            .select(row_key(db.model[name]))
            .first()
        ):
            raise IntegrityError(f"{name} row {referenced_row[0]} is still referred to")
        db.replace_all(delete_plan.kept)
        if name == "ticket":
            rules.recompute_totals(db, delete_plan.removed[name])
        return {table: rows.count() for table, rows in delete_plan.removed.items()}


def _cascade_ticket_update(
    db: Database, updated: DataFrame, updated_columns: set[str], now: datetime
) -> None:
    if "checked_in" in updated_columns:
        check_ins = updated.filter("checked_in AND NOT old.checked_in")
        check_in_times = check_ins.select(
            "ticket_id", lit(now).alias("checked_in_time")
        )
        db.replace(
            "baggage", rules.reset_bags(db["baggage"], check_in_times).drop("was_reset")
        )
    if updated_columns & {"fare", "reservation_id"}:
        affected_ids = explode(array("reservation_id", "old.reservation_id"))
        rules.recompute_totals(db, updated.select(affected_ids.alias("reservation_id")))


def _enforce_rules(db: Database, table: Table, written: DataFrame) -> None:
    keys = written.select(row_key(table).alias("row_key")).distinct()
    raise_on_violations(
        lookup(materialize(violations(db, table, written)), keys, "row_key", "semi")
    )


def _require_columns(table: Table, columns: list[str]) -> None:
    if unknown := [column for column in columns if column not in table.columns]:
        raise ValueError(f"{table.name} has no writable column {', '.join(unknown)}")
