"""Move tickets to other flights while enforcing the uniqueness and overlap constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from skyledger.functions.choices import first_match
from skyledger.model.bookings import SCHEDULE_COLUMNS, TICKET_OVERLAP
from skyledger.operators.changes import update_from
from skyledger.operators.joins import lookup, with_match_flag
from skyledger.operators.keys import find_duplicate_key_rows
from skyledger.operators.periods import (
    UNBOUNDED_MICROS,
    INTERVAL_COLUMNS,
    ids_overlapping,
    ids_overlapping_at,
    is_valid_interval,
)
from skyledger.operators.settling import iterate_to_fixed_point
from skyledger.operators.violations import with_rule_interval
from skyledger.plans import ledger
from skyledger.plans.business_rules import enrich_with_flight_times
from skyledger.plans.operations import rebook_cancelled_flights
from skyledger.plans.ticket_requests import TICKET_UNIQUE_KEY, flag_conflicts
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

MOVED = "moved"

_FLIGHT_COLUMNS = ("flight_id", *SCHEDULE_COLUMNS)
_CONFLICT_FLAGS = ("duplicate", "overlap")


def move_stranded_tickets(
    spark: SparkSession,
    source: Source,
    *,
    moves: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Move tickets to new flights and update their times, as if applied sequentially in id order.

    ``moves`` has one row per ``ticket_id`` with a ``new_flight_id``, and defaults to the output of
    ``rebook_cancelled_flights``. Returns every move with the ticket's resulting flight and times,
    and the first matching verdict: no_flight, duplicate, overlap or moved. Rejected moves are
    stored in ``ticket_moves_refused``; with ``strict`` they raise ``IntegrityError`` and nothing
    is written. A move processed by an earlier run keeps its verdict.
    """
    db = connect(spark, source)
    with discarding_intermediates(spark), db.commit():
        moves = rebook_cancelled_flights(spark, db) if moves is None else moves
        validated = _validate_moves(db, _build_proposed_tickets(db, moves))
        is_moved = col("verdict") == MOVED
        if strict:
            ledger.raise_on_rejection(validated.filter(~is_moved), "ticket_id")
        post_move_columns = (
            _state_after_move()[column].alias(column) for column in _FLIGHT_COLUMNS
        )
        old_flight_id = col("old.flight_id").alias("old_flight_id")
        output_columns = (
            "ticket_id",
            "passenger_id",
            old_flight_id,
            "new_flight_id",
            "verdict",
            *post_move_columns,
        )
        verdicts = db.append("ticket_moves", validated.select(*output_columns))
        db.append("ticket_moves_refused", verdicts.filter(~is_moved))
        updates = verdicts.filter(is_moved).select("ticket_id", *_FLIGHT_COLUMNS)
        db.replace("ticket", update_from(db["ticket"], updates, "ticket_id"))
    return db["ticket_moves"]


def _build_proposed_tickets(db: Database, moves: DataFrame) -> DataFrame:
    """Return the proposed ticket for each unprocessed move, with its current state in ``old``."""
    moves = moves.select("ticket_id", "new_flight_id")
    if db.is_written("ticket_moves"):
        moves = moves.subtract(db["ticket_moves"].select(*moves.columns))
    current_tickets = with_rule_interval(
        db["ticket"].join(moves, "ticket_id"), TICKET_OVERLAP
    )
    rows = current_tickets.withColumn(
        "old", struct(*_FLIGHT_COLUMNS, *INTERVAL_COLUMNS)
    )
    rows = rows.withColumn("flight_id", col("new_flight_id"))
    rows = with_match_flag(rows, db["flight"].select("flight_id"), "flight_id", "known")
    return materialize(
        with_rule_interval(enrich_with_flight_times(rows, db["flight"]), TICKET_OVERLAP)
        .withColumn("verdict", when(~col("known"), "no_flight"))
        .select(
            "ticket_id",
            "passenger_id",
            "new_flight_id",
            *_FLIGHT_COLUMNS,
            *INTERVAL_COLUMNS,
            "old",
            "verdict",
        )
    )


def _validate_moves(db: Database, proposed: DataFrame) -> DataFrame:
    """Assign a verdict to each proposed move.

    Conflicts with tickets that have no proposed move are checked once. Only moves for the same
    passenger can affect each other, so only those are resolved iteratively.
    """
    requests = proposed.withColumns(
        {"request_id": col("ticket_id"), "orphan": lit(False)}
    )
    flags = flag_conflicts(requests, db["ticket"].join(proposed, "ticket_id", "anti"))
    rows = proposed.join(
        flags.selectExpr("request_id AS ticket_id", *_CONFLICT_FLAGS),
        "ticket_id",
        "left",
    )
    rows = materialize(_with_verdict(rows, *_CONFLICT_FLAGS))

    candidate_passengers = (
        rows.filter(col("verdict") == MOVED).select("passenger_id").distinct()
    )
    multi_move_rows = find_duplicate_key_rows(
        rows, ["passenger_id"], "ticket_id"
    ).select(*rows.columns)
    dependent_moves = lookup(
        multi_move_rows, candidate_passengers, "passenger_id", "semi"
    )
    resolved = iterate_to_fixed_point(
        dependent_moves, _resolve_move_conflicts, f"verdict = '{MOVED}'"
    )
    rows = materialize(
        update_from(rows, resolved.select("ticket_id", "verdict"), "ticket_id")
    )
    return _with_verdict(
        _with_duplicate_flag(rows), "duplicate OR repeats", "verdict = 'overlap'"
    )


def _resolve_move_conflicts(rows: DataFrame) -> DataFrame:
    candidates = rows.filter(is_valid_interval() & expr("NOT (duplicate OR overlap)"))
    candidates = candidates.withColumns(
        {"id": col("ticket_id"), "at": col("ticket_id")}
    )
    blocked_ids = ids_overlapping_at(
        candidates, _build_move_versions(rows).filter(is_valid_interval())
    ).toDF("ticket_id")
    flagged = with_match_flag(
        _with_duplicate_flag(rows), blocked_ids, "ticket_id", "blocked"
    )
    validated = _with_verdict(flagged, "duplicate OR repeats", "overlap OR blocked")
    return validated.select(*rows.columns)


def _state_after_move() -> Column:
    return when(
        col("verdict") == MOVED, struct(*_FLIGHT_COLUMNS, *INTERVAL_COLUMNS)
    ).otherwise(col("old"))


def _build_move_versions(rows: DataFrame) -> DataFrame:
    """Return each ticket's pre- and post-move versions, with validity ranges in ticket id order."""
    before = rows.select("passenger_id", "old", lit(-UNBOUNDED_MICROS), "ticket_id")
    after = rows.select(
        "passenger_id", _state_after_move(), col("ticket_id") + 1, lit(UNBOUNDED_MICROS)
    )
    versions = before.union(after).toDF("passenger_id", "place", "since", "until")
    return versions.select("passenger_id", "place.*", "since", "until")


def _with_duplicate_flag(rows: DataFrame) -> DataFrame:
    """Add ``repeats``: whether another of these tickets holds the unique key when the move runs."""
    unique_key = struct(*TICKET_UNIQUE_KEY)
    position = col("ticket_id")
    probes = (
        rows.dropna(subset=TICKET_UNIQUE_KEY)
        .select(unique_key, position, position + 1, position)
        .toDF(*INTERVAL_COLUMNS, "id")
    )
    duplicate_ids = ids_overlapping(
        probes,
        _build_move_versions(rows)
        .select(unique_key, "since", "until")
        .toDF(*INTERVAL_COLUMNS),
    )
    return with_match_flag(
        rows, duplicate_ids.toDF("ticket_id"), "ticket_id", "repeats"
    )


def _with_verdict(rows: DataFrame, duplicate_sql: str, overlap_sql: str) -> DataFrame:
    conditions = {
        "no_flight": "verdict = 'no_flight'",
        "duplicate": duplicate_sql,
        "overlap": overlap_sql,
    }
    verdict = first_match(
        ((expr(condition), name) for name, condition in conditions.items()), MOVED
    )
    return rows.withColumn("verdict", verdict)
