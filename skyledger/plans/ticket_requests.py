"""The write path for new tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from skyledger.model.bookings import SCHEDULE_COLUMNS, TICKET_OVERLAP
from skyledger.operators.admission import MAX_QUEUE_SIZE, admit_in_order
from skyledger.operators.changes import update_from
from skyledger.operators.joins import lookup, with_match_flag
from skyledger.operators.keys import with_key_conflict_flag
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    ids_overlapping,
    is_valid_interval,
)
from skyledger.operators.violations import (
    get_rule_intervals,
    with_orphan_flag,
    with_rule_interval,
)
from skyledger.plans import ledger
from skyledger.plans.business_rules import (
    recompute_totals,
    reject_cancelled_flight_requests,
    enrich_with_flight_times,
)
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.offers import get_insertable_fields, parse_ticket_requests
from skyledger.sources.scratch import discarding_intermediates, materialize

TICKET_UNIQUE_KEY = ("passenger_id", "flight_id")


def screen_ticket_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich ticket requests with flight times and reject those for cancelled flights.

    This is a quick preview: no other rules are applied and nothing is written.
    """
    db = connect(spark, source)
    requests = db["ticket_requests"].select("request_id", "flight_id").distinct()
    return reject_cancelled_flight_requests(requests, db["flight"])


def load_tickets(
    spark: SparkSession,
    source: Source,
    *,
    requests: DataFrame | None = None,
    update_totals: bool = True,
    strict: bool = False,
    queue_limit: int = MAX_QUEUE_SIZE,
) -> DataFrame:
    """Validate ticket requests, append the accepted ones and update booking totals.

    The result is equivalent to processing the requests sequentially. Returns each request with the
    first verdict that applies: unreadable, cancelled_flight, bad_row, duplicate, overlap, orphan or
    accepted. A rejected request never blocks another request.

    ``requests`` overrides the database's feed. If ``update_totals`` is false, totals are deferred
    to ``roll_up_booking_totals``. If ``strict`` is true, any rejection raises ``IntegrityError``
    and nothing is written. ``queue_limit`` caps the work per task and does not affect verdicts.
    """
    db = connect(spark, source)
    requests = db["ticket_requests"] if requests is None else requests
    with discarding_intermediates(spark), db.commit():
        df = prevalidate_requests(db, get_pending_requests(db, requests.distinct()))
        validated = validate_requests_in_order(
            db, df, flag_conflicts(df, db["ticket"]), queue_limit
        )
        table = db.model["ticket"]
        verdicts = ledger.insert_pending_rows(
            db, table, validated, "request_id", strict=strict
        )
        if update_totals:
            recompute_totals(db, verdicts.filter(ledger.is_accepted()))
    return db["ticket_verdicts"].select(
        "request_id",
        "verdict",
        "ticket_id",
        "fare",
        "ticket_status",
        "checked_in",
        *SCHEDULE_COLUMNS,
    )


def get_pending_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Parse unprocessed requests into ticket rows, flagging foreign key violations ``orphan``."""
    table = db.model["ticket"]
    parsed = parse_ticket_requests(
        ledger.filter_unprocessed(db, table, requests, "request_id"), table
    )
    return with_orphan_flag(db, enrich_with_flight_times(parsed, db["flight"]), table)


def prevalidate_requests(db: Database, requests: DataFrame) -> DataFrame:
    """Reject invalid rows and requests for cancelled flights, and add each request's interval."""
    df = ledger.assign_verdicts(requests, cancelled_flight=col("flight_cancelled"))
    df = ledger.reject_invalid_rows(df, db.model["ticket"])
    return materialize(with_rule_interval(df, TICKET_OVERLAP))


def get_request_intervals(requests: DataFrame) -> DataFrame:
    """Return the intervals of pending requests that are subject to the overlap rule."""
    return requests.filter(ledger.is_pending() & is_valid_interval()).withColumn(
        "id", col("request_id")
    )


def flag_conflicts(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return pending request keys, flagged ``duplicate`` or ``overlap`` against stored tickets."""
    columns = ("request_id", *TICKET_UNIQUE_KEY, *INTERVAL_COLUMNS, "verdict", "orphan")
    requests = requests.filter(ledger.is_pending()).select(*columns)
    passenger_ids = requests.select("passenger_id").distinct()
    projected = tickets.select(
        "ticket_id", *TICKET_UNIQUE_KEY, "ticket_status", *SCHEDULE_COLUMNS
    )
    existing_tickets = materialize(
        lookup(projected, passenger_ids, "passenger_id", "semi")
    )
    existing_intervals = get_rule_intervals(
        existing_tickets, TICKET_OVERLAP, "ticket_id"
    )
    overlapping_ids = ids_overlapping(
        get_request_intervals(requests), existing_intervals
    ).toDF("request_id")
    flagged = with_match_flag(requests, overlapping_ids, "request_id", "overlap")
    existing_keys = existing_tickets.select(*TICKET_UNIQUE_KEY).distinct()
    return with_match_flag(flagged, existing_keys, TICKET_UNIQUE_KEY, "duplicate")


def validate_requests_in_order(
    db: Database,
    requests: DataFrame,
    flagged: DataFrame,
    queue_limit: int = MAX_QUEUE_SIZE,
) -> DataFrame:
    """Reject ``flagged`` requests and those that duplicate or overlap an earlier accepted request.

    Only the first eligible request per passenger and flight can be accepted: if it is, the rest are
    duplicates, and anything that overlaps it also overlaps them. Overlaps are therefore resolved
    among those first requests only, and duplicates are resolved afterwards.
    Validation uses only the key columns, and the verdicts are joined to the full rows at the end.
    """
    is_eligible = ledger.is_pending() & expr("NOT (orphan OR duplicate OR overlap)")
    df = materialize(flagged)
    queue = get_request_intervals(
        with_key_conflict_flag(df, TICKET_UNIQUE_KEY, "request_id", is_eligible)
    )
    queue = queue.withColumn("id", when(is_eligible & ~col("taken"), col("id")))
    admissions = admit_in_order(queue.filter("NOT (duplicate OR overlap)"), queue_limit)
    df = lookup(df, admissions, INTERVAL_COLUMNS)
    df = df.withColumn("overlap", expr("overlap OR (holder < request_id) IS TRUE"))
    validated = ledger.assign_verdicts(
        with_key_conflict_flag(
            materialize(df), TICKET_UNIQUE_KEY, "request_id", is_eligible
        ),
        duplicate=col("duplicate") | col("taken"),
        overlap=col("overlap"),
        orphan=col("orphan"),
    )
    validated = update_from(
        requests, validated.select("request_id", "verdict").dropna(), "request_id"
    )
    insert_columns = [field.name for field in get_insertable_fields(db.model["ticket"])]
    return validated.select(
        "request_id", "requested_at", "fare_text", *insert_columns, "verdict"
    )
