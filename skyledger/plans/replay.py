"""Replay events from all three feeds to bring the tables up to date.

The result is equivalent to applying events sequentially, without looping over them. Each event gets
a global ordering key (``turn``), and each row a validity interval in that order. Tables are then
processed parents first, each in one parallel pass that validates an event against the rows that
existed at its ``turn``. This works because no verdict depends on a downstream table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from skyledger.model.bookings import SCHEDULE_COLUMNS
from skyledger.model.feeds import STATEMENT_LOG, TICKET_CHANGES, TICKET_REQUESTS, Feed
from skyledger.model.grants import is_permitted
from skyledger.operators.changes import update_from
from skyledger.operators.joins import lookup, matching, union_all
from skyledger.operators.keys import with_sequential_ids
from skyledger.operators.ordered import SkewedGroupPartitioner, max_before
from skyledger.operators.periods import UNBOUNDED_MICROS
from skyledger.plans import intake, ledger, lifetimes, ticket_requests
from skyledger.plans.access import audit_access
from skyledger.plans.business_rules import recompute_totals
from skyledger.plans.ticket_changes import (
    get_final_ticket_states,
    register_new_changes,
    get_affected_bookings,
    filter_unseen_changes,
)
from skyledger.session import run_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.offers import INSERT_TARGET_TABLES, is_insert_into
from skyledger.sources.scratch import discarding_intermediates, materialize

# Tie-break order for events with the same microsecond timestamp.
FEED_ORDER = (STATEMENT_LOG, TICKET_CHANGES, TICKET_REQUESTS)

_REPLAY_STEP = "replay"
_TABLES_WITH_TICKET_IDS = ("ticket", "ticket_verdicts", "baggage")


def replay_all_writes(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all three feeds in time order, applying all grants, defaults, rules and cascades.

    A row can only reference a parent that already exists at that time. A ticket blocks requests
    only while it is active, and a bag tag can be reused once its ticket is deleted. Ticket changes
    are already committed upstream and are never rejected. Ids of tickets deleted during the replay
    are not reused.

    The tables are updated in a single commit, together with a record of every event. Reruns are
    incremental: only new events are replayed, against the current state of the tables. A
    late-arriving change that precedes an already applied one is marked as superseded. If the change
    feed later inserts an id that was assigned to a request, that request's ticket gets a new id and
    its bags are updated to match.

    Returns the number of recorded writes per feed, table and outcome.
    """
    db = connect(spark, source)
    with discarding_intermediates(spark), db.commit(_REPLAY_STEP):
        run_concurrently(
            spark, lambda: audit_access(spark, db), lambda: _replay_pending_events(db)
        )
    return _summarize_outcomes(db)


def _replay_pending_events(db: Database) -> None:
    events = _get_new_events(db)
    if not db.is_done(_REPLAY_STEP) or not all(df.isEmpty() for df in events):
        _replay(db, *events)


def _get_new_events(db: Database) -> tuple[DataFrame, DataFrame, DataFrame]:
    log = db["statement_log"].filter(is_insert_into() & is_permitted())
    if verdict_tables := [
        name
        for table in INSERT_TARGET_TABLES
        if db.is_written(name := f"{table}_verdicts")
    ]:
        processed_ids = union_all(db[name].select("log_id") for name in verdict_tables)
        log = lookup(log, processed_ids, "log_id", "anti")
    requests = ledger.filter_unprocessed(
        db, db.model["ticket"], db["ticket_requests"], "request_id"
    )
    return log, filter_unseen_changes(db, db["ticket_changes"]), requests


def _reassign_conflicting_ids(db: Database, changes: DataFrame) -> None:
    """Assign new ids to previously issued tickets whose ids collide with inserts in ``changes``."""
    inserted_ids = changes.filter("op = 'insert'").select("ticket_id").distinct()
    conflicting_ids = materialize(
        lookup(inserted_ids, db["ticket_verdicts"], "ticket_id", "semi")
    )
    if conflicting_ids.isEmpty():
        return
    id_mapping = materialize(
        with_sequential_ids(
            conflicting_ids, "new_id", ["ticket_id"], _get_max_ticket_id(db)
        )
    )
    for name in _TABLES_WITH_TICKET_IDS:
        df = lookup(db[name], id_mapping, "ticket_id")
        df = df.withColumn("ticket_id", coalesce("new_id", "ticket_id"))
        db.replace(name, df.drop("new_id"))


def _get_max_ticket_id(db: Database) -> int | None:
    """Return the highest ticket id across the ticket table and the recorded changes.

    The change feed supplies its own ids, so requests must be numbered above every id ever used.
    """
    used_ids = union_all(
        db[name].select("ticket_id") for name in ("ticket", ledger.SEEN_CHANGES_TABLE)
    )
    return used_ids.agg(F.max("ticket_id")).first()[0]


def _replay(
    db: Database, inserts: DataFrame, changes: DataFrame, requests: DataFrame
) -> None:
    log, changes, requests = run_concurrently(
        db.spark,
        lambda: _sequence_inserts(db["statement_log"], inserts),
        lambda: _sequence_events(TICKET_CHANGES, register_new_changes(db, changes)),
        lambda: _sequence_events(TICKET_REQUESTS, requests),
    )
    if db.is_written("ticket_verdicts"):
        _reassign_conflicting_ids(db, changes)

    existing, table = db["ticket"], db.model["ticket"]
    flight_parents, booking_parents, bag_inserts, (changed, final_states) = (
        run_concurrently(
            db.spark,
            lambda: _load_fleet(db, log),
            lambda: _load_passengers_and_bookings(db, log),
            lambda: materialize(
                _with_event_order(
                    intake.validate_new_inserts(db, db.model["baggage"], log), log
                )
            ),
            lambda: _get_changed_tickets(existing, changes),
        )
    )
    unchanged = lookup(existing, final_states, table.id, "anti")
    versions = lifetimes.build_ticket_versions(
        db, changes, changed, flight_parents["flight_id"]
    )
    current_versions = versions.filter(col("until") == UNBOUNDED_MICROS).select(
        *existing.columns
    )
    validated, _ = run_concurrently(
        db.spark,
        lambda: _validate_requests(
            db, requests, flight_parents | booking_parents, unchanged, versions
        ),
        lambda: db.replace(table.name, unchanged.unionByName(current_versions)),
    )
    verdicts = ledger.insert_pending_rows(
        db, table, validated, "request_id", _get_max_ticket_id(db)
    )
    issued = _with_event_order(
        verdicts.filter(ledger.is_accepted()), requests, "request_id"
    )

    affected_bookings = get_affected_bookings(changes, final_states).unionByName(
        issued.select("reservation_id")
    )
    run_concurrently(
        db.spark,
        lambda: recompute_totals(db, affected_bookings),
        lambda: lifetimes.replay_bags(db, bag_inserts, changes, issued),
    )


def _get_changed_tickets(
    existing: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows and the final states of the tickets in ``changes``."""
    ids = materialize(changes.select("ticket_id").distinct())
    changed = materialize(lookup(existing, ids, "ticket_id", "semi"))
    return changed, materialize(get_final_ticket_states(changes, changed))


def _sequence_inserts(log: DataFrame, inserts: DataFrame) -> DataFrame:
    """Add the ``turn`` ordering key to the insert statements.

    Statements that write nothing still advance the log's clock, so all timestamps are used.
    """
    ids = materialize(inserts.select("log_id").distinct())
    return _sequence_events(
        STATEMENT_LOG, lookup(log, ids, "log_id", "semi"), clock=log
    )


def _sequence_events(
    feed: Feed, df: DataFrame, clock: DataFrame | None = None
) -> DataFrame:
    """Deduplicate events and add ``turn``: ``at`` orders across feeds, and ``id`` within a feed.

    Ids give the true order within a feed, while timestamps can lag, so an event's effective time is
    the running maximum timestamp in id order. If ``df`` is a subset of the feed, pass the full feed
    as ``clock``.
    """
    event_time = unix_micros(feed.time)
    timestamps = (df if clock is None else clock).select(feed.id, feed.time)
    events = df.distinct().withColumn("wanted", lit(True))
    if clock is not None:
        events = union_all([events, timestamps.distinct()])
    events = SkewedGroupPartitioner(timestamps, [], [feed.id]).scan(
        events, timestamps, latest=max_before(event_time)
    )
    position = greatest(event_time, "latest") * len(FEED_ORDER) + FEED_ORDER.index(feed)
    order_key = struct(
        coalesce(position, lit(-UNBOUNDED_MICROS)).alias("at"), col(feed.id).alias("id")
    )
    return materialize(
        events.filter("wanted").withColumn("turn", order_key).drop("latest", "wanted")
    )


def _with_event_order(
    df: DataFrame, events: DataFrame, join_key: str = "log_id"
) -> DataFrame:
    return lookup(df, events.select(join_key, "turn"), join_key, "inner")


def _load_fleet(db: Database, log: DataFrame) -> dict[str, DataFrame]:
    """Load aircraft, then flights. Return the new flights with ``turn``, keyed by id column."""
    inserted = intake.upsert_aircraft(db.spark, db, log=log).filter(
        "outcome = 'inserted'"
    )
    accepted = db["aircraft_verdicts"].filter(ledger.is_accepted())
    first_log_ids = accepted.groupBy("registration_no").agg(
        F.min("log_id").alias("log_id")
    )
    aircraft = _with_event_order(inserted.join(first_log_ids, "registration_no"), log)
    return {"flight_id": _load_children(db, "flight", log, "aircraft_id", aircraft)}


def _load_passengers_and_bookings(db: Database, log: DataFrame) -> dict[str, DataFrame]:
    """Load passengers, then bookings. Return the new rows with ``turn``, keyed by id column."""
    inserted = intake.register_passengers(db.spark, db, log=log).filter(
        "verdict = 'inserted'"
    )
    passengers = _with_event_order(inserted, log)
    bookings = _load_children(db, "reservation", log, "passenger_id", passengers)
    return {"passenger_id": passengers, "reservation_id": bookings}


def _load_children(
    db: Database,
    table_name: str,
    log: DataFrame,
    foreign_key: str,
    new_parents: DataFrame,
) -> DataFrame:
    inserts = _with_event_order(
        intake.validate_new_inserts(db, db.model[table_name], log), log
    )
    inserts = lifetimes.mark_early_references(
        inserts, foreign_key, new_parents, orphan=True
    )
    verdicts = intake.apply_inserts(db, db.model[table_name], inserts.drop("turn"))
    return _with_event_order(verdicts.filter(ledger.is_accepted()), log)


def _validate_requests(
    db: Database,
    requests: DataFrame,
    new_parents: dict[str, DataFrame],
    unchanged: DataFrame,
    versions: DataFrame,
) -> DataFrame:
    pending = ticket_requests.get_pending_requests(db, requests)
    missing_flight_values = {
        "flight_cancelled": False,
        **dict.fromkeys(SCHEDULE_COLUMNS),
    }
    for foreign_key, parents in new_parents.items():
        overrides = missing_flight_values if foreign_key == "flight_id" else {}
        pending = lifetimes.mark_early_references(
            pending, foreign_key, parents, orphan=True, **overrides
        )
    pending = ticket_requests.prevalidate_requests(db, pending)
    flagged, duplicate_ids, overlap_ids = run_concurrently(
        db.spark,
        lambda: materialize(ticket_requests.flag_conflicts(pending, unchanged)),
        lambda: materialize(lifetimes.find_duplicate_requests(pending, versions)),
        lambda: materialize(lifetimes.find_overlapping_requests(pending, versions)),
    )
    for flag, ids in (("duplicate", duplicate_ids), ("overlap", overlap_ids)):
        flag_updates = ids.select("id", lit(True)).toDF("request_id", flag)
        flagged = update_from(flagged, flag_updates, "request_id")
    return ticket_requests.validate_requests_in_order(db, pending, flagged)


def _summarize_outcomes(db: Database) -> DataFrame:
    group_columns = ("feed", "table_name", "outcome")

    def select_outcomes(
        feed: Feed, df: DataFrame, table: Column, outcome: Column
    ) -> DataFrame:
        return df.select(lit(feed.name), table, outcome).toDF(*group_columns)

    verdict = col("verdict")
    ticket_table = lit("ticket")
    denied = db["denied_statements"].filter(is_insert_into())
    change_outcome = when(col("applied"), col("op")).otherwise("superseded")
    outcomes = [
        select_outcomes(STATEMENT_LOG, denied, col("target_table"), lit("denied")),
        *(
            select_outcomes(STATEMENT_LOG, db[f"{n}_verdicts"], lit(n), verdict)
            for n in INSERT_TARGET_TABLES
        ),
        select_outcomes(TICKET_REQUESTS, db["ticket_verdicts"], ticket_table, verdict),
        select_outcomes(
            TICKET_CHANGES, db[ledger.SEEN_CHANGES_TABLE], ticket_table, change_outcome
        ),
    ]
    return (
        union_all(outcomes)
        .groupBy(*group_columns)
        .agg(count("*").alias("writes"))
        .orderBy(*group_columns)
    )
