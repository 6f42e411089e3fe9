"""Row validity intervals during a replay, for changed tickets and the bags that reference them.

Each event's ``turn`` column holds its position in the replay. A row is valid from ``since`` to
``until``, both of them values of ``turn.at``; an already stored row has no lower bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from skyledger.model.bookings import SCHEDULE_COLUMNS, TICKET_OVERLAP
from skyledger.model.feeds import IS_CHECK_IN, IS_DELETE, SETS_FLIGHT
from skyledger.operators.admission import admit_in_order
from skyledger.operators.changes import update_where
from skyledger.operators.joins import lookup, matching, union_all
from skyledger.operators.ordered import (
    max_before,
    min_after_ascending,
    with_window_scans,
)
from skyledger.operators.periods import (
    UNBOUNDED_MICROS,
    INTERVAL_COLUMNS,
    ids_overlapping,
    ids_overlapping_at,
    is_valid_interval,
)
from skyledger.operators.violations import with_rule_interval
from skyledger.plans import ledger
from skyledger.plans.business_rules import (
    reset_checked_in_bags,
    enrich_with_flight_times,
)
from skyledger.plans.ticket_changes import restore_stored_times, with_stored_values
from skyledger.plans.ticket_requests import TICKET_UNIQUE_KEY, get_request_intervals
from skyledger.sources.database import Database
from skyledger.sources.scratch import materialize


def mark_early_references(
    df: DataFrame, key: str, parents: DataFrame, **values: object
) -> DataFrame:
    """Set ``values`` on rows that reference a parent inserted later in the replay."""
    joined = lookup(df, parents.select(key, col("turn").alias("parent_turn")), key)
    return update_where(joined, col("parent_turn") > col("turn"), **values).drop(
        "parent_turn"
    )


def build_ticket_versions(
    db: Database, changes: DataFrame, stored_tickets: DataFrame, new_flights: DataFrame
) -> DataFrame:
    """Return all versions of each changed ticket, stored one included, with validity intervals."""
    position = col("turn.at")
    sets_flight = expr(SETS_FLIGHT)
    history = with_window_scans(
        changes.withColumn("since", position),
        ["ticket_id"],
        ["change_id", "since"],
        until=min_after_ascending(position),
        moved=max_before(sets_flight),
    )
    history = history.withColumn("sets_flight", greatest("moved", sets_flight))
    updated = with_stored_values(history.filter(~expr(IS_DELETE)), stored_tickets)
    updated = enrich_with_flight_times(updated, db["flight"])
    updated = mark_early_references(
        updated, "flight_id", new_flights, **dict.fromkeys(SCHEDULE_COLUMNS)
    )
    initial_versions = stored_tickets.join(
        _get_first_change_positions(changes), "ticket_id"
    )
    versions = union_all([initial_versions, restore_stored_times(updated)]).select(
        *stored_tickets.columns,
        coalesce("since", lit(-UNBOUNDED_MICROS)).alias("since"),
        coalesce("until", lit(UNBOUNDED_MICROS)).alias("until"),
    )
    return materialize(versions.filter("since < until"))


def find_duplicate_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ids of pending requests whose passenger already has a ticket for the flight.

    Each request is checked against the ticket versions valid at its replay position.
    """
    # Treat this as an interval overlap check, over replay positions instead of scheduled times.
    unique_key = struct(*TICKET_UNIQUE_KEY)
    position = col("turn.at")
    pending = requests.filter(ledger.is_pending()).dropna(subset=TICKET_UNIQUE_KEY)
    existing = versions.select(*TICKET_UNIQUE_KEY, "since", "until")
    existing = materialize(matching(existing, pending, *TICKET_UNIQUE_KEY))
    requested = matching(pending, existing, *TICKET_UNIQUE_KEY).select(
        unique_key, position, position + 1, "request_id"
    )
    existing = existing.select(unique_key, "since", "until")
    return ids_overlapping(
        requested.toDF(*INTERVAL_COLUMNS, "id"), existing.toDF(*INTERVAL_COLUMNS)
    )


def find_overlapping_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ids of pending requests that overlap a ticket as of their replay position."""
    requested = get_request_intervals(requests).withColumn("at", col("turn.at"))
    existing = with_rule_interval(versions, TICKET_OVERLAP).filter(is_valid_interval())
    existing = materialize(
        matching(
            existing.select(*INTERVAL_COLUMNS, "since", "until"), requested, "owner"
        )
    )
    return ids_overlapping_at(matching(requested, existing, "owner"), existing)


def replay_bags(
    db: Database, offers: DataFrame, changes: DataFrame, issued_tickets: DataFrame
) -> None:
    """Process validated bag inserts in replay order, and write the final baggage table.

    The ``orphan`` flag in ``offers`` is based on the tickets stored before the replay.
    ``issued_tickets`` are the tickets created from requests.
    """
    table = db.model["baggage"]
    insert_columns = [c for c in offers.columns if c not in ("orphan", "turn")]
    first_deletes = materialize(_get_first_change_positions(changes.filter(IS_DELETE)))
    stored_bags = lookup(db[table.name], first_deletes, "ticket_id")
    offers = materialize(_with_bag_validity_interval(offers, changes, issued_tickets))
    checked = ledger.assign_verdicts(
        _reject_duplicate_tags(offers, stored_bags), orphan=col("orphan")
    )
    verdicts = ledger.insert_pending_rows(
        db, table, checked.select(*insert_columns), "log_id"
    )

    not_deleted = offers.filter(col("closes") == UNBOUNDED_MICROS).select(
        "log_id", "checked_in_later"
    )
    new_bags = lookup(
        verdicts.filter(ledger.is_accepted()), not_deleted, "log_id", "inner"
    )
    reset_candidates = union_all(
        [stored_bags.filter(isnull("until")), new_bags.filter("checked_in_later")]
    )
    check_ins = materialize(changes.filter(IS_CHECK_IN))
    bag_dfs = [
        reset_checked_in_bags(reset_candidates, check_ins),
        new_bags.filter("NOT checked_in_later"),
    ]
    db.replace(table.name, union_all(df.select(*table.columns) for df in bag_dfs))


def _get_first_change_positions(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ticket_id").agg(F.min("turn.at").alias("until"))


def _with_bag_validity_interval(
    offers: DataFrame, changes: DataFrame, issued_tickets: DataFrame
) -> DataFrame:
    """Add each bag tag's validity interval, from the insert until the ticket's next delete.

    Also updates ``orphan`` to reflect the ticket's state at the insert's replay position.
    """
    position = col("turn.at")
    is_check_in = expr(IS_CHECK_IN).alias("checks_in")
    ticket_events = [
        changes.select("ticket_id", "turn", expr(IS_DELETE).alias("gone"), is_check_in),
        issued_tickets.select("ticket_id", "turn", lit(False).alias("gone")),
    ]
    timeline = with_window_scans(
        materialize(
            union_all([offers, matching(union_all(ticket_events), offers, "ticket_id")])
        ),
        ["ticket_id"],
        ["turn"],
        last=max_before(when(isnotnull("gone"), struct("turn", "gone"))),
        next_delete=min_after_ascending(when(col("gone"), position)),
        next_check_in=min_after_ascending(when(col("checks_in"), position)),
    )
    return timeline.filter(isnotnull("log_id")).withColumns(
        {
            "orphan": coalesce("last.gone", "orphan"),
            "checked_in_later": isnotnull("next_check_in"),
            "owner": when(ledger.is_pending(), col("tag_number")),
            "opens": position,
            "closes": coalesce("next_delete", lit(UNBOUNDED_MICROS)),
        }
    )


def _reject_duplicate_tags(offers: DataFrame, stored_bags: DataFrame) -> DataFrame:
    """Reject inserts whose tag belongs to a stored or accepted bag that is not yet deleted."""
    released_at = F.max(coalesce("until", lit(UNBOUNDED_MICROS))).alias("released")
    existing_tags = (
        matching(stored_bags, offers, "tag_number")
        .groupBy("tag_number")
        .agg(released_at)
    )
    df = lookup(offers, existing_tags, "tag_number")
    df = materialize(
        ledger.assign_verdicts(df, duplicate=col("opens") < col("released"))
    )
    candidates = df.filter(ledger.is_pending()).withColumn(
        "id", when(~col("orphan"), col("log_id"))
    )
    df = lookup(df, admit_in_order(candidates), INTERVAL_COLUMNS)
    return ledger.assign_verdicts(df, duplicate=col("holder") < col("log_id"))
