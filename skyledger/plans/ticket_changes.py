"""Batch jobs that process the ticket change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from skyledger.model.bookings import SCHEDULE_COLUMNS
from skyledger.model.feeds import (
    AFTER_IMAGE_COLUMNS,
    IS_DELETE,
    BEFORE_IMAGE_COLUMNS,
    SETS_FLIGHT,
)
from skyledger.operators.changes import update_where
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import SkewedGroupPartitioner, next_row, previous_row
from skyledger.plans.business_rules import (
    recompute_totals,
    reset_checked_in_bags,
    enrich_with_flight_times,
)
from skyledger.plans.ledger import SEEN_CHANGES_TABLE
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

_AFFECTS_BOOKING_TOTAL = (
    "NOT (reservation_id <=> old_reservation_id AND fare <=> old_fare)"
)


def apply_ticket_changes(
    spark: SparkSession, source: Source, *, changes: DataFrame | None = None
) -> DataFrame:
    """Merge the CDC feed into the ticket table and propagate the changes to bags and bookings.

    The highest ``change_id`` per ticket determines its final state. Flight times are refreshed for
    new tickets and for those with any flight change. The same commit deletes the bags of deleted
    tickets, resets the bags of checked-in tickets and recomputes the totals of bookings whose fares
    changed. Returns the updated ticket table.

    ``changes`` overrides the database's feed. Each change is applied at most once, and is skipped
    if an earlier run applied a higher ``change_id`` to the same ticket.
    """
    db = connect(spark, source)
    tickets = db["ticket"]
    with discarding_intermediates(spark), db.commit():
        changes = register_new_changes(
            db, db["ticket_changes"] if changes is None else changes
        )
        final_states = materialize(get_final_ticket_states(changes, tickets))
        upserts = restore_stored_times(
            enrich_with_flight_times(final_states.filter("NOT deleted"), db["flight"])
        )
        unchanged = lookup(tickets, final_states, "ticket_id", "anti")
        bags = lookup(
            db["baggage"], final_states.filter("deleted"), "ticket_id", "anti"
        )
        db.replace_all(
            {
                "ticket": unchanged.unionByName(upserts.select(*tickets.columns)),
                "baggage": reset_checked_in_bags(bags, changes).drop("was_reset"),
            }
        )
        recompute_totals(db, get_affected_bookings(changes, final_states))
    return db["ticket"]


def filter_unseen_changes(db: Database, changes: DataFrame) -> DataFrame:
    if not db.is_written(SEEN_CHANGES_TABLE):
        return changes
    return lookup(changes, db[SEEN_CHANGES_TABLE], "change_id", "anti")


def register_new_changes(db: Database, changes: DataFrame) -> DataFrame:
    """Record unseen changes and return those not superseded by an already applied change.

    Must be called inside the commit that applies the changes.
    """
    changes = filter_unseen_changes(db, changes).withColumn("applied", lit(True))
    if db.is_written(SEEN_CHANGES_TABLE):
        ticket_ids = changes.select("ticket_id").distinct()
        history = lookup(db[SEEN_CHANGES_TABLE], ticket_ids, "ticket_id", "semi")
        latest = history.groupBy("ticket_id").agg(F.max("change_id").alias("latest"))
        is_in_order = expr("(latest > change_id) IS NOT TRUE")
        changes = materialize(
            lookup(changes, latest, "ticket_id").withColumn("applied", is_in_order)
        )
    db.append(
        SEEN_CHANGES_TABLE,
        changes.select("change_id", "ticket_id", "op", "applied").distinct(),
    )
    return changes.filter("applied").drop("applied", "latest")


def check_in_baggage(spark: SparkSession, source: Source) -> DataFrame:
    """Reset the status and check-in time of all bags on checked-in tickets, including lost bags."""
    db = connect(spark, source)
    bags = materialize(reset_checked_in_bags(db["baggage"], db["ticket_changes"]))
    db.replace("baggage", bags.drop("was_reset"))
    return bags.select(
        "baggage_id", "ticket_id", "baggage_status", "checked_in_time", "was_reset"
    )


def ticket_fare_history(spark: SparkSession, source: Source) -> DataFrame:
    """Write the SCD Type 2 history of each ticket's fare and status to ``ticket_fare_history``.

    A version is valid until the fare or status changes, or the ticket is deleted.
    """
    db = connect(spark, source)
    tracked_columns = ("deleted", "fare", "ticket_status")
    changes = db["ticket_changes"].withColumn("deleted", expr(IS_DELETE))
    changes = changes.select("ticket_id", "change_id", "changed_at", *tracked_columns)
    partitioner = SkewedGroupPartitioner(changes, ["ticket_id"], ["change_id"])
    with_previous = partitioner.scan(
        changes.distinct(), before=previous_row(*tracked_columns)
    )
    transitions = with_previous.filter(
        ~struct(*tracked_columns).eqNullSafe(col("before"))
    )
    versions = partitioner.scan(transitions, ending=next_row("changed_at")).filter(
        "NOT deleted"
    )
    history = versions.select(
        "ticket_id",
        "change_id",
        "fare",
        "ticket_status",
        col("changed_at").alias("valid_from"),
        col("ending.changed_at").alias("valid_to"),
    )
    return db.replace("ticket_fare_history", history)


def check_change_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each change with the ticket's previous change to detect gaps in the CDC feed.

    ``problem`` is inserted_twice, no_such_ticket, old_values_differ, or null for a consistent
    change. A ticket's first change has no ``previous_change_id`` and is compared with the stored
    table instead.
    """
    db = connect(spark, source)
    changes = db["ticket_changes"]
    partitioner = SkewedGroupPartitioner(changes, ["ticket_id"], ["change_id"])
    state = struct(*BEFORE_IMAGE_COLUMNS)
    with_state = changes.distinct().withColumn("state", when(~expr(IS_DELETE), state))
    with_previous = partitioner.scan(
        with_state, last=previous_row("change_id", "state")
    )
    stored_states = db["ticket"].select("ticket_id", state.alias("stored"))

    previous_state = expr("if(last IS NULL, stored, last.state)")
    is_insert = col("op") == "insert"
    before_image = struct(
        *(col(f"old_{column}").alias(column) for column in BEFORE_IMAGE_COLUMNS)
    )
    problem = (
        when(is_insert, when(previous_state.isNotNull(), "inserted_twice"))
        .when(previous_state.isNull(), "no_such_ticket")
        .when(previous_state != before_image, "old_values_differ")
    )
    return (
        lookup(with_previous, stored_states, "ticket_id")
        .withColumns({"previous_change_id": col("last.change_id"), "problem": problem})
        .select("change_id", "ticket_id", "previous_change_id", "problem")
    )


def get_final_ticket_states(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each changed ticket's final state, with any existing values in a ``stored`` struct."""
    final_state = struct(expr(IS_DELETE).alias("deleted"), *AFTER_IMAGE_COLUMNS)
    per_ticket = changes.groupBy("ticket_id").agg(
        max_by(final_state, "change_id").alias("final"),
        bool_or(expr(SETS_FLIGHT)).alias("sets_flight"),
    )
    return with_stored_values(
        per_ticket.select("ticket_id", "final.*", "sets_flight"), tickets
    )


def with_stored_values(changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add a ``stored`` struct of the existing ticket's booking, fare and times, or null if new."""
    stored_values = struct("reservation_id", "fare", *SCHEDULE_COLUMNS).alias("stored")
    return lookup(changes, tickets.select("ticket_id", stored_values), "ticket_id")


def restore_stored_times(enriched: DataFrame) -> DataFrame:
    """Restore the stored flight times of existing tickets unless ``sets_flight`` is true."""
    should_restore = isnotnull("stored") & ~col("sets_flight")
    stored_times = {column: col("stored")[column] for column in SCHEDULE_COLUMNS}
    return update_where(enriched, should_restore, **stored_times)


def get_affected_bookings(changes: DataFrame, final_states: DataFrame) -> DataFrame:
    """Return the ids of bookings with an added, removed or repriced ticket.

    The feed's before image may differ from the stored row, so both are checked.
    """
    net_changes = final_states.selectExpr(
        "if(deleted, NULL, reservation_id) AS reservation_id",
        "fare",
        "stored.reservation_id AS old_reservation_id",
        "stored.fare AS old_fare",
    )
    relevant_changes = union_all(
        [changes.select(*net_changes.columns), net_changes]
    ).filter(_AFFECTS_BOOKING_TOTAL)
    booking_ids = explode(array("reservation_id", "old_reservation_id"))
    return relevant_changes.select(booking_ids.alias("reservation_id"))
