"""Write-triggered business rules, as set-based transforms shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    max_by,
    to_date,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import MONEY_TOTAL_TYPE
from skyledger.model.bookings import CANCELLED_FLIGHT, SCHEDULE_COLUMNS
from skyledger.model.feeds import IS_CHECK_IN
from skyledger.operators.changes import update_from, update_where
from skyledger.operators.joins import lookup, with_child_aggregates
from skyledger.sources.database import Database
from skyledger.sources.scratch import materialize

OVERFLOWED_TOTALS_TABLE = "oversized_totals"


def enrich_with_flight_times(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Add the flight's scheduled times and a ``flight_cancelled`` flag to each ticket.

    If there is no matching flight, both times are set to null and the flag is false.
    """
    schedule = flights.select("flight_id", *SCHEDULE_COLUMNS, "flight_status")
    enriched = lookup(tickets.drop(*SCHEDULE_COLUMNS), schedule, "flight_id")
    return enriched.withColumn("flight_cancelled", expr(CANCELLED_FLIGHT)).drop(
        "flight_status"
    )


def format_rejection_reason() -> Column:
    return format_string("Cannot create ticket: flight %d is cancelled", "flight_id")


def reject_cancelled_flight_requests(
    requests: DataFrame, flights: DataFrame
) -> DataFrame:
    """Add flight times to ticket requests, and mark those for cancelled flights as rejected."""
    return enrich_with_flight_times(requests, flights).select(
        "request_id",
        "flight_id",
        (~col("flight_cancelled")).alias("admitted"),
        when(col("flight_cancelled"), format_rejection_reason()).alias("reason"),
        *SCHEDULE_COLUMNS,
    )


def apply_maintenance_status(aircraft: DataFrame, now: Column) -> DataFrame:
    """Set the status to Maintenance for aircraft that are due. The status is never reverted."""
    is_due = col("next_maintenance_date") <= to_date(now)
    return update_where(aircraft, is_due, aircraft_status="Maintenance")


def reset_bags(baggage: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Set bags to Checked-In with their ticket's ``checked_in_time``, and flag them ``was_reset``."""
    updates = check_ins.withColumn("baggage_status", lit("Checked-In"))
    return update_from(baggage, updates, "ticket_id", flag="was_reset")


def reset_checked_in_bags(baggage: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``reset_bags`` using each ticket's latest check-in from the change feed."""
    latest_check_in = max_by("changed_at", "change_id").alias("checked_in_time")
    return reset_bags(
        baggage, changes.filter(IS_CHECK_IN).groupBy("ticket_id").agg(latest_check_in)
    )


def booking_totals(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``ticket_count`` and ``total_price``, the sum of all fares including refunded ones."""
    return with_child_aggregates(
        bookings,
        tickets,
        "reservation_id",
        ticket_count=count("*"),
        total_price=F.sum("fare").cast(MONEY_TOTAL_TYPE),
    )


def sum_fares_by_booking(tickets: DataFrame) -> DataFrame:
    """Return the ``total_price`` of each booking that has tickets."""
    return tickets.groupBy("reservation_id").agg(F.sum("fare").alias("total_price"))


def store_totals(db: Database, totals: DataFrame) -> DataFrame:
    """Update each booking's ``total_price`` from ``totals``, and return the computed totals.

    A total that overflows the declared type is rejected. The booking keeps its previous total, and
    the exact value is stored in ``oversized_totals`` until a later total fits.
    """
    exact_total = zeroifnull("total_price").cast(MONEY_TOTAL_TYPE)
    totals = materialize(totals.withColumn("total_price", exact_total))
    new_totals = totals.select("reservation_id", "total_price")
    fits_type = cast_total_price(db).isNotNull()
    overflowed = lookup(
        new_totals.filter(~fits_type), db["reservation"], "reservation_id", "semi"
    )
    if db.is_written(OVERFLOWED_TOTALS_TABLE):
        overflowed = overflowed.union(
            lookup(db[OVERFLOWED_TOTALS_TABLE], new_totals, "reservation_id", "anti")
        )
    updated = update_from(
        db["reservation"], new_totals.filter(fits_type), "reservation_id"
    )
    db.replace_all({"reservation": updated, OVERFLOWED_TOTALS_TABLE: overflowed})
    return totals


def cast_total_price(db: Database) -> Column:
    """Cast ``total_price`` to its type in the reservation schema, returning null on overflow."""
    return col("total_price").try_cast(
        db.model["reservation"].field("total_price").type
    )


def recompute_totals(db: Database, affected_bookings: DataFrame) -> None:
    """Recompute and store the totals for the reservation ids in ``affected_bookings``."""
    affected_bookings = materialize(
        affected_bookings.select("reservation_id").distinct()
    )
    # If few bookings are affected, Spark pushes the semi-join down and sums only their tickets.
    totals = sum_fares_by_booking(db["ticket"]).join(
        affected_bookings, "reservation_id", "semi"
    )
    store_totals(db, affected_bookings.join(totals, "reservation_id", "left"))
