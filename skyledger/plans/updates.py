"""Bulk update jobs. Each job writes the updated table and is idempotent."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from skyledger.functions.choices import first_match
from skyledger.functions.draws import uniform_amount
from skyledger.model.bookings import AS_OF, RETENTION_CUTOFF, SCHEDULE_COLUMNS
from skyledger.operators.changes import update_from, update_where
from skyledger.operators.joins import lookup, with_match_flag
from skyledger.plans.business_rules import (
    booking_totals,
    cast_total_price,
    sum_fares_by_booking,
    apply_maintenance_status,
    store_totals,
)
from skyledger.sources.database import Source, connect
from skyledger.sources.scratch import materialize

# ``backdate_bookings`` updates ids up to this value; ``reassign_booking_status`` updates the rest.
LAST_BACKDATED_ID = 5000

# Maps a divisor to the status for ids that are divisible by it. The first match wins.
BOOKING_STATUS_RULES = {25: "Cancelled", 10: "Pending", 1: "Confirmed"}
FLIGHT_STATUS_RULES = {
    50: "Cancelled",
    15: "Delayed",
    5: "Arrived",
    3: "Departed",
    1: "Scheduled",
}

# Minimum and maximum fare per cabin class.
FARE_BANDS = {"Economy": (100, 400), "Business": (500, 1200), "First": (1200, 2700)}

# Maps ``flight_id % 5`` to a hub airport id.
HUBS = {0: 7, 1: 5, 2: 4, 3: 6}


def backfill_ticket_times(
    spark: SparkSession, source: Source, *, keep_result: bool = True
) -> DataFrame:
    """Backfill tickets with the current scheduled times of their flights.

    Rescheduling a flight leaves its tickets stale until this job runs. Tickets with no matching
    flight keep their existing times. If ``keep_result`` is false, the result is not materialized
    and is recomputed when read.
    """
    db = connect(spark, source)
    times = struct(*SCHEDULE_COLUMNS)
    schedule = db["flight"].select("flight_id", *SCHEDULE_COLUMNS)
    tickets = update_from(
        db["ticket"].withColumn("old", times), schedule, "flight_id", "matched"
    )
    tickets = tickets.withColumn("changed", ~times.eqNullSafe(col("old"))).drop("old")
    if keep_result:
        tickets = materialize(tickets)
    db.replace("ticket", tickets.drop("matched", "changed"))
    return tickets.select("ticket_id", *SCHEDULE_COLUMNS, "matched", "changed")


def backdate_bookings(
    spark: SparkSession,
    source: Source,
    *,
    last_id: int = LAST_BACKDATED_ID,
    to: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Cancel and backdate bookings with ids up to ``last_id``, to test the retention purge."""
    db = connect(spark, source)
    backdated = update_where(
        db["reservation"],
        col("reservation_id") <= last_id,
        reservation_status="Cancelled",
        reservation_timestamp=to,
    )
    return db.replace("reservation", backdated)


def mark_baggage(
    spark: SparkSession,
    source: Source,
    *,
    lost_every: int = 1000,
    oversized_every: int = 250,
) -> DataFrame:
    """Mark bags as lost or oversized (35 kg) if their id is a multiple of the matching interval."""
    db = connect(spark, source)
    bag_id = col("baggage_id")
    bags = update_where(db["baggage"], bag_id % lost_every == 0, baggage_status="Lost")
    bags = update_where(
        bags, bag_id % oversized_every == 0, is_oversized=True, weight_kg=35
    )
    return db.replace("baggage", bags)


def reassign_booking_status(
    spark: SparkSession, source: Source, *, above_id: int = LAST_BACKDATED_ID
) -> DataFrame:
    """Apply ``BOOKING_STATUS_RULES`` to ids above ``above_id`` and return old and new statuses."""
    db = connect(spark, source)
    bookings = update_where(
        db["reservation"].withColumn("old_status", col("reservation_status")),
        col("reservation_id") > above_id,
        reservation_status=_map_by_first_divisor(
            "reservation_id", BOOKING_STATUS_RULES
        ),
    )
    db.replace("reservation", bookings.drop("old_status"))
    return bookings.select("reservation_id", "old_status", "reservation_status")


def reassign_flight_status(spark: SparkSession, source: Source) -> DataFrame:
    """Apply ``FLIGHT_STATUS_RULES`` to every flight and return the old and new statuses."""
    db = connect(spark, source)
    status = _map_by_first_divisor("flight_id", FLIGHT_STATUS_RULES)
    flights = db["flight"].withColumn("old_status", col("flight_status"))
    flights = flights.withColumn("flight_status", status)
    db.replace("flight", flights.drop("old_status"))
    return flights.select("flight_id", "old_status", "flight_status")


def redirect_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Redirect four in five flights to a hub, unless the hub is unknown or is the flight's origin.

    Each flight's ``outcome`` is redirected, refused or kept. Rejected redirects are written to
    ``refused_redirects``, and those flights keep their original destination.
    """
    db = connect(spark, source)
    stored_flights = db["flight"]
    hub_id = first_match(
        (col("flight_id") % 5 == remainder, hub) for remainder, hub in HUBS.items()
    )
    flights = stored_flights.withColumns(
        {
            "hub_id": hub_id.cast("bigint"),
            "old_arrival_airport_id": col("arrival_airport_id"),
        }
    )
    airports = db["airport"].select(col("airport_id").alias("hub_id"))
    is_invalid_hub = ~col("known") | col("hub_id").eqNullSafe(
        col("departure_airport_id")
    )
    outcome = first_match(
        [(isnull("hub_id"), "kept"), (is_invalid_hub, "refused")], "redirected"
    )
    flights = materialize(with_match_flag(flights, airports, "hub_id", "known"))
    flights = update_where(
        flights, outcome == "redirected", arrival_airport_id=col("hub_id")
    )
    old_route_columns = ["flight_id", "departure_airport_id", "old_arrival_airport_id"]
    db.replace_all(
        {
            "flight": flights.select(*stored_flights.columns),
            "refused_redirects": flights.filter(outcome == "refused").select(
                *old_route_columns, "hub_id"
            ),
        }
    )
    return flights.select(
        *old_route_columns, "arrival_airport_id", outcome.alias("outcome")
    )


def reprice_tickets(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = 0,
    bands: Mapping[str, tuple[float, float]] = FARE_BANDS,
) -> DataFrame:
    """Assign each ticket a random fare within its cabin's band and recompute booking totals.

    Sampling is deterministic for a given ticket id and seed. Fares in cabins without a band and
    totals of bookings without tickets are left unchanged.
    """
    db = connect(spark, source)
    cabin = col("cabin_class")
    new_fare = first_match(
        (cabin == name, uniform_amount("ticket_id", seed, "new fare", low, high))
        for name, (low, high) in bands.items()
    )
    tickets = db["ticket"].withColumns(
        {"old_fare": col("fare"), "repriced": new_fare.isNotNull()}
    )
    tickets = update_where(tickets, col("repriced"), fare=new_fare)
    with db.commit():
        repriced = db.replace("ticket", tickets.drop("old_fare", "repriced"))
        totals = store_totals(db, sum_fares_by_booking(repriced))
    new_totals = lookup(totals, db["reservation"], "reservation_id", "semi")
    return lookup(tickets, new_totals, "reservation_id").select(
        "ticket_id",
        "reservation_id",
        "cabin_class",
        "old_fare",
        "repriced",
        col("fare").alias("new_fare"),
        col("total_price").alias("booking_total"),
    )


def roll_up_booking_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Set each booking's total to the sum of its fares and report the change from the old total.

    A sum that overflows the column type is written to ``oversized_totals``, and ``written_total``
    keeps the old value.
    """
    db = connect(spark, source)
    old_totals = db["reservation"].select(
        "reservation_id", col("total_price").alias("old_total")
    )
    return store_totals(db, booking_totals(old_totals, db["ticket"])).select(
        "reservation_id",
        "ticket_count",
        "old_total",
        "total_price",
        (col("total_price") - col("old_total")).alias("difference"),
        coalesce(cast_total_price(db), "old_total").alias("written_total"),
    )


def flag_maintenance_due(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Set aircraft that are due for maintenance to Maintenance and return old and new statuses."""
    db = connect(spark, source)
    fleet = db["aircraft"].withColumn("old_status", col("aircraft_status"))
    fleet = apply_maintenance_status(fleet, lit(as_of))
    db.replace("aircraft", fleet.drop("old_status"))
    return fleet.select(
        "aircraft_id", "next_maintenance_date", "old_status", "aircraft_status"
    )


def _map_by_first_divisor(column: str, rules: Mapping[int, str]) -> Column:
    return first_match(
        (col(column) % divisor == 0, value) for divisor, value in rules.items()
    )
