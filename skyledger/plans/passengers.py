"""Passenger trip sessionization, passport checks and record deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    to_date,
    trim,
    when,
)

from skyledger.functions.instants import MICROS_PER_HOUR
from skyledger.functions.text import ascii_lower
from skyledger.model.bookings import (
    ACTIVE_TICKET,
    ARRIVAL_AFTER_DEPARTURE,
    ROUTE_COLUMNS,
    SCHEDULE_COLUMNS,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup, with_child_aggregates
from skyledger.operators.keys import find_duplicate_key_rows
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    to_intervals,
    find_min_overlapping_id,
    sessionize,
)
from skyledger.plans.airports import with_airport_column
from skyledger.plans.business_rules import recompute_totals
from skyledger.sources.database import Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

# Columns that each identify a person, used as match keys for deduplication.
IDENTIFIER_COLUMNS = ("email", "passport_no")


def passenger_trips(
    spark: SparkSession, source: Source, *, max_stop_hours: int = 24
) -> DataFrame:
    """Group each passenger's active tickets into trips, split at gaps over ``max_stop_hours``."""
    db = connect(spark, source)
    tickets = db["ticket"].filter(ACTIVE_TICKET).drop(*SCHEDULE_COLUMNS)
    legs = lookup(
        tickets, db["flight"].filter(ARRIVAL_AFTER_DEPARTURE), "flight_id", "inner"
    )
    legs = to_intervals(legs, "passenger_id", "ticket_id", *SCHEDULE_COLUMNS).select(
        *INTERVAL_COLUMNS, "id", *ROUTE_COLUMNS
    )
    return sessionize(
        materialize(legs), max_stop_hours * MICROS_PER_HOUR, "id", *ROUTE_COLUMNS
    ).selectExpr(
        "owner AS passenger_id",
        "first.id AS first_ticket_id",
        "timestamp_micros(opens) AS trip_start",
        "timestamp_micros(closes) AS trip_end",
        "first.departure_airport_id AS origin_airport_id",
        "last.arrival_airport_id AS final_airport_id",
        "size AS tickets",
    )


def expired_passport_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return active tickets for international flights departing after the passport expires."""
    db = connect(spark, source)
    flights = with_airport_column(
        db["flight"], db["airport"], "country", ("leaving", "entering")
    )
    international_flights = flights.filter("leaving <> entering").select(
        "flight_id", to_date("departure_time").alias("travel_date")
    )
    passports = db["passenger"].select("passenger_id", "passport_expiry")
    tickets = lookup(
        db["ticket"].filter(ACTIVE_TICKET), international_flights, "flight_id", "inner"
    )
    return (
        lookup(tickets, passports, "passenger_id", "inner")
        .filter("passport_expiry < travel_date")
        .withColumn("days_expired", datediff("travel_date", "passport_expiry"))
        .select(
            "ticket_id",
            "passenger_id",
            "passport_expiry",
            "travel_date",
            "days_expired",
        )
    )


def duplicate_passenger_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group passenger records transitively linked by email or passport under their lowest id.

    Matching ignores surrounding spaces and ASCII case. Blank values never match.
    """
    return _find_duplicate_group_members(connect(spark, source)["passenger"])


def merge_duplicate_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each group of duplicate passengers into its lowest id, reassigning bookings and tickets.

    Nulls in the surviving record are filled from the lowest id in the group that has a value, and
    the other records are archived in ``merged_passengers``. A ticket that would duplicate or overlap
    a ticket of a lower passenger id is quarantined in ``clashing_tickets``, its bags go to
    ``clashing_baggage``, and its booking total is recomputed. Returns each merged record with its
    surviving id and the number of reservations and tickets it had.
    """
    db = connect(spark, source)
    id_mapping = _find_duplicate_group_members(db["passenger"]).selectExpr(
        "passenger_id", "group_id AS merged_into"
    )
    id_mapping = materialize(id_mapping)
    report = id_mapping.filter("passenger_id <> merged_into")
    for name in ("reservation", "ticket"):
        aggregates = {f"{name}s_moved": count("*")}
        report = with_child_aggregates(report, db[name], "passenger_id", **aggregates)

    def remap_passenger_ids(df: DataFrame) -> DataFrame:
        surviving_id = coalesce("merged_into", "passenger_id")
        joined = lookup(df, id_mapping, "passenger_id")
        return joined.withColumn("passenger_id", surviving_id).drop("merged_into")

    with discarding_intermediates(spark), db.commit():
        records = materialize(db["passenger"].join(id_mapping, "passenger_id"))
        conflicts = _find_conflicting_tickets(
            lookup(db["ticket"], id_mapping, "passenger_id", "inner")
        )
        quarantined_tickets = db.append(
            "clashing_tickets", db["ticket"].join(conflicts, "ticket_id")
        )
        db.append(
            "clashing_baggage", lookup(db["baggage"], conflicts, "ticket_id", "semi")
        )
        db.append("merged_passengers", records.filter("passenger_id <> merged_into"))
        unique_passengers = db["passenger"].join(id_mapping, "passenger_id", "anti")
        db.replace_all(
            {
                "passenger": unique_passengers.unionByName(
                    _build_surviving_records(records)
                ),
                "reservation": remap_passenger_ids(db["reservation"]),
                "ticket": remap_passenger_ids(
                    db["ticket"].join(conflicts, "ticket_id", "anti")
                ),
                "baggage": lookup(db["baggage"], conflicts, "ticket_id", "anti"),
            }
        )
        recompute_totals(db, quarantined_tickets)
    return report


def _build_surviving_records(records: DataFrame) -> DataFrame:
    first_non_null_values = (
        min_by(column, when(isnotnull(column), col("passenger_id"))).alias(column)
        for column in records.drop("merged_into").columns
    )
    return (
        records.groupBy("merged_into").agg(*first_non_null_values).drop("merged_into")
    )


def _find_conflicting_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets that conflict with a lower passenger id in their group, and the conflict type."""
    tickets = materialize(tickets)
    same_flight_tickets = find_duplicate_key_rows(
        tickets, ["merged_into", "flight_id"], "passenger_id"
    )
    intervals = to_intervals(
        tickets.filter(ACTIVE_TICKET), "merged_into", "passenger_id", *SCHEDULE_COLUMNS
    )
    with_min_id = lookup(
        intervals, find_min_overlapping_id(intervals), INTERVAL_COLUMNS, "inner"
    )
    duplicates = same_flight_tickets.filter("first_holder < passenger_id").selectExpr(
        "ticket_id", "'duplicate'"
    )
    overlaps = with_min_id.filter("lowest < id").selectExpr("ticket_id", "'overlap'")
    conflicts = duplicates.union(overlaps).toDF("ticket_id", "clash")
    return materialize(
        conflicts.groupBy("ticket_id").agg(F.min("clash").alias("clash"))
    )


def _find_duplicate_group_members(passengers: DataFrame) -> DataFrame:
    """Return every record that matches another, with its ``group_id`` and ``group_size``."""
    normalized = array(
        *(nullif(ascii_lower(trim(column)), lit("")) for column in IDENTIFIER_COLUMNS)
    )
    identifiers = passengers.select(
        "passenger_id", posexplode(normalized).alias("kind", "value")
    )
    # Link each record to the lowest id with the same value: one edge per record, not per pair.
    edges = find_duplicate_key_rows(identifiers, ["kind", "value"], "passenger_id")
    components = connected_components(
        edges.select("passenger_id", "first_holder").toDF("a", "b")
    )
    return components.toDF("passenger_id", "group_id", "group_size")
