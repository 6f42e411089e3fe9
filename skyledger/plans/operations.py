"""Operational reports on flights and routes: loads, revenue, punctuality and disruptions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_trunc,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    to_date,
    when,
)

from skyledger.functions.instants import MICROS_PER_MINUTE, elapsed_micros
from skyledger.functions.numbers import MONEY_TOTAL_TYPE
from skyledger.model.bookings import (
    ACTIVE_TICKET,
    ARRIVAL_AFTER_DEPARTURE,
    AS_OF,
    CANCELLED_FLIGHT,
    DELAY_THRESHOLD_MINUTES,
    OPERATING_FLIGHT,
    ROUTE_COLUMNS,
    SCHEDULE_COLUMNS,
)
from skyledger.operators.joins import lookup, with_child_aggregates
from skyledger.operators.ordered import min_after, with_window_scans
from skyledger.operators.periods import to_intervals, overlapping
from skyledger.operators.quantiles import exact_median
from skyledger.plans.airports import with_airport_column
from skyledger.sources.database import Database, Source, connect


def ticket_details(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalize tickets with booking, passenger, flight and bag data into ``ticket_details``."""
    db = connect(spark, source)
    code_columns = ("origin_code", "destination_code")
    flights = with_airport_column(
        db["flight"], db["airport"], "iata_code", code_columns, how="left"
    )
    flights = lookup(
        flights, db["aircraft"].select("aircraft_id", "model"), "aircraft_id"
    )
    flights = flights.withColumnRenamed("departure_time", "scheduled_departure")
    passengers = db["passenger"].withColumn(
        "passenger_name", concat("fname", lit(" "), "lname")
    )
    dimensions = {
        "reservation_id": (db["reservation"], ["reference_code"]),
        "passenger_id": (passengers, ["passenger_name", "nationality"]),
        "flight_id": (
            flights,
            ["flight_number", "scheduled_departure", *code_columns, "model"],
        ),
    }
    details = _get_tickets_with_bag_totals(db)
    output_columns = ["ticket_id", "cabin_class", "fare"]
    for join_key, (dimension, columns) in dimensions.items():
        details = lookup(details, dimension.select(join_key, *columns), join_key)
        output_columns += columns
    return db.replace(
        "ticket_details", details.select(*output_columns, "bags", "bag_weight_kg")
    )


def flight_loads(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's tickets sold, load factor, check-ins, bag totals and crew size."""
    db = connect(spark, source)
    capacities = db["aircraft"].select("aircraft_id", "seat_capacity")
    flights = with_child_aggregates(
        lookup(db["flight"], capacities, "aircraft_id"),
        _get_tickets_with_bag_totals(db).filter(ACTIVE_TICKET),
        "flight_id",
        tickets_sold=count("*"),
        tickets_checked_in=count_if("checked_in"),
        bags=F.sum("bags"),
        bag_weight_kg=_sum_weight("bag_weight_kg"),
    )
    flights = with_child_aggregates(
        flights, db["flight_crew"], "flight_id", crew_count=count_distinct("crew_id")
    )
    capacity = col("seat_capacity")
    return flights.select(
        "flight_id",
        "seat_capacity",
        "tickets_sold",
        "tickets_checked_in",
        when(capacity > 0, col("tickets_sold") / capacity).alias("load_factor"),
        "bags",
        "bag_weight_kg",
        "crew_count",
    )


def route_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate delays, cancellations, revenue and lost bags by directed route and month."""
    db = connect(spark, source)
    is_sold = expr(ACTIVE_TICKET)
    flights = with_child_aggregates(
        db["flight"].dropna(subset=[*ROUTE_COLUMNS, "departure_time"]),
        _get_tickets_with_bag_totals(db),
        "flight_id",
        tickets_sold=count_if(is_sold),
        revenue=F.sum(when(is_sold, col("fare"))),
        bags=F.sum("bags"),
        lost_bags=F.sum("lost_bags"),
    )
    return flights.groupBy(
        *ROUTE_COLUMNS, date_trunc("month", "departure_time").alias("month")
    ).agg(
        count("*").alias("flights"),
        count_if(col("flight_status") == "Delayed").alias("delayed_flights"),
        count_if(expr(CANCELLED_FLIGHT)).alias("cancelled_flights"),
        F.sum("tickets_sold").alias("tickets_sold"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        F.sum("bags").alias("bags"),
        F.sum("lost_bags").alias("lost_bags"),
    )


def punctuality_by_airport(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize actual departure delays in minutes per airport, and count flights marked Delayed."""
    db = connect(spark, source)
    departures = db["flight"].select(
        col("departure_airport_id").alias("airport_id"),
        elapsed_micros("departure_time", "actual_departure").alias("delay"),
        "flight_status",
    )
    departures = departures.dropna(subset=["airport_id", "delay"])
    airport_stats = departures.groupBy("airport_id").agg(
        count("*").alias("flights"),
        count_if(col("delay") > DELAY_THRESHOLD_MINUTES * MICROS_PER_MINUTE).alias(
            "late_flights"
        ),
        count_if(col("flight_status") == "Delayed").alias("marked_delayed"),
        avg("delay").alias("mean"),
        F.max("delay").alias("max"),
    )
    delay_columns = [
        (col(m) / MICROS_PER_MINUTE).alias(f"{m}_delay")
        for m in ("mean", "median", "max")
    ]
    return (
        airport_stats.join(
            exact_median(departures, ["airport_id"], "delay"), "airport_id"
        )
        .join(db["airport"], "airport_id", "semi")
        .select(
            "airport_id", "flights", "late_flights", "marked_delayed", *delay_columns
        )
    )


def rebook_cancelled_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Match each valid ticket on a cancelled flight to the next operating flight on its route."""
    db = connect(spark, source)
    flights = db["flight"].withColumn("cancelled", expr(CANCELLED_FLIGHT))
    # Cancelled flights sort last on departure time ties, so a replacement departs strictly later.
    candidate = when(~col("cancelled"), struct("departure_time", "flight_id"))
    timetable = with_window_scans(
        flights.dropna(subset=[*ROUTE_COLUMNS, "departure_time"]),
        ROUTE_COLUMNS,
        ["departure_time", "cancelled", "flight_id"],
        replacement=min_after(candidate),
    )
    replacements = timetable.filter("cancelled").select("flight_id", "replacement")
    cancelled_flights = (
        flights.filter("cancelled")
        .select("flight_id")
        .join(replacements, "flight_id", "left")
    )
    valid_tickets = db["ticket"].filter(col("ticket_status") == "Valid")
    return lookup(valid_tickets, cancelled_flights, "flight_id", "inner").select(
        "ticket_id",
        "flight_id",
        col("replacement.flight_id").alias("new_flight_id"),
        col("replacement.departure_time").alias("new_departure_time"),
    )


def flights_on_grounded_aircraft(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return upcoming flights whose aircraft is out of service or due for maintenance by departure.

    Each flight includes the tickets sold and revenue at risk.
    """
    db = connect(spark, source)
    upcoming_flights = (
        db["flight"].filter(OPERATING_FLIGHT).filter(col("departure_time") >= as_of)
    )
    status = col("aircraft_status")
    reason = when(
        col("next_maintenance_date") <= to_date("departure_time"), "due"
    ).when(status.isin("Maintenance", "Stored"), lower(status))
    output_columns = (
        "flight_id",
        "aircraft_id",
        "departure_time",
        "next_maintenance_date",
    )
    flights_with_aircraft = lookup(
        upcoming_flights, db["aircraft"], "aircraft_id", "inner"
    )
    flagged_flights = flights_with_aircraft.select(
        *output_columns, reason.alias("reason")
    )
    return with_child_aggregates(
        flagged_flights.filter(isnotnull("reason")),
        db["ticket"].filter(ACTIVE_TICKET),
        "flight_id",
        tickets_sold=count("*"),
        revenue=F.sum("fare").cast(MONEY_TOTAL_TYPE),
    )


def aircraft_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return operating flights that overlap another flight scheduled on the same aircraft."""
    db = connect(spark, source)
    flights = db["flight"].filter(OPERATING_FLIGHT).filter(ARRIVAL_AFTER_DEPARTURE)
    overlapping_flights = overlapping(
        to_intervals(flights, "aircraft_id", "flight_id", *SCHEDULE_COLUMNS)
    )
    return overlapping_flights.select("flight_id", "aircraft_id", *SCHEDULE_COLUMNS)


def shared_seats(spark: SparkSession, source: Source) -> DataFrame:
    """Return seats assigned to multiple active tickets on a flight; no constraint prevents this."""
    db = connect(spark, source)
    seated_tickets = (
        db["ticket"].filter(ACTIVE_TICKET).dropna(subset=["flight_id", "seat_number"])
    )
    seat_counts = seated_tickets.groupBy("flight_id", "seat_number").agg(
        count("*").alias("tickets"),
        count_if("checked_in").alias("tickets_checked_in"),
        F.min("ticket_id").alias("first_ticket_id"),
    )
    return seat_counts.filter("tickets > 1")


def _get_tickets_with_bag_totals(db: Database) -> DataFrame:
    """Return tickets with baggage aggregates. Spark prunes the aggregates a job doesn't use."""
    return with_child_aggregates(
        db["ticket"],
        db["baggage"],
        "ticket_id",
        bags=count("*"),
        bag_weight_kg=_sum_weight("weight_kg"),
        lost_bags=count_if(col("baggage_status") == "Lost"),
    )


def _sum_weight(column: str) -> Column:
    return F.sum(column).cast("decimal(15,2)")
