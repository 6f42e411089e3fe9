"""The twelve standard reports.

Reports that group by a foreign key aggregate before joining. The join then shuffles only one row
per key, so hot keys such as a hub airport or a placeholder passenger cause no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    date_trunc,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    nullifzero,
    pmod,
)

from skyledger.functions.documents import filter_json_contains
from skyledger.functions.instants import elapsed_micros, micros_to_seconds
from skyledger.functions.numbers import MONEY_TOTAL_TYPE, exact_mean
from skyledger.model.bookings import ACTIVE_TICKET, ROUTE_COLUMNS, SCHEDULE_COLUMNS
from skyledger.plans.airports import with_airport_column
from skyledger.sources.database import Source, connect


def fare_by_cabin(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean fare and ticket count per cabin, including refunds, highest fare first."""
    db = connect(spark, source)
    return (
        db["ticket"]
        .groupBy("cabin_class")
        .agg(
            exact_mean("fare", 10, 2).alias("average_fare"),
            F.count("*").alias("number_of_tickets"),
        )
        .orderBy(desc_nulls_first("average_fare"))
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking count and revenue per UTC month, including cancellations, oldest first."""
    db = connect(spark, source)
    return (
        db["reservation"]
        .groupBy(date_trunc("month", "reservation_timestamp").alias("month"))
        .agg(
            F.count("*").alias("reservations"),
            F.sum("total_price").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .orderBy(asc_nulls_last("month"))
    )


def delays_by_airport(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures with status Delayed per airport name, in descending order."""
    db = connect(spark, source)
    delayed = db["flight"].filter(col("flight_status") == "Delayed")
    return (
        delayed.groupBy(col("departure_airport_id").alias("airport_id"))
        .count()
        .join(db["airport"], "airport_id")
        .groupBy("airport_name")
        .agg(F.sum("count").alias("delayed_flights"))
        .orderBy(desc("delayed_flights"))
    )


def lost_bags_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Count lost bags per departure and arrival city pair, in descending order."""
    db = connect(spark, source)
    lost_bags = db["baggage"].filter(col("baggage_status") == "Lost")
    total_lost = F.sum("lost_bags").alias("lost_bags")
    per_ticket = lost_bags.groupBy("ticket_id").agg(F.count("*").alias("lost_bags"))
    per_flight = (
        per_ticket.join(db["ticket"], "ticket_id").groupBy("flight_id").agg(total_lost)
    )
    per_route = (
        per_flight.join(db["flight"], "flight_id")
        .groupBy(*ROUTE_COLUMNS)
        .agg(total_lost)
    )
    return (
        with_airport_column(per_route, db["airport"], "city", ("departure", "arrival"))
        .groupBy("departure", "arrival")
        .agg(total_lost)
        .orderBy(desc("lost_bags"))
    )


def top_flights_by_revenue(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top flights by non-refunded ticket revenue, breaking ties by lowest id."""
    db = connect(spark, source)
    sales = (
        db["ticket"]
        .filter(ACTIVE_TICKET)
        .groupBy("flight_id")
        .agg(F.count("*").alias("tickets_sold"), F.sum("fare").alias("total_revenue"))
    )
    city_columns = ("departure_city", "arrival_city")
    return (
        with_airport_column(
            sales.join(db["flight"], "flight_id"), db["airport"], "city", city_columns
        )
        .select(
            "flight_id", "flight_number", *city_columns, "tickets_sold", "total_revenue"
        )
        .orderBy(desc_nulls_last("total_revenue"), "flight_id")
        .limit(top)
    )


def flights_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count flights per status, in descending order."""
    db = connect(spark, source)
    return (
        db["flight"]
        .groupBy("flight_status")
        .agg(F.count("*").alias("number_of_flights"))
        .orderBy(desc("number_of_flights"))
    )


def bag_weight_by_cabin(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean bag weight and bag count per cabin, heaviest first."""
    db = connect(spark, source)
    return (
        db["baggage"]
        .join(db["ticket"], "ticket_id")
        .groupBy("cabin_class")
        .agg(
            exact_mean("weight_kg", 7, 4).alias("average_baggage_weight"),
            F.count("*").alias("baggage_count"),
        )
        .orderBy(desc_nulls_first("average_baggage_weight"))
    )


def top_cancelling_passengers(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """Return the passengers with the most cancelled bookings, breaking ties by lowest id."""
    db = connect(spark, source)
    return (
        db["reservation"]
        .filter(col("reservation_status") == "Cancelled")
        .groupBy("passenger_id")
        .agg(F.count("*").alias("cancelled_bookings"))
        .join(db["passenger"], "passenger_id")
        .select("passenger_id", "fname", "lname", "cancelled_bookings")
        .orderBy(desc("cancelled_bookings"), "passenger_id")
        .limit(top)
    )


def flights_longer_than_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights whose scheduled duration exceeds the overall mean, longest first."""
    db = connect(spark, source)
    flights = db["flight"].withColumn("duration", elapsed_micros(*SCHEDULE_COLUMNS))
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    total = F.sum(col("duration").cast("decimal(28,0)"))
    count = nullifzero(F.count("duration"))
    mean = flights.agg(call_function("div", total - pmod(total, count), count)).scalar()
    code_columns = ("departure_airport", "arrival_airport")
    long_flights = flights.filter(col("duration") > mean)
    return (
        with_airport_column(long_flights, db["airport"], "iata_code", code_columns)
        # Sorting by id as well spreads flights of equal duration across tasks to avoid skew.
        .orderBy(desc("duration"), "flight_id")
        .withColumn("duration_seconds", micros_to_seconds(col("duration")))
        .select("flight_id", "flight_number", *code_columns, "duration_seconds")
    )


def maintenance_by_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return aircraft count and next maintenance date per model and status, earliest first."""
    db = connect(spark, source)
    return (
        db["aircraft"]
        .groupBy("model", "aircraft_status")
        .agg(
            F.count("*").alias("aircraft_count"),
            F.min("next_maintenance_date").alias("next_required_maintenance"),
        )
        .orderBy(asc_nulls_last("next_required_maintenance"))
    )


def arrivals_by_airport(spark: SparkSession, source: Source) -> DataFrame:
    """Count incoming flights of any status per airport, in descending order."""
    db = connect(spark, source)
    return (
        db["flight"]
        .groupBy(col("arrival_airport_id").alias("airport_id"))
        .agg(F.count("*").alias("incoming_flights"))
        .join(db["airport"], "airport_id")
        .select("airport_id", "airport_name", "city", "country", "incoming_flights")
        .orderBy(desc("incoming_flights"))
    )


def crew_by_language(
    spark: SparkSession, source: Source, *, language: str = "Armenian"
) -> DataFrame:
    """Return crew members whose ``crew_data`` JSON lists ``language``."""
    db = connect(spark, source)
    matching_crew = filter_json_contains(
        db["crew"], "crew_data", {"languages": [language]}
    )
    return matching_crew.select("crew_id", "full_name", "crew_role", "crew_data")


STANDARD_REPORTS = (
    fare_by_cabin,
    monthly_revenue,
    delays_by_airport,
    lost_bags_by_route,
    top_flights_by_revenue,
    flights_by_status,
    bag_weight_by_cabin,
    top_cancelling_passengers,
    flights_longer_than_average,
    maintenance_by_model,
    arrivals_by_airport,
    crew_by_language,
)
