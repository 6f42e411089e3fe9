"""Jobs for crew rosters and crew JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, least, timestamp_micros

from skyledger.functions.documents import build_json_object, filter_json_contains
from skyledger.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR
from skyledger.model.bookings import (
    ARRIVAL_AFTER_DEPARTURE,
    CREW_DOCUMENT_FIELDS,
    OPERATING_FLIGHT,
    SCHEDULE_COLUMNS,
)
from skyledger.operators.joins import lookup, with_child_aggregates
from skyledger.operators.ordered import with_window_scans, sum_before
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    to_intervals,
    find_overlapping_pairs,
)
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import materialize

# Maps each output count column to a crew role that every flight requires.
REQUIRED_ROLES = {
    "captains": "Captain",
    "first_officers": "First Officer",
    "cabin_leads": "Cabin Crew Lead",
    "cabin_crew": "Cabin Crew",
}

# Matches a level 2 rating and a grade 1 medical certificate whose ``limits`` is explicitly null.
QUALIFIED_CREW_PATTERN = {
    "ratings": [{"level": 2}],
    "medical": {"grade": 1, "limits": None},
}


def crew_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping flights assigned to the same crew member, with their overlap."""
    return find_overlapping_pairs(get_duty_intervals(connect(spark, source))).select(
        col("owner").alias("crew_id"),
        col("low_id").alias("flight_a"),
        col("high_id").alias("flight_b"),
        timestamp_micros("opens").alias("overlap_start"),
        timestamp_micros("closes").alias("overlap_end"),
    )


def crew_rolling_hours(
    spark: SparkSession, source: Source, *, days: int = 28
) -> DataFrame:
    """Compute each crew member's rolling flight count and hours as of each assigned departure.

    A flight enters the window at departure and expires ``days`` later, so a running sum over these
    events gives the window totals. The cost is independent of the number of flights in a window.
    """
    duties = get_duty_intervals(connect(spark, source))
    # ``phase`` orders events with the same timestamp: expirations, then departures, then reads.
    events = duties.withColumn(
        "expires", col("opens") + days * MICROS_PER_DAY
    ).selectExpr(
        "owner",
        "id",
        "CAST(closes - opens AS decimal(19,0)) AS duration",
        "stack(3, expires, 0, -1, opens, 1, 1, opens, 2, 0) AS (instant, phase, sign)",
    )
    running_totals = with_window_scans(
        events,
        ["owner"],
        ["instant", "phase", "id"],
        flights=sum_before(col("sign")),
        flown=sum_before(col("sign") * col("duration")),
    )
    return running_totals.filter("sign = 0").select(
        col("owner").alias("crew_id"),
        col("id").alias("flight_id"),
        timestamp_micros("instant").alias("departure_time"),
        col("flights").alias(f"flights_{days}d"),
        (col("flown").cast("double") / MICROS_PER_HOUR).alias(f"hours_{days}d"),
    )


def flights_missing_crew(spark: SparkSession, source: Source) -> DataFrame:
    """Return operating flights that lack any of the four required roles, with a count per role."""
    db = connect(spark, source)
    roles = db["crew"].select("crew_id", "crew_role")
    role_counts = with_child_aggregates(
        db["flight"].filter(OPERATING_FLIGHT).select("flight_id"),
        lookup(db["flight_crew"].distinct(), roles, "crew_id", "inner"),
        "flight_id",
        **{
            name: count_if(col("crew_role") == role)
            for name, role in REQUIRED_ROLES.items()
        },
    )
    return role_counts.filter(least(*REQUIRED_ROLES) == 0)


def build_crew_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each crew member's JSON document from the row's columns."""
    db = connect(spark, source)
    crew = db["crew"].withColumn("crew_data", build_json_object(*CREW_DOCUMENT_FIELDS))
    return db.replace("crew", crew).select("crew_id", "crew_data")


def search_crew_documents(
    spark: SparkSession, source: Source, *, pattern: object = QUALIFIED_CREW_PATTERN
) -> DataFrame:
    """Return crew whose JSON document contains the nested ``pattern``, without type coercion."""
    crew = connect(spark, source)["crew"]
    return filter_json_contains(crew, "crew_data", pattern).select(
        "crew_id", "full_name"
    )


def get_duty_intervals(db: Database) -> DataFrame:
    """Return an interval per distinct operating flight assignment, with the crew id as ``owner``."""
    flights = db["flight"].filter(OPERATING_FLIGHT).filter(ARRIVAL_AFTER_DEPARTURE)
    schedule = flights.select("flight_id", *SCHEDULE_COLUMNS)
    duties = lookup(db["flight_crew"].distinct(), schedule, "flight_id", "inner")
    return materialize(
        to_intervals(duties, "crew_id", "flight_id", *SCHEDULE_COLUMNS).select(
            *INTERVAL_COLUMNS, "id"
        )
    )
