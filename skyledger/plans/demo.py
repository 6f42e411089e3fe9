"""End-to-end demo: generate test data, apply the change script and publish the reports."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from skyledger.model.bookings import ROUTE_COLUMNS, SCHEDULE_COLUMNS
from skyledger.plans.change_script import run_change_script
from skyledger.plans.publishing import publish_reports
from skyledger.plans.seeding import resolve_size
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.generator import CrewDocuments, Generator

# Long-haul flights inserted by the demo: flight number, aircraft, origin, destination,
# scheduled departure and arrival in UTC, and status.
LONG_FLIGHTS = (
    ("LONG001", 1, 1, 2, "2025-06-01 08:00:00", "2025-06-01 18:30:00", "Arrived"),
    ("LONG002", 2, 2, 4, "2025-06-02 10:00:00", "2025-06-02 21:45:00", "Scheduled"),
    ("LONG003", 3, 3, 5, "2025-06-03 06:30:00", "2025-06-03 17:15:00", "Arrived"),
    ("LONG004", 4, 4, 7, "2025-06-04 14:00:00", "2025-06-05 01:30:00", "Scheduled"),
    ("LONG005", 5, 5, 9, "2025-06-05 09:00:00", "2025-06-05 19:20:00", "Arrived"),
    ("LONG006", 6, 6, 3, "2025-06-06 12:00:00", "2025-06-06 22:45:00", "Delayed"),
    ("LONG007", 7, 7, 10, "2025-06-07 07:30:00", "2025-06-07 18:15:00", "Arrived"),
    ("LONG008", 8, 8, 1, "2025-06-08 16:00:00", "2025-06-09 03:30:00", "Scheduled"),
    ("LONG009", 9, 9, 6, "2025-06-09 11:00:00", "2025-06-09 22:20:00", "Arrived"),
    ("LONG010", 10, 10, 2, "2025-06-10 05:00:00", "2025-06-10 15:30:00", "Scheduled"),
)
# Actual departure and arrival times of the flights with status Arrived.
ACTUAL_TIMES = {
    "LONG001": ("2025-06-01 08:10:00", "2025-06-01 18:40:00"),
    "LONG003": ("2025-06-03 06:45:00", "2025-06-03 17:30:00"),
    "LONG005": ("2025-06-05 09:05:00", "2025-06-05 19:35:00"),
    "LONG007": ("2025-06-07 08:00:00", "2025-06-07 18:40:00"),
    "LONG009": ("2025-06-09 11:20:00", "2025-06-09 22:45:00"),
}


def seed_change_and_report(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    size: int | None = None,
    seed: int = 0,
    crew_documents: CrewDocuments = "languages",
) -> DataFrame:
    """Seed a test database, run the change script on it and publish the twelve reports.

    All output is written to the ``target`` store, by default the ``demo`` folder in the source's
    store, and an interrupted run resumes from there. ``size`` defaults to the source's ticket
    count. Returns the size of each published report.
    """
    db = connect(spark, source)
    generator = Generator(
        spark, resolve_size(db, size), seed, crew_documents=crew_documents
    )
    demo_db = Database(spark, store=target or f"{db.store}/demo")
    if not demo_db.is_done("seed"):
        with demo_db.commit("seed"):
            demo_db.replace_all(generator.tables())
    run_change_script(spark, demo_db, seed=seed, log=_build_demo_log(generator))
    return publish_reports(spark, demo_db)


def _build_demo_log(generator: Generator) -> DataFrame:
    statements = [
        struct(
            lit(log_id).cast("bigint"), lit(table), lit(json.dumps(row, default=str))
        )
        for log_id, (table, row) in enumerate(
            _generate_demo_inserts(generator), start=1
        )
    ]
    log = generator.spark.tvf.inline(array(*statements)).toDF(
        "log_id", "target_table", "payload"
    )
    return log.withColumns({"logged_at": lit(generator.as_of), "verb": lit("insert")})


def _generate_demo_inserts(generator: Generator) -> Iterator[tuple[str, dict]]:
    """Yield ``(table, row)`` pairs for the demo's statement log.

    These are a maintenance update for the first aircraft, an existing passenger, and one long-haul
    flight from each airport.
    """
    today = generator.as_of.date()
    aircraft_update = {
        "registration_no": "No-0001",
        "model": "Airbus A321",
        "seat_capacity": 220,
        "aircraft_status": "Maintenance",
        "last_maintenance_date": today,
        "next_maintenance_date": today + timedelta(days=180),
    }
    yield "aircraft", aircraft_update
    existing_passenger = {
        "fname": "Bruno",
        "lname": "Abe",
        "email": "traveller1@example.com",
        "passport_no": "RENEWED1",
        "passport_expiry": today + timedelta(days=3650),
        "date_of_birth": "1960-01-02",
        "nationality": "Canadian",
    }
    yield "passenger", existing_passenger
    columns = (
        "flight_number",
        "aircraft_id",
        *ROUTE_COLUMNS,
        *SCHEDULE_COLUMNS,
        "flight_status",
    )
    for values in LONG_FLIGHTS:
        flight = dict(zip(columns, values))
        flight.update(
            zip(("actual_departure", "actual_arrival"), ACTUAL_TIMES.get(values[0], ()))
        )
        # Cap the id, because a small database has fewer than ten aircraft.
        flight["aircraft_id"] = min(flight["aircraft_id"], generator.aircraft_count)
        yield "flight", flight
