"""Generate synthetic data for load tests.

``size`` is the number of passengers to generate. It defaults to the number of tickets in the
source, so that the test data matches the scale of the real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from skyledger.model.bookings import ROUTE_COLUMNS, SCHEDULE_COLUMNS
from skyledger.operators.joins import union_all
from skyledger.operators.measures import compute_table_stats
from skyledger.operators.violations import count_bad_rows, violations
from skyledger.session import map_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.generator import CrewDocuments, Generator
from skyledger.sources.scratch import materialize


def seed_passengers(
    spark: SparkSession, source: Source, *, size: int | None = None
) -> DataFrame:
    """Generate valid passengers with unique emails and passports."""
    return Generator(spark, resolve_size(connect(spark, source), size)).passenger()


def seed_aircraft(
    spark: SparkSession, source: Source, *, size: int | None = None
) -> DataFrame:
    """Generate one aircraft per 4,000 passengers, across six models, none due for maintenance."""
    return Generator(spark, resolve_size(connect(spark, source), size)).aircraft()


def seed_crew(
    spark: SparkSession,
    source: Source,
    *,
    size: int | None = None,
    crew_documents: CrewDocuments = "fields",
) -> DataFrame:
    """Generate one crew member per 240 passengers, across four roles, each with a JSON document."""
    size = resolve_size(connect(spark, source), size)
    return Generator(spark, size, crew_documents=crew_documents).crew()


def seed_reservations(
    spark: SparkSession, source: Source, *, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate one booking per passenger, spread over the past year, with random prices."""
    return Generator(
        spark, resolve_size(connect(spark, source), size), seed
    ).reservation()


def seed_tickets_and_bags(
    spark: SparkSession, source: Source, *, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate tickets with seats, cabins and random fares; 11 out of 12 include a bag."""
    generator = Generator(spark, resolve_size(connect(spark, source), size), seed)
    tickets = generator.ticket().drop(
        "reservation_id", "passenger_id", *SCHEDULE_COLUMNS
    )
    return tickets.withColumns(generator.bag_of(col("ticket_id")))


def seed_flight_schedule(
    spark: SparkSession, source: Source, *, size: int | None = None
) -> DataFrame:
    """Generate an hourly schedule, with one row for each of a flight's five crew members."""
    generator = Generator(spark, resolve_size(connect(spark, source), size))
    return generator.with_crew(generator.flight()).select(
        "flight_id",
        "crew_id",
        "flight_number",
        "aircraft_id",
        *ROUTE_COLUMNS,
        *SCHEDULE_COLUMNS,
        "flight_status",
    )


def seed_database(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    size: int | None = None,
    seed: int = 0,
    crew_documents: CrewDocuments = "fields",
) -> DataFrame:
    """Write a complete test database and return total and invalid row counts per table.

    The data is written to a separate store and never overwrites the source tables. ``target``
    defaults to the ``seeded`` directory in the source's store.
    """
    db = connect(spark, source)
    generator = Generator(
        spark, resolve_size(db, size), seed, crew_documents=crew_documents
    )
    target_db = Database(spark, store=target or f"{db.store}/seeded")
    target_db.replace_all(generator.tables())
    violation_dfs = map_concurrently(
        spark, lambda table: materialize(violations(target_db, table)), target_db.model
    )
    bad_row_counts = count_bad_rows(union_all(violation_dfs), "table_name")
    report = compute_table_stats(target_db).join(bad_row_counts, "table_name", "left")
    return report.withColumn("violations", zeroifnull("bad_rows")).drop("bad_rows")


def resolve_size(db: Database, size: int | None) -> int:
    """Return ``size`` if given, otherwise the number of tickets in ``db``."""
    return db["ticket"].count() if size is None else size
