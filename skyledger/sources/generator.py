"""Generate valid synthetic tables of any size.

Every value is a deterministic function of the row id and the seed. Each table is therefore a single
parallel range scan with no shuffle, and its contents do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    char,
    col,
    concat,
    conv,
    date_add,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from skyledger.functions.choices import cyclic_element_at
from skyledger.functions.documents import build_json_object
from skyledger.functions.draws import bernoulli, uniform_amount
from skyledger.functions.instants import MICROS_PER_DAY, MICROS_PER_HOUR, add_micros
from skyledger.functions.text import format_code
from skyledger.model import bookings
from skyledger.model.table import Table
from skyledger.operators.columns import conform_to_schema

# The airports of the test network in id order: code, name, latitude, longitude, city, country.
AIRPORTS = (
    ("EVN", "Zvartnots International Airport", 40.1473, 44.3959, "Yerevan", "Armenia"),
    (
        "LAX",
        "Los Angeles International Airport",
        33.9416,
        -118.4085,
        "Los Angeles",
        "USA",
    ),
    (
        "JFK",
        "John F. Kennedy International Airport",
        40.6413,
        -73.7781,
        "New York",
        "USA",
    ),
    ("CDG", "Charles de Gaulle Airport", 49.0097, 2.5479, "Paris", "France"),
    ("LHR", "Heathrow Airport", 51.4700, -0.4543, "London", "United Kingdom"),
    ("FRA", "Frankfurt Airport", 50.0379, 8.5622, "Frankfurt", "Germany"),
    ("DXB", "Dubai International Airport", 25.2532, 55.3657, "Dubai", "UAE"),
    ("DOH", "Hamad International Airport", 25.2736, 51.6081, "Doha", "Qatar"),
    ("AMS", "Amsterdam Schiphol Airport", 52.3105, 4.7683, "Amsterdam", "Netherlands"),
    ("FCO", "Leonardo da Vinci Airport", 41.8003, 12.2389, "Rome", "Italy"),
)

# The aircraft models, crew roles and sales channels that generated rows cycle through.
MODELS = (
    "Airbus A320",
    "Airbus A321",
    "Airbus A350",
    "Boeing 737",
    "Boeing 777",
    "Boeing 787",
)
ROLES = ("Captain", "First Officer", "Cabin Crew", "Cabin Crew Lead")
CHANNELS = ("Website", "Mobile App", "Travel Agency")

# Fictional people. Their email addresses and phone numbers use reserved domains and ranges.
FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chen",
    "Dara",
    "Elif",
    "Farid",
    "Greta",
    "Hugo",
    "Imani",
    "Jonas",
)
LAST_NAMES = (
    "Abe",
    "Berg",
    "Costa",
    "Diallo",
    "Evans",
    "Fox",
    "Gupta",
    "Haas",
    "Ito",
    "Jensen",
)
NATIONALITIES = ("Brazilian", "Canadian", "Danish", "Indian", "Japanese", "Kenyan")

SCHEDULE_START = datetime(2025, 1, 1, tzinfo=UTC)
EARLIEST_BIRTH = date(1960, 1, 1)
CREW_PER_FLIGHT = 5

CrewDocuments = Literal["fields", "languages"]


@dataclass(frozen=True)
class Generator:
    """Generates the nine tables for ``size`` passengers, each with one booking and one ticket.

    ``crew_documents`` selects whether a crew member's JSON repeats their fields or lists languages.
    """

    spark: SparkSession
    size: int
    seed: int = 0
    as_of: datetime = bookings.AS_OF
    crew_documents: CrewDocuments = "fields"

    @property
    def aircraft_count(self) -> int:
        return -(-self.size // 4000)

    @property
    def flight_count(self) -> int:
        return -(-self.size // 24)

    @property
    def crew_count(self) -> int:
        return max(-(-self.size // 240), CREW_PER_FLIGHT)

    @property
    def bag_count(self) -> int:
        return self.size * 11 // 12

    def tables(self) -> dict[str, DataFrame]:
        """Return all nine tables. Codes too long for their column become ``X`` + the base-36 id."""
        tables = {
            table.name: getattr(self, table.name)() for table in bookings.BOOKINGS
        }
        code_columns = (
            (bookings.RESERVATION, "reference_code"),
            (bookings.FLIGHT, "flight_number"),
        )
        for table, name in code_columns:
            base36_code = concat(lit("X"), conv(col(table.id).cast("string"), 10, 36))
            within_max_length = length(name) <= table.field(name).max_length
            code = when(within_max_length, col(name)).otherwise(base36_code)
            tables[table.name] = tables[table.name].withColumn(name, code)
        return tables

    def airport(self) -> DataFrame:
        rows = array(
            *(struct(*map(lit, (n, *row))) for n, row in enumerate(AIRPORTS, 1))
        )
        airports_df = self.spark.tvf.inline(rows).toDF(*bookings.AIRPORT.columns)
        return conform_to_schema(airports_df, bookings.AIRPORT, lit(self.as_of))

    def aircraft(self) -> DataFrame:
        i = col("id")
        return self._numbered_rows(
            bookings.AIRCRAFT,
            self.aircraft_count,
            registration_no=format_code("No-", i, 4),
            model=cyclic_element_at(MODELS, i),
            seat_capacity=150 + i % 250,
            manufacture_year=2005 + i % 20,
            last_maintenance_date=_add_days(self.as_of.date(), -(i % 180)),
            next_maintenance_date=_add_days(self.as_of.date(), 180 + i % 180),
        )

    def passenger(self) -> DataFrame:
        i = col("id")
        return self._numbered_rows(
            bookings.PASSENGER,
            self.size,
            fname=cyclic_element_at(FIRST_NAMES, i),
            lname=cyclic_element_at(LAST_NAMES, expr("id div 10")),
            email=format_code("traveller", i, suffix="@example.com"),
            phone_number=format_code("+999 1", i, 8),
            passport_no=format_code("P", i, 8),
            passport_expiry=_add_days(self.as_of.date(), i % 3000),
            date_of_birth=_add_days(EARLIEST_BIRTH, i % 18000),
            nationality=cyclic_element_at(NATIONALITIES, i),
        )

    def crew(self) -> DataFrame:
        i = col("id")
        crew_df = self._numbered_rows(
            bookings.CREW,
            self.crew_count,
            full_name=format_code("Crew Member ", i),
            crew_role=cyclic_element_at(ROLES, i),
            license_no=format_code("LIC", i, 6),
            airport_id=1 + i % len(AIRPORTS),
            phone_number=format_code("+999 2", i, 8),
            email=format_code("crew", i, suffix="@example.org"),
        )
        json_documents = {
            "fields": build_json_object(*bookings.CREW_DOCUMENT_FIELDS),
            "languages": build_json_object(
                lit(["English", "Armenian"]).alias("languages")
            ),
        }
        return crew_df.withColumn("crew_data", json_documents[self.crew_documents])

    def reservation(self) -> DataFrame:
        i = col("id")
        return self._numbered_rows(
            bookings.RESERVATION,
            self.size,
            passenger_id=i,
            reference_code=format_code("R", i, 7),
            reservation_timestamp=add_micros(
                lit(self.as_of), -(i % 365) * MICROS_PER_DAY
            ),
            total_price=uniform_amount(i, self.seed, "price", 80, 1280),
            channel=cyclic_element_at(CHANNELS, i),
            reservation_status=cyclic_element_at(bookings.RESERVATION_STATUSES, i),
        )

    def flight(self) -> DataFrame:
        i = col("id")
        return self._numbered_rows(
            bookings.FLIGHT,
            self.flight_count,
            flight_number=format_code("FL", i, 5),
            aircraft_id=1 + i % self.aircraft_count,
            departure_airport_id=1 + i % len(AIRPORTS),
            arrival_airport_id=1 + (i + 3) % len(AIRPORTS),
            **_build_schedule_columns(i),
        )

    def ticket(self) -> DataFrame:
        """Generate tickets, assigned to flights round-robin. Times derive from the flight id."""
        i = col("id")
        flight_id = 1 + i % self.flight_count
        return self._numbered_rows(
            bookings.TICKET,
            self.size,
            reservation_id=i,
            passenger_id=i,
            flight_id=flight_id,
            seat_number=concat((1 + i % 40).cast("string"), char(ord("A") + i % 6)),
            cabin_class=cyclic_element_at(bookings.CABINS, i),
            fare=uniform_amount(i, self.seed, "fare", 100, 1000),
            checked_in=i % 2 == 0,
            **_build_schedule_columns(flight_id),
        )

    def baggage(self) -> DataFrame:
        i = col("id")
        return self._numbered_rows(
            bookings.BAGGAGE, self.bag_count, ticket_id=i, **self.bag_of(i)
        )

    def bag_of(self, ticket_id: Column) -> dict[str, Column]:
        """Return the baggage columns for a ticket, all null if it has no bag."""
        statuses = [status for status in bookings.BAGGAGE_STATUSES if status != "Lost"]
        columns = {
            "tag_number": format_code("BG", ticket_id, 10),
            "weight_kg": uniform_amount(ticket_id, self.seed, "weight", 5, 33).cast(
                "decimal(5,2)"
            ),
            "is_oversized": bernoulli(ticket_id, self.seed, "oversized", 0.1),
            "baggage_status": cyclic_element_at(statuses, ticket_id),
        }
        return {
            name: when(ticket_id <= self.bag_count, value)
            for name, value in columns.items()
        }

    def flight_crew(self) -> DataFrame:
        return self.with_crew(self.flight()).select(*bookings.FLIGHT_CREW.columns)

    def with_crew(self, flights_df: DataFrame) -> DataFrame:
        """Explode each flight into one row per ``crew_id``. Ids are consecutive and wrap around."""
        flight_id = col("flight_id")
        crew_ids = [
            1 + (flight_id + offset) % self.crew_count
            for offset in range(1, CREW_PER_FLIGHT + 1)
        ]
        return flights_df.withColumn("crew_id", explode(array(*crew_ids)))

    def _numbered_rows(self, table: Table, count: int, **columns: Column) -> DataFrame:
        """Generate rows 1 to ``count``. ``columns`` may reference ``id``; the rest get defaults."""
        df = self.spark.range(1, count + 1).withColumns(
            {table.id: col("id"), **columns}
        )
        return conform_to_schema(df, table, now=lit(self.as_of))


def _build_schedule_columns(flight_id: Column) -> dict[str, Column]:
    """Return departure and arrival times for hourly flights that last two to nine hours."""
    departure = add_micros(lit(SCHEDULE_START), flight_id * MICROS_PER_HOUR)
    arrival = add_micros(departure, (2 + flight_id % 8) * MICROS_PER_HOUR)
    return {"departure_time": departure, "arrival_time": arrival}


def _add_days(start_date: date, days: Column) -> Column:
    return date_add(lit(start_date), days.cast("int"))
