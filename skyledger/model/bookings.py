"""Schemas and integrity rules for the nine booking tables."""

from datetime import UTC, datetime

from skyledger.model.rules import (
    NoOverlap,
    RowRule,
    UniqueKey,
    email_format_rule,
    range_rule,
    allowed_values_rule,
    foreign_key_rule,
    unique,
)
from skyledger.model.table import NOW, DerivedColumn, Field, Model, define_table

# Snapshot time of the extracts. Jobs that need the current time take it as a parameter with this
# default, so that reruns are deterministic.
AS_OF = datetime(2025, 7, 1, tzinfo=UTC)
# Low-value cancelled bookings are retained for two calendar years.
RETENTION_CUTOFF = AS_OF.replace(year=AS_OF.year - 2)

# Allowed values for the status, role and cabin columns.
AIRCRAFT_STATUSES = ("Active", "Maintenance", "Stored")
CREW_ROLES = ("Captain", "First Officer", "Cabin Crew Lead", "Cabin Crew")
RESERVATION_STATUSES = ("Confirmed", "Pending", "Cancelled")
FLIGHT_STATUSES = ("Scheduled", "Delayed", "Departed", "Arrived", "Cancelled")
CABINS = ("Economy", "Business", "First")
TICKET_STATUSES = ("Valid", "Used", "Refunded")
BAGGAGE_STATUSES = ("Checked-In", "Loaded", "Transited", "Claimed", "Lost")

# A ticket with a null status is not active, but a flight with a null status counts as operating.
ACTIVE_TICKET = "ticket_status <> 'Refunded'"
CANCELLED_FLIGHT = "flight_status <=> 'Cancelled'"
OPERATING_FLIGHT = f"NOT ({CANCELLED_FLIGHT})"
ARRIVAL_AFTER_DEPARTURE = "arrival_time > departure_time"

# A flight counts as delayed if it departs more than this many minutes after its scheduled time.
DELAY_THRESHOLD_MINUTES = 15

ROUTE_COLUMNS = ("departure_airport_id", "arrival_airport_id")
SCHEDULE_COLUMNS = ("departure_time", "arrival_time")

TICKET_OVERLAP = NoOverlap(
    "passenger_overlap", "passenger_id", *SCHEDULE_COLUMNS, among=ACTIVE_TICKET
)

AIRPORT = define_table(
    "airport",
    [
        Field("airport_id", "bigint"),
        Field("iata_code", "string", 3, required=True),
        Field("airport_name", "string", 100, required=True),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
        Field("city", "string", 100, required=True),
        Field("country", "string", 100, required=True),
    ],
    [
        UniqueKey("iata_code", ("rtrim(iata_code)",)),
        range_rule("latitude", "BETWEEN -90 AND 90"),
        range_rule("longitude", "BETWEEN -180 AND 180"),
    ],
)

AIRCRAFT = define_table(
    "aircraft",
    [
        Field("aircraft_id", "bigint"),
        Field("registration_no", "string", 20, required=True),
        Field("model", "string", 50, required=True),
        Field("seat_capacity", "int", required=True),
        Field("manufacture_year", "int"),
        Field("aircraft_status", "string", 20, default="Active"),
        Field("last_maintenance_date", "date"),
        Field("next_maintenance_date", "date"),
    ],
    [
        unique("registration_no"),
        range_rule("seat_capacity", "> 0"),
        range_rule("manufacture_year", ">= 1900"),
        allowed_values_rule("aircraft_status", AIRCRAFT_STATUSES),
        RowRule("maintenance_dates", "next_maintenance_date >= last_maintenance_date"),
    ],
)

PASSENGER = define_table(
    "passenger",
    [
        Field("passenger_id", "bigint"),
        Field("fname", "string", 100, required=True),
        Field("lname", "string", 100, required=True),
        Field("email", "string", 100, required=True),
        Field("phone_number", "string", 30),
        Field("passport_no", "string", 30, required=True),
        Field("passport_expiry", "date", required=True),
        Field("date_of_birth", "date", required=True),
        Field("nationality", "string", 100, required=True),
    ],
    [unique("email"), unique("passport_no"), email_format_rule("email")],
)

CREW = define_table(
    "crew",
    [
        Field("crew_id", "bigint"),
        Field("full_name", "string", 100, required=True),
        Field("crew_role", "string", 30, required=True),
        Field("license_no", "string", 50),
        Field("airport_id", "bigint"),
        Field("phone_number", "string", 30),
        Field("email", "string", 100),
        Field("crew_data", "string"),
    ],
    [
        unique("license_no"),
        unique("email"),
        foreign_key_rule("airport_id", "airport"),
        allowed_values_rule("crew_role", CREW_ROLES),
    ],
)

# Columns included in each crew member's generated JSON document.
CREW_DOCUMENT_FIELDS = tuple(column for column in CREW.columns if column != "crew_data")

RESERVATION = define_table(
    "reservation",
    [
        Field("reservation_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("reference_code", "string", 10, required=True),
        Field("reservation_timestamp", "timestamp", default=NOW),
        Field("total_price", "decimal(10,2)", required=True),
        Field("channel", "string", 20),
        Field("reservation_status", "string", 20, default="Confirmed"),
    ],
    [
        unique("reference_code"),
        foreign_key_rule("passenger_id", "passenger"),
        range_rule("total_price", ">= 0"),
        allowed_values_rule("reservation_status", RESERVATION_STATUSES),
    ],
)

FLIGHT = define_table(
    "flight",
    [
        Field("flight_id", "bigint"),
        Field("flight_number", "string", 10, required=True),
        Field("aircraft_id", "bigint"),
        Field("departure_airport_id", "bigint"),
        Field("arrival_airport_id", "bigint"),
        Field("departure_time", "timestamp", required=True),
        Field("arrival_time", "timestamp", required=True),
        Field("actual_departure", "timestamp"),
        Field("actual_arrival", "timestamp"),
        Field("flight_status", "string", 20, default="Scheduled"),
    ],
    [
        foreign_key_rule("aircraft_id", "aircraft"),
        foreign_key_rule("departure_airport_id", "airport"),
        foreign_key_rule("arrival_airport_id", "airport"),
        RowRule("flight_route", "departure_airport_id <> arrival_airport_id"),
        RowRule("flight_times", ARRIVAL_AFTER_DEPARTURE),
        allowed_values_rule("flight_status", FLIGHT_STATUSES),
    ],
    derived=[DerivedColumn("flight_duration", "arrival_time - departure_time")],
)

TICKET = define_table(
    "ticket",
    [
        Field("ticket_id", "bigint"),
        Field("reservation_id", "bigint"),
        Field("passenger_id", "bigint"),
        Field("flight_id", "bigint"),
        Field("seat_number", "string", 10, required=True),
        Field("cabin_class", "string", 20, required=True),
        Field("fare", "decimal(10,2)", required=True),
        Field("ticket_status", "string", 20, default="Valid"),
        Field("checked_in", "boolean", default=False),
        Field("departure_time", "timestamp"),
        Field("arrival_time", "timestamp"),
    ],
    [
        UniqueKey("passenger_flight", ("passenger_id", "flight_id")),
        foreign_key_rule("reservation_id", "reservation", cascades=True),
        foreign_key_rule("passenger_id", "passenger"),
        foreign_key_rule("flight_id", "flight"),
        range_rule("fare", ">= 0"),
        allowed_values_rule("cabin_class", CABINS),
        allowed_values_rule("ticket_status", TICKET_STATUSES),
        TICKET_OVERLAP,
    ],
)

BAGGAGE = define_table(
    "baggage",
    [
        Field("baggage_id", "bigint"),
        Field("ticket_id", "bigint"),
        Field("tag_number", "string", 20, required=True),
        Field("weight_kg", "decimal(5,2)", required=True),
        Field("is_oversized", "boolean"),
        Field("baggage_status", "string", 20, default="Checked-In"),
        Field("checked_in_time", "timestamp", default=NOW),
    ],
    [
        unique("tag_number"),
        foreign_key_rule("ticket_id", "ticket", cascades=True),
        range_rule("weight_kg", "> 0"),
        allowed_values_rule("baggage_status", BAGGAGE_STATUSES),
    ],
)

FLIGHT_CREW = define_table(
    "flight_crew",
    [
        Field("flight_id", "bigint", required=True),
        Field("crew_id", "bigint", required=True),
    ],
    [
        foreign_key_rule("flight_id", "flight", cascades=True),
        foreign_key_rule("crew_id", "crew", cascades=True),
    ],
    key=("flight_id", "crew_id"),
)

BOOKINGS = Model(
    AIRPORT,
    AIRCRAFT,
    PASSENGER,
    CREW,
    RESERVATION,
    FLIGHT,
    TICKET,
    BAGGAGE,
    FLIGHT_CREW,
)
