"""Tests that ad-hoc inserts, updates and deletes enforce every rule or leave tables unchanged."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from skyledger.model.bookings import AS_OF
from skyledger.operators.violations import IntegrityError
from skyledger.plans import statements
from tests.support.compare import column, collect_as_map, collect_rows
from tests.support.rows import flight, hour, request

FIRST_TICKET_FILTER = "ticket_id = 1"


@pytest.fixture
def db(small_db):
    """One passenger with one ticket and a lost bag. Ticket 2 has a pre-existing violation."""
    ticket = request(0, 1) | flight(1, 8, 10) | {"ticket_id": 1, "checked_in": False}
    return small_db(
        passenger=[{"passenger_id": 1}],
        reservation=[
            {"reservation_id": n, "total_price": Decimal(999)} for n in (1, 2)
        ],
        flight=[
            flight(1, 8, 10),
            flight(2, 9, 12),
            flight(3, 12, 13),
            flight(4, 20, 21) | {"flight_status": "Cancelled"},
        ],
        flight_crew=[{"flight_id": 2, "crew_id": 1}],
        ticket=[ticket | {"fare": Decimal(10)}, {"ticket_id": 2, "fare": Decimal(-1)}],
        baggage=[{"baggage_id": 1, "ticket_id": 1, "baggage_status": "Lost"}],
    )


def build_ticket_df(spark, flight_id):
    return spark.sql(
        f"""SELECT 1 AS reservation_id, 1 AS passenger_id, {flight_id} AS flight_id,
            '2B' AS seat_number, 'First' AS cabin_class, 5 AS fare"""
    )


def get_reservation_totals(db):
    return collect_as_map(db["reservation"], "reservation_id", "total_price")


def test_insert_populates_ticket_id_defaults_and_flight_times(spark, db):
    [ticket] = collect_rows(statements.insert(db, "ticket", build_ticket_df(spark, 3)))
    expected = {"ticket_id": 3, "ticket_status": "Valid", "checked_in": False} | flight(
        3, 12, 13
    )
    assert ticket.items() >= expected.items()
    assert get_reservation_totals(db) == {1: 15, 2: 999}


@pytest.mark.parametrize(
    "flight_id, message",
    [(2, r"row \[3\] breaks passenger_overlap"), (4, "flight 4 is cancelled")],
)
def test_rejected_insert_leaves_table_unchanged(spark, db, flight_id, message):
    with pytest.raises(IntegrityError, match=message):
        statements.insert(db, "ticket", build_ticket_df(spark, flight_id))
    assert not db.is_written("ticket")


def test_aircraft_writes_assign_ordered_ids_and_set_maintenance_status(spark, db):
    aircraft_df = spark.range(3).selectExpr(
        "-id AS position",
        "concat('ZZ-', id) AS registration_no",
        "'Glider' AS model",
        "2 AS seat_capacity",
        "date_add(DATE '2025-07-01', int(id)) AS next_maintenance_date",
    )
    statements.insert(db, "aircraft", aircraft_df, order=["position"])
    is_second_aircraft = col("aircraft_id") == 2
    tomorrow = AS_OF + timedelta(days=1)
    statements.update(
        db, "aircraft", is_second_aircraft, {"seat_capacity": 3}, now=tomorrow
    )
    statuses = collect_as_map(db["aircraft"], "aircraft_id", "aircraft_status")
    assert statuses == {1: "Active", 2: "Maintenance", 3: "Maintenance"}


def test_update_propagates_to_flight_times_baggage_and_both_reservations(db):
    values = {
        "flight_id": 4,
        "reservation_id": 2,
        "checked_in": True,
        "fare": col("fare") * 2,
    }
    assert (
        statements.update(db, "ticket", expr(FIRST_TICKET_FILTER), values, now=hour(1))
        == 1
    )
    assert column(db["ticket"].filter(FIRST_TICKET_FILTER), "departure_time") == [
        hour(20)
    ]
    assert collect_as_map(db["baggage"], "baggage_status", "checked_in_time") == {
        "Checked-In": hour(1)
    }
    assert get_reservation_totals(db) == {1: 0, 2: 20}


def test_rejected_update_leaves_table_unchanged(db):
    with pytest.raises(IntegrityError, match="cabin_class_allowed"):
        statements.update(
            db, "ticket", expr(FIRST_TICKET_FILTER), {"cabin_class": "Cargo"}
        )
    with pytest.raises(ValueError, match="no writable column price"):
        statements.update(db, "ticket", expr(FIRST_TICKET_FILTER), {"price": 1})
    assert not db.is_written("ticket")


def test_delete_cascades_or_is_restricted_by_foreign_keys(db):
    flight_filter = col("flight_id") <= 2
    with pytest.raises(IntegrityError, match=r"flight row \[1\] is still referred to"):
        statements.delete(db, "flight", flight_filter)
    assert statements.delete(db, "ticket", expr(FIRST_TICKET_FILTER)) == {
        "ticket": 1,
        "baggage": 1,
    }
    assert get_reservation_totals(db) == {1: 0, 2: 999}
    assert statements.delete(db, "flight", flight_filter) == {
        "flight": 2,
        "flight_crew": 1,
    }
