"""Hand-written tests for boundary conditions and business rules that are easy to get wrong."""

from datetime import date
from decimal import Decimal

from skyledger.plans import (
    crew,
    integrity,
    network,
    operations,
    passengers,
    reports,
    updates,
)
from tests.support.compare import column, collect_as_map, collect_rows
from tests.support.rows import flight


def ticket(ticket_id, passenger_id, departure_hour, arrival_hour, status="Valid"):
    fields = {
        "ticket_id": ticket_id,
        "passenger_id": passenger_id,
        "ticket_status": status,
    }
    return flight(ticket_id, departure_hour, arrival_hour) | fields


def make_leg(flight_id, origin, destination, departure_hour, arrival_hour, **overrides):
    route = {"departure_airport_id": origin, "arrival_airport_id": destination}
    return flight(flight_id, departure_hour, arrival_hour) | route | overrides


def test_ticket_overlap_edge_cases(spark, small_db):
    adjacent = [ticket(1, 1, 8, 10), ticket(2, 1, 10, 12)]
    nested = [ticket(3, 2, 8, 18), ticket(4, 2, 9, 10), ticket(5, 2, 15, 16)]
    exempt = [
        ticket(6, 3, 8, 18),
        ticket(7, 3, 8, 9, "Refunded"),
        ticket(8, 3, 8, 9, None),
    ]
    empty_and_reversed = [ticket(9, 3, 9, 9), ticket(10, 3, 12, 11)]
    null_passenger = [ticket(11, None, 8, 10), ticket(12, None, 8, 10)]
    unbounded = [ticket(13, 4, 8, 9) | {"arrival_time": None}, ticket(14, 4, 900, 901)]
    db = small_db(
        ticket=adjacent
        + nested
        + exempt
        + empty_and_reversed
        + null_passenger
        + unbounded
    )

    violations = collect_as_map(
        integrity.check_ticket_overlaps(spark, db), "ticket_id", "problem"
    )
    assert violations == dict.fromkeys([3, 4, 5, 13, 14], "overlap") | {10: "reversed"}
    counts_df = integrity.count_overlapping_tickets(spark, db)
    assert collect_as_map(counts_df, "passenger_id", "overlapping_pairs") == {
        2: 2,
        4: 1,
    }


def test_constraints_allow_nulls_and_boundary_values_but_reject_zero_weight(
    spark, small_db
):
    db = small_db(
        airport=[{"airport_id": 1, "latitude": Decimal(90)}],
        crew=[{"crew_id": 1}, {"crew_id": 2}],
        ticket=[{"ticket_id": 1, "fare": Decimal(0)}],
        baggage=[{"baggage_id": 1, "weight_kg": Decimal(0)}],
    )
    assert column(integrity.check_ranges(spark, db), "column_name") == ["weight_kg"]
    assert integrity.check_unique_keys(spark, db).isEmpty()
    assert integrity.check_foreign_keys(spark, db).isEmpty()


def test_maintenance_is_due_up_to_and_including_today(spark, small_db):
    dates = [date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 2), None]
    fleet = [
        {"aircraft_id": n, "next_maintenance_date": due} for n, due in enumerate(dates)
    ]
    flagged_df = updates.flag_maintenance_due(spark, small_db(aircraft=fleet))
    assert column(flagged_df, "aircraft_status") == [
        "Maintenance",
        "Maintenance",
        None,
        None,
    ]


def test_same_name_airports_are_grouped_for_delays_but_not_arrivals(spark, small_db):
    db = small_db(
        airport=[{"airport_id": n, "airport_name": "Central"} for n in (1, 2)],
        flight=[make_leg(n, n, 3 - n, 8, 10, flight_status="Delayed") for n in (1, 2)],
    )
    assert column(reports.delays_by_airport(spark, db), "delayed_flights") == [2]
    assert column(reports.arrivals_by_airport(spark, db), "incoming_flights") == [1, 1]
    assert reports.flights_longer_than_average(spark, db).isEmpty()


def test_gap_of_exactly_one_day_does_not_split_trip(spark, small_db):
    tickets = [
        ticket(1, 1, 0, 20),
        ticket(2, 1, 1, 2),
        ticket(3, 1, 44, 45),
        ticket(4, 1, 70, 71),
    ]
    trips_df = passengers.passenger_trips(
        spark, small_db(ticket=tickets, flight=tickets)
    )
    assert collect_as_map(trips_df, "first_ticket_id", "tickets") == {1: 3, 4: 1}


def test_rolling_window_excludes_flight_exactly_28_days_earlier(spark, small_db):
    db = small_db(
        flight=[
            flight(1, 0, 2),
            flight(2, 671, 674),
            flight(3, 672, 673),
            flight(4, 672, 676),
        ],
        flight_crew=[{"flight_id": n, "crew_id": 1} for n in (1, 2, 3, 4, 4)],
    )
    hours = collect_as_map(crew.crew_rolling_hours(spark, db), "flight_id", "hours_28d")
    assert hours == {1: 2, 2: 5, 3: 8, 4: 8}


def test_replacement_flight_departs_strictly_later(spark, small_db):
    flights = [
        make_leg(1, 1, 2, 8, 9, flight_status="Cancelled"),
        make_leg(2, 1, 2, 8, 9),
    ]
    flights += [
        make_leg(3, 2, 1, 9, 10),
        make_leg(5, 1, 2, 10, 11),
        make_leg(4, 1, 2, 10, 12),
    ]
    db = small_db(flight=flights, ticket=[ticket(1, 1, 8, 9)])
    assert column(operations.rebook_cancelled_flights(spark, db), "new_flight_id") == [
        4
    ]


def test_earliest_arrival_prefers_45_minute_connection_to_later_direct_flight(
    spark, small_db
):
    connection = make_leg(2, 2, 3, 2.75, 4)
    db = small_db(
        airport=[{"airport_id": n} for n in (1, 2, 3)],
        flight=[
            make_leg(1, 1, 2, 0, 2),
            connection,
            make_leg(3, 2, 3, 2.5, 3),
            make_leg(4, 1, 3, 0, 9),
        ],
    )
    journeys_df = network.earliest_arrivals(spark, db)
    [journey] = collect_rows(
        journeys_df.filter("origin_airport_id = 1 AND destination_airport_id = 3")
    )
    assert journey["earliest_arrival"] == connection["arrival_time"]
