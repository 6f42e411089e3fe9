"""Tests for seed data: generated values, constraint compliance and the end-to-end demo."""

import json
from datetime import date, timedelta
from statistics import correlation

import pytest

from skyledger import Database
from skyledger.model.bookings import AS_OF, BOOKINGS, CREW_ROLES
from skyledger.plans import seeding
from skyledger.plans.demo import seed_change_and_report
from skyledger.plans.updates import backfill_ticket_times
from skyledger.sources.generator import Generator
from tests.support.compare import (
    assert_same_rows,
    assert_uniform,
    column,
    collect_as_map,
    collect_rows,
)


@pytest.fixture
def numbers(sample):
    return range(1, len(sample["ticket"]) + 1)


def test_seed_passengers(spark, sample, numbers):
    rows = collect_rows(seeding.seed_passengers(spark, sample.folder))
    expected = [
        {
            "passenger_id": i,
            "passport_no": f"P{i:08d}",
            "passport_expiry": date(2025, 7, 1) + timedelta(i % 3000),
            "date_of_birth": date(1960, 1, 1) + timedelta(i % 18000),
        }
        for i in numbers
    ]
    assert_same_rows(rows, expected, list(expected[0]))
    assert len({row["email"] for row in rows}) == len(rows)
    for name, step, cardinality in (
        ("fname", 1, 10),
        ("lname", 10, 10),
        ("nationality", 1, 6),
    ):
        choices = {
            (row["passenger_id"] // step % cardinality, row[name]) for row in rows
        }
        assert len(choices) == len({value for _, value in choices}) == cardinality


def test_seed_reservations(spark, sample, numbers):
    rows = collect_rows(seeding.seed_reservations(spark, sample.folder))
    expected = [
        {
            "reservation_id": i,
            "passenger_id": i,
            "reference_code": f"R{i:07d}",
            "reservation_timestamp": AS_OF - timedelta(i % 365),
            "channel": ("Website", "Mobile App", "Travel Agency")[i % 3],
            "reservation_status": ("Confirmed", "Pending", "Cancelled")[i % 3],
        }
        for i in numbers
    ]
    assert_same_rows(rows, expected, list(expected[0]))
    assert_uniform(column(rows, "total_price"), 80, 1280)


def test_seed_tickets_and_bags(spark, sample, numbers):
    rows = collect_rows(seeding.seed_tickets_and_bags(spark, sample.folder))
    size = len(numbers)
    statuses = ("Checked-In", "Loaded", "Transited", "Claimed")
    expected = [
        {
            "ticket_id": i,
            "flight_id": 1 + i % ((size + 23) // 24),
            "seat_number": f"{1 + i % 40}{'ABCDEF'[i % 6]}",
            "cabin_class": ("Economy", "Business", "First")[i % 3],
            "ticket_status": "Valid",
            "checked_in": i % 2 == 0,
            "tag_number": f"BG{i:010d}" if 12 * i <= 11 * size else None,
            "baggage_status": statuses[i % 4] if 12 * i <= 11 * size else None,
        }
        for i in numbers
    ]
    assert_same_rows(rows, expected, list(expected[0]))
    bags = [row for row in rows if row["weight_kg"] is not None]
    assert len(bags) == size * 11 // 12
    assert_uniform(column(rows, "fare"), 100, 1000)
    assert_uniform(column(bags, "weight_kg"), 5, 33)
    fares, weights, oversized = (
        [float(bag[name]) for bag in bags]
        for name in ("fare", "weight_kg", "is_oversized")
    )
    assert sum(oversized) / len(bags) == pytest.approx(0.1, abs=0.01)
    assert (
        abs(correlation(fares, weights)) < 0.03
        and abs(correlation(weights, oversized)) < 0.03
    )


def test_seed_aircraft_and_crew(spark, sample):
    aircraft = collect_rows(seeding.seed_aircraft(spark, sample.folder, size=1_200_000))
    assert len(aircraft) == 300 and len({row["model"] for row in aircraft}) == 6
    for row in aircraft:
        assert (
            row["last_maintenance_date"] <= AS_OF.date() < row["next_maintenance_date"]
        )
    crew = collect_rows(seeding.seed_crew(spark, sample.folder))
    assert {row["crew_role"] for row in crew} == set(CREW_ROLES)
    for row in crew:
        assert json.loads(row.pop("crew_data")) == row


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, settings):
    def generate_tables(num_partitions, seed):
        settings({"spark.sql.leafNodeDefaultParallelism": str(num_partitions)})
        generator = Generator(spark, 500, seed)
        return [
            collect_rows(df)
            for df in (generator.reservation(), generator.ticket(), generator.baggage())
        ]

    assert (
        generate_tables(1, seed=0)
        == generate_tables(7, seed=0)
        != generate_tables(7, seed=1)
    )


@pytest.mark.parametrize(
    "size, counts",
    [
        (0, [10, 0, 0, 5, 0, 0, 0, 0, 0]),
        (4001, [10, 2, 4001, 17, 4001, 167, 4001, 3667, 835]),
    ],
)
def test_seeded_database_has_no_constraint_violations(spark, tmp_path, size, counts):
    report_df = seeding.seed_database(
        spark, Database(spark), target=str(tmp_path), size=size
    )
    expected = [
        {
            "table_name": t.name,
            "row_count": n,
            "highest_id": t.id and n or None,
            "violations": 0,
        }
        for t, n in zip(BOOKINGS, counts)
    ]
    assert_same_rows(report_df, expected)
    backfilled_df = backfill_ticket_times(spark, Database(spark, store=tmp_path))
    assert backfilled_df.filter("changed OR NOT matched").isEmpty()


def test_demo_matches_hand_computed_results(spark, tmp_path):
    summary_df = seed_change_and_report(
        spark, Database(spark), target=str(tmp_path), size=1_200_000
    )
    row_counts = collect_as_map(summary_df, "report_name", "row_count")
    db = Database(spark, store=tmp_path)
    reports = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("reports/*/")
    }

    purged_count = 1_200_000 - db["reservation"].count()
    assert purged_count == pytest.approx(5000 * 220 / 1200, abs=100)
    assert (db["ticket"].count(), db["baggage"].count()) == (
        1_200_000 - purged_count,
        1_100_000 - purged_count,
    )
    assert db["passenger"].count() == 1_200_000
    status_counts_df = (
        db["reservation"]
        .filter("reservation_id > 5000")
        .groupBy("reservation_status")
        .count()
    )
    expected_status_counts = {
        "Cancelled": 47_800,
        "Pending": 95_600,
        "Confirmed": 1_051_600,
    }
    assert (
        collect_as_map(status_counts_df, "reservation_status", "count")
        == expected_status_counts
    )

    average_fares = collect_as_map(
        reports["fare_by_cabin"], "cabin_class", "average_fare"
    )
    assert average_fares == pytest.approx(
        {"First": 1950, "Business": 850, "Economy": 250}, abs=3
    )
    total_fare = db["ticket"].agg({"fare": "sum"}).first()[0]
    assert sum(column(reports["monthly_revenue"], "revenue")) == total_fare
    delays = collect_as_map(
        reports["delays_by_airport"], "airport_name", "delayed_flights"
    )
    assert delays == {
        "Frankfurt Airport": 1668,
        "Zvartnots International Airport": 1333,
    }
    [lost_bags_row] = collect_rows(reports["lost_bags_by_route"])
    assert (lost_bags_row["departure"], lost_bags_row["arrival"]) == (
        "Los Angeles",
        "London",
    )
    assert 1095 <= lost_bags_row["lost_bags"] <= 1100
    assert set(column(reports["top_flights_by_revenue"], "tickets_sold")) <= {23, 24}
    assert collect_as_map(
        reports["flights_by_status"], "flight_status", "number_of_flights"
    ) == {
        "Scheduled": 26_671,
        "Departed": 13_333,
        "Arrived": 6005,
        "Delayed": 3001,
        "Cancelled": 1000,
    }
    weights = column(reports["bag_weight_by_cabin"], "average_baggage_weight")
    assert list(map(float, weights)) == pytest.approx([19.06] * 3, abs=0.06)
    assert (
        column(reports["top_cancelling_passengers"], "cancelled_bookings") == [1] * 20
    )
    assert row_counts["flights_longer_than_average"] == 25_010
    assert (
        max(column(reports["flights_longer_than_average"], "duration_seconds"))
        == 705 * 60
    )
    assert (
        sorted(column(reports["maintenance_by_model"], "aircraft_count"))
        == [1, 49] + [50] * 5
    )
    assert collect_as_map(
        reports["arrivals_by_airport"], "city", "incoming_flights"
    ) == {
        "Dubai": 10_003,
        "Frankfurt": 10_003,
        "London": 10_002,
        "Paris": 10_002,
        "Doha": 5000,
        "New York": 5000,
    }
    assert row_counts["crew_by_language"] == 5000
