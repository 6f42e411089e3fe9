"""Tests for the stored table state after updates, deletes and the change script."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from skyledger.model.bookings import BOOKINGS, RETENTION_CUTOFF
from skyledger.operators.cascade import plan_delete
from skyledger.operators.changes import update_where
from skyledger.plans import deletes, updates
from skyledger.plans.change_script import run_change_script
from skyledger.plans.integrity import check_foreign_keys
from skyledger.plans.passengers import merge_duplicate_passengers
from skyledger.plans.ticket_changes import check_in_baggage
from tests.support.compare import (
    assert_same_rows,
    assert_uniform,
    column,
    collect_as_map,
    collect_rows,
)
from tests.support.row_by_row import ReferenceDatabase

UPDATED_TABLES = {
    updates.backfill_ticket_times: "ticket",
    updates.backdate_bookings: "reservation",
    updates.mark_baggage: "baggage",
    updates.reassign_booking_status: "reservation",
    updates.reassign_flight_status: "flight",
    updates.redirect_flights: "flight",
    updates.roll_up_booking_totals: "reservation",
    updates.flag_maintenance_due: "aircraft",
    check_in_baggage: "baggage",
}


def test_update_where_uses_old_values_and_skips_rows_with_null_condition(spark):
    df = spark.sql("SELECT * FROM VALUES (1, 2), (NULL, 4) AS pairs(a, b)")
    swapped_df = update_where(df, col("a") > 0, a=col("b"), b=col("a"))
    assert collect_as_map(swapped_df, "a", "b") == {2: 1, None: 4}


def test_rejected_redirects_are_quarantined(spark, open_db, awkward):
    db = open_db(awkward)
    rejected_df = updates.redirect_flights(spark, db).filter("outcome = 'refused'")
    assert_same_rows(
        db["refused_redirects"], rejected_df, ["flight_id", "old_arrival_airport_id"]
    )


def test_repricing_updates_fares_and_booking_totals(spark, db, extracts):
    result = collect_rows(updates.reprice_tickets(spark, db))
    for cabin, (low, high) in updates.FARE_BANDS.items():
        assert_uniform(
            [r["new_fare"] for r in result if r["cabin_class"] == cabin], low, high
        )

    reference = ReferenceDatabase(extracts)
    fares = collect_as_map(result, "ticket_id", "new_fare")
    for ticket in reference.rows("ticket"):
        repriced = ticket["cabin_class"] in updates.FARE_BANDS
        fare = fares[ticket["ticket_id"]] if repriced else ticket["fare"]
        ticket.update(
            repriced=repriced, old_fare=ticket["fare"], new_fare=fare, fare=fare
        )
    reference.set_totals(
        ticket["reservation_id"] for ticket in reference.rows("ticket")
    )
    totals = collect_as_map(
        reference.rows("reservation"), "reservation_id", "total_price"
    )
    tickets = reference.rows("ticket")
    expected = [
        row | {"booking_total": totals.get(row["reservation_id"])} for row in tickets
    ]
    assert_same_rows(
        result, expected, ["ticket_id", "old_fare", "repriced", "booking_total"]
    )
    for name in ("ticket", "reservation"):
        assert_same_rows(db[name], reference.rows(name))


def test_fares_depend_on_seed_but_not_on_partitioning(spark, open_db, awkward):
    def reprice(**options):
        return collect_as_map(
            updates.reprice_tickets(spark, db, **options), "ticket_id", "new_fare"
        )

    db = open_db(awkward)
    baseline_fares = reprice()
    db.replace("ticket", db["ticket"].repartition(5))
    assert reprice() == baseline_fares != reprice(seed=1)


def test_purge_deletes_reported_rows_and_is_idempotent(spark, db, extracts):
    purged = collect_rows(deletes.purge_cancelled_bookings(spark, db))
    for name in ("reservation", "ticket", "baggage"):
        purged_ids = {row["row_id"] for row in purged if row["table_name"] == name}
        assert_same_rows(
            db[name],
            [row for row in extracts[name] if row[f"{name}_id"] not in purged_ids],
        )
    assert deletes.purge_cancelled_bookings(spark, db).isEmpty()


def test_purge_retains_bookings_with_boundary_or_null_values(spark, small_db):
    expired = {"reservation_status": "Cancelled", "total_price": Decimal("299.99")}
    expired["reservation_timestamp"] = RETENTION_CUTOFF - timedelta(microseconds=1)
    variants = [
        {},
        {"total_price": Decimal(300)},
        {"reservation_timestamp": RETENTION_CUTOFF},
    ]
    variants += [{name: None} for name in expired]
    db = small_db(
        reservation=[
            expired | v | {"reservation_id": n} for n, v in enumerate(variants)
        ]
    )
    deletes.purge_cancelled_bookings(spark, db)
    assert sorted(column(db["reservation"], "reservation_id")) == [1, 2, 3, 4, 5]


def test_flight_and_crew_deletes_cascade_to_assignments(spark, open_db, sample):
    db = open_db(sample)
    orphans_before = set(check_foreign_keys(spark, db).drop("orphan_rows").collect())
    flight_ids = set(
        column(
            deletes.delete_cancelled_flights(spark, db).filter("deleted"), "flight_id"
        )
    )
    crew_ids = set(column(deletes.delete_crew_cascade(spark, db), "crew_id"))
    assert flight_ids and crew_ids
    for name in ("flight", "crew", "flight_crew"):
        remaining = [
            row for row in sample[name] if row.get("flight_id") not in flight_ids
        ]
        assert_same_rows(
            db[name], [row for row in remaining if row.get("crew_id") not in crew_ids]
        )
    assert (
        set(check_foreign_keys(spark, db).drop("orphan_rows").collect())
        <= orphans_before
    )


def test_any_referencing_foreign_key_restricts_delete(small_db):
    db = small_db(
        airport=[{"airport_id": n} for n in range(1, 5)],
        crew=[{"crew_id": 1, "airport_id": 1}],
        flight=[{"flight_id": 1, "departure_airport_id": 2, "arrival_airport_id": 3}],
    )
    delete_plan = plan_delete(db, "airport", lit(True))
    assert column(delete_plan.removed["airport"], "airport_id") == [4]
    assert (
        list(delete_plan.kept) == ["airport"]
        and delete_plan.kept["airport"].count() == 3
    )


def test_truncate_cascades_to_dependent_tables_and_preserves_schemas(
    spark, open_db, awkward
):
    report = collect_rows(
        deletes.truncate_cascade(spark, open_db(awkward), table="aircraft")
    )
    truncated = {row["table_name"] for row in report if row["rows_after"] == 0}
    assert truncated == {"aircraft", "flight", "ticket", "baggage", "flight_crew"}
    assert collect_as_map(report, "table_name", "next_id")["ticket"] == 1
    db = open_db(awkward)
    for table in BOOKINGS:
        assert db[table.name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]
        assert_same_rows(
            db[table.name], [] if table.name in truncated else awkward[table.name]
        )


def run_reference_change_script(extracts, fares):
    """Return the reference database after the change script, given the job's random fares."""

    def get_status(row_id, rules):
        return rules[max(divisor for divisor in rules if row_id % divisor == 0)]

    reference = ReferenceDatabase(extracts)
    for ticket in reference.rows("ticket"):
        if ticket["flight_id"] in reference.tables["flight"]:
            ticket.update(reference.stamped(ticket))
    expired_ids = set()
    for key, booking in reference.tables["reservation"].items():
        if key <= 5000:
            booking.update(
                reservation_status="Cancelled", reservation_timestamp=RETENTION_CUTOFF
            )
        booked_at = booking["reservation_timestamp"]
        price = booking["total_price"]
        if booking["reservation_status"] == "Cancelled" and None not in (
            booked_at,
            price,
        ):
            if booked_at < RETENTION_CUTOFF + timedelta(seconds=1) and price < 300:
                expired_ids.add(key)
        if key > 5000:
            booking["reservation_status"] = get_status(
                key, updates.BOOKING_STATUS_RULES
            )
    reference.delete("reservation", "reservation_id", expired_ids)
    reference.delete(
        "baggage",
        "ticket_id",
        reference.delete("ticket", "reservation_id", expired_ids),
    )
    reference.upsert_aircraft()
    reference.register_passengers()
    for key, flight in reference.tables["flight"].items():
        flight["flight_status"] = get_status(key, updates.FLIGHT_STATUS_RULES)
    for key, ticket in reference.tables["ticket"].items():
        ticket["fare"] = fares[key]
    reference.set_totals(
        ticket["reservation_id"] for ticket in reference.rows("ticket")
    )
    for key, bag in reference.tables["baggage"].items():
        bag.update({"baggage_status": "Lost"} if key % 1000 == 0 else {})
        bag.update({"is_oversized": True, "weight_kg": 35} if key % 250 == 0 else {})
    reference.append("flight")
    for key, flight in reference.tables["flight"].items():
        hub = updates.HUBS.get(key % 5 if key >= 0 else -(-key % 5))
        if hub in reference.tables["airport"] and hub != flight["departure_airport_id"]:
            flight["arrival_airport_id"] = hub
    return reference


@pytest.mark.parametrize("extracts", ["sample", "awkward"], indirect=True)
def test_interrupted_script_resumes_and_matches_reference(
    spark, open_db, extracts, crash_on_write
):
    fares = collect_as_map(
        updates.reprice_tickets(spark, extracts.folder), "ticket_id", "new_fare"
    )
    crash_on_write("flight_refused")
    with pytest.raises(InterruptedError):
        run_change_script(spark, open_db(extracts))
    db = open_db(extracts)
    baggage_folders_before = db.folders("baggage")
    status_counts = collect_rows(run_change_script(spark, db))
    assert db.folders("baggage") == baggage_folders_before

    reference = run_reference_change_script(extracts, fares)
    expected = Counter()
    for name in ("aircraft", "passenger", "reservation", "flight", "ticket", "baggage"):
        assert_same_rows(db[name], reference.rows(name), BOOKINGS[name].columns)
        expected.update(
            (name, row.get(f"{name}_status")) for row in reference.rows(name)
        )
    assert {
        (row["table_name"], row["status"]): row["row_count"] for row in status_counts
    } == expected
