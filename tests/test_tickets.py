"""Tests for ticket requests and changes, including their effects on reservations and baggage."""

from decimal import Decimal

import pytest

from skyledger.operators.violations import IntegrityError
from skyledger.plans import updates
from skyledger.plans.integrity import validate_tables
from skyledger.plans.publishing import export_tables
from skyledger.plans.ticket_changes import apply_ticket_changes
from skyledger.plans.ticket_requests import load_tickets
from tests.support.compare import assert_same_rows, column, collect_as_map, collect_rows
from tests.support.extracts import Extracts
from tests.support.row_by_row import ReferenceDatabase
from tests.support.rows import flight, request


@pytest.fixture
def morning(small_db):
    """Return a factory that builds a database containing the given ticket requests.

    The database has one passenger, one reservation and three flights. Flight 2 overlaps the others.
    """
    return lambda *requests: small_db(
        passenger=[{"passenger_id": 1}],
        reservation=[{"reservation_id": 1, "total_price": Decimal(999)}],
        flight=[flight(1, 8, 10), flight(2, 9, 12), flight(3, 10, 13)],
        ticket_requests=requests,
    )


def get_verdicts(verdicts_df):
    return column(verdicts_df.orderBy("request_id"), "verdict")


def test_load_tickets(spark, db, extracts):
    reference_db = ReferenceDatabase(extracts)
    verdicts = reference_db.load_tickets()
    assert_same_rows(load_tickets(spark, db), verdicts)
    for table_name in ("ticket", "reservation"):
        assert_same_rows(db[table_name], reference_db.rows(table_name))
    assert_same_rows(
        db["ticket_refused"], [v for v in verdicts if v["verdict"] != "accepted"]
    )


def test_small_queue_limit_does_not_change_verdicts(spark, awkward, tmp_path):
    without_tickets = Extracts.write(tmp_path, **awkward.load() | {"ticket": []})
    verdicts_df = load_tickets(spark, without_tickets.folder, queue_limit=10)
    assert_same_rows(verdicts_df, ReferenceDatabase(without_tickets).load_tickets())


def test_rejected_request_does_not_block_later_requests(spark, morning):
    db = morning(request(1, 1), request(2, 2), request(3, 3))
    assert get_verdicts(load_tickets(spark, db)) == ["accepted", "overlap", "accepted"]
    assert collect_as_map(db["ticket"], "ticket_id", "flight_id") == {1: 1, 2: 3}
    assert column(db["reservation"], "total_price") == [Decimal("20.02")]


def test_refunded_ticket_counts_for_duplicate_check_but_not_overlap_check(
    spark, morning
):
    db = morning(
        request(1, 2, ticket_status="Refunded"),
        request(2, 2),
        request(3, 1, reservation_id=7),
        request(4, 1),
        request(5, 1, reservation_id=7),
        request(6, 9),
    )
    expected = ["accepted", "duplicate", "orphan", "accepted", "duplicate", "overlap"]
    assert get_verdicts(load_tickets(spark, db)) == expected


def test_strict_load_writes_nothing_if_any_request_is_rejected(spark, morning):
    db = morning(request(1, 1), request(2, 2))
    with pytest.raises(IntegrityError, match="request 2 was refused: overlap"):
        load_tickets(spark, db, strict=True)
    assert not any(map(db.is_written, ["ticket", "reservation", "ticket_verdicts"]))


def test_update_totals_can_be_disabled_and_rerun_is_idempotent(spark, morning):
    db = morning(request(1, 1, passenger_id=None))
    assert get_verdicts(load_tickets(spark, db, update_totals=False, strict=True)) == [
        "accepted"
    ]
    assert get_verdicts(load_tickets(spark, db)) == ["accepted"]
    assert db["ticket"].count() == 1
    assert column(db["reservation"], "total_price") == [999]


def test_changes_cascade_to_baggage_and_totals_and_are_idempotent(spark, db, extracts):
    reference_db = ReferenceDatabase(extracts)
    reference_db.apply_ticket_changes()
    for _ in range(2):
        apply_ticket_changes(spark, db)
        for table_name in ("ticket", "baggage", "reservation"):
            assert_same_rows(db[table_name], reference_db.rows(table_name))


def test_changes_are_atomic_across_tables(spark, open_db, awkward, crash_on_write):
    crash_on_write("reservation")
    with pytest.raises(InterruptedError):
        apply_ticket_changes(spark, open_db(awkward))
    assert not any(
        map(open_db(awkward).is_written, ["ticket", "baggage", "reservation"])
    )


def test_totals_keep_declared_type_across_jobs(spark, small_db):
    max_fare = Decimal("99999999.99")
    db = small_db(
        passenger=[{"passenger_id": 1}],
        reservation=[{"reservation_id": n, "total_price": Decimal(5)} for n in (1, 2)],
        flight=[flight(1, 8, 10)],
        ticket=[
            {"ticket_id": n, "reservation_id": 2, "fare": max_fare} for n in (1, 2)
        ],
        ticket_requests=[request(1, 1)],
        ticket_changes=[{"change_id": 1, "op": "delete", "ticket_id": 1}],
    )
    totals_df = updates.roll_up_booking_totals(spark, db)
    assert collect_as_map(totals_df, "reservation_id", "written_total") == {1: 0, 2: 5}
    load_tickets(spark, db)
    assert collect_as_map(db["oversized_totals"], "reservation_id", "total_price") == {
        2: 2 * max_fare
    }
    assert (
        dict(updates.backdate_bookings(spark, db).dtypes)["total_price"]
        == "decimal(10,2)"
    )
    assert updates.roll_up_booking_totals(spark, db).dtypes == totals_df.dtypes
    export_stats_df = export_tables(spark, db).filter("column_name = 'total_price'")
    assert column(export_stats_df, "distinct_count") == [2]
    assert collect_rows(validate_tables(spark, db, mode="report"))

    apply_ticket_changes(spark, db)
    assert (
        collect_as_map(db["reservation"], "reservation_id", "total_price")[2]
        == max_fare
    )
    assert db["oversized_totals"].isEmpty()


def test_late_arriving_update_does_not_restore_deleted_ticket(spark, small_db):
    changes = [
        dict(change_id=n, op=op, ticket_id=1)
        for n, op in ((1, "update"), (2, "delete"))
    ]
    db = small_db(ticket=[{"ticket_id": 1}], ticket_changes=changes)
    for change_id in (2, 1):
        batch_df = db["ticket_changes"].filter(f"change_id = {change_id}")
        assert apply_ticket_changes(spark, db, changes=batch_df).isEmpty()
