"""Tests that passenger deduplication keeps tables valid without data loss, using synthetic data."""

from skyledger.plans.integrity import check_ticket_overlaps, check_unique_keys
from skyledger.plans.passengers import merge_duplicate_passengers
from tests.support.compare import column, collect_as_map
from tests.support.rows import flight


def test_merge_fills_nulls_and_quarantines_conflicting_tickets(spark, small_db):
    def make_ticket(ticket_id, passenger_id, *flight_args):
        return flight(*flight_args) | {
            "ticket_id": ticket_id,
            "passenger_id": passenger_id,
            "ticket_status": "Valid",
        }

    db = small_db(
        passenger=[
            {"passenger_id": 1, "email": "a@example.com", "fname": "Al"},
            {
                "passenger_id": 2,
                "email": "A@example.com",
                "fname": "Alex",
                "passport_no": "P2",
            },
        ],
        ticket=[
            make_ticket(1, 1, 1, 8, 10),
            make_ticket(2, 2, 1, 8, 10),
            make_ticket(3, 2, 2, 11, 13),
            make_ticket(4, 1, 3, 12, 14),
            make_ticket(5, 2, 4, 14, 15),
        ],
        baggage=[{"baggage_id": n, "ticket_id": n} for n in (2, 5)],
    )
    assert collect_as_map(
        merge_duplicate_passengers(spark, db), "passenger_id", "merged_into"
    ) == {2: 1}
    assert collect_as_map(db["passenger"], "fname", "passport_no") == {"Al": "P2"}
    assert column(db["merged_passengers"], "fname") == ["Alex"]
    assert collect_as_map(db["ticket"], "ticket_id", "passenger_id") == {
        1: 1,
        4: 1,
        5: 1,
    }
    assert collect_as_map(db["clashing_tickets"], "ticket_id", "clash") == {
        2: "duplicate",
        3: "overlap",
    }
    assert column(db["baggage"], "baggage_id") == [5]
    assert column(db["clashing_baggage"], "baggage_id") == [2]
    assert (
        check_unique_keys(spark, db).isEmpty()
        and check_ticket_overlaps(spark, db).isEmpty()
    )
