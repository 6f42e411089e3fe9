"""Tests for migrating tables that were loaded with an older schema."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from skyledger import Database
from skyledger.model.bookings import AIRPORT, AS_OF, BOOKINGS, TICKET
from skyledger.model.table import Field
from skyledger.plans.migration import migrate_schema
from skyledger.plans.ticket_requests import load_tickets
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows
from tests.support.extracts import Extracts
from tests.support.rows import request

MISSING_COLUMNS = {
    "ticket": ["departure_time", "arrival_time"],
    "baggage": ["checked_in_time"],
}


@pytest.fixture
def old_extracts(awkward, tmp_path):
    extracts = Extracts.write(tmp_path / "extracts", **awkward.load())
    for name, columns in MISSING_COLUMNS.items():
        path = extracts.folder / f"{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(columns), path)
    return extracts


def test_interrupted_migration_resumes_and_is_idempotent(
    spark, open_db, old_extracts, crash_on_write
):
    crash_on_write("baggage")
    with pytest.raises(InterruptedError):
        migrate_schema(spark, open_db(old_extracts))
    assert not open_db(old_extracts).is_written("ticket")
    report = collect_rows(migrate_schema(spark, open_db(old_extracts)))
    db = open_db(old_extracts)
    assert_same_rows(migrate_schema(spark, db, as_of=AS_OF + timedelta(days=9)), report)
    assert len(report) == 5

    for name, added_columns in MISSING_COLUMNS.items():
        defaults = dict.fromkeys(added_columns) | {"checked_in_time": AS_OF}
        assert db[name].dtypes == [
            (field.name, field.type) for field in BOOKINGS[name].fields
        ]
        assert_same_rows(db[name], [row | defaults for row in old_extracts[name]])
    reservations = old_extracts["reservation"]
    flights = old_extracts["flight"]
    for reservation in reservations:
        if code := reservation["reference_code"]:
            reservation["reference_code"] = code.rstrip(" ")
    for flight in flights:
        departure = flight["departure_time"]
        arrival = flight["arrival_time"]
        flight["flight_duration"] = (
            arrival - departure if departure and arrival else None
        )
    assert_same_rows(db["reservation"], reservations)
    assert_same_rows(db["flight"], flights, list(flights[0]))


def test_backfills_new_column_and_preserves_existing_values(spark, awkward):
    model = BOOKINGS.with_table(
        AIRPORT.with_field(Field("terminals", "int", default=1))
    )
    db = Database(spark, awkward.folder, model=model)
    assert (
        collect_as_map(migrate_schema(spark, db), "column_name", "null_count")[
            "terminals"
        ]
        == 0
    )
    assert_same_rows(
        db["airport"], [row | {"terminals": 1} for row in awkward["airport"]]
    )
    assert not db.is_written("ticket")


def test_incremental_load_continues_after_adding_column(spark, small_db):
    null_foreign_keys = {"passenger_id": None, "reservation_id": None}
    db = small_db(
        ticket_requests=[request(n, None, **null_foreign_keys) for n in (1, 2)]
    )
    load_tickets(spark, db, requests=db["ticket_requests"].filter("request_id = 1"))
    model = BOOKINGS.with_table(
        TICKET.with_field(Field("meal", "string", 9, default="Regular"))
    )
    db = Database(spark, db.extracts, db.store, model)
    migrate_schema(spark, db)
    load_tickets(spark, db)
    assert collect_as_map(db["ticket"], "ticket_id", "meal") == {
        1: "Regular",
        2: "Regular",
    }
