"""Tests that bulk ingestion gives the same result as inserting the rows one at a time."""

from datetime import timedelta
from decimal import Decimal

import pytest

from skyledger.model.bookings import AS_OF, BOOKINGS
from skyledger.operators.violations import IntegrityError
from skyledger.plans import intake, previews
from skyledger.plans.build import build_database
from skyledger.plans.deletes import truncate_cascade
from skyledger.sources.offers import INSERT_TARGET_TABLES
from tests.support.compare import assert_same_rows, collect_as_map
from tests.support.row_by_row import (
    ReferenceDatabase,
    parse_payload,
    offers,
    parse_or_none,
)
from tests.support.rows import insert

VERDICT_COLUMNS = ["log_id", "verdict"]


@pytest.mark.parametrize(
    "name, job",
    [("baggage", intake.append_baggage), ("reservation", intake.append_reservations)],
)
def test_append_with_unique_key(spark, db, extracts, name, job):
    reference = ReferenceDatabase(extracts)
    verdicts = reference.append(name)
    assert_same_rows(job(spark, db), verdicts)
    assert_same_rows(db[name], reference.rows(name))
    rejected = [row for row in verdicts if row["verdict"] != "accepted"]
    assert_same_rows(db[f"{name}_refused"], rejected, [*VERDICT_COLUMNS, "payload"])


def test_append_flights(spark, db, extracts):
    reference = ReferenceDatabase(extracts)
    verdicts = reference.append("flight")
    for row in verdicts + reference.rows("flight"):
        has_times = row["departure_time"] and row["arrival_time"]
        row["flight_duration"] = (
            row["arrival_time"] - row["departure_time"] if has_times else None
        )
        row["duration_seconds"] = (
            row["flight_duration"] // timedelta(seconds=1) if has_times else None
        )
    assert_same_rows(intake.append_flights(spark, db), verdicts)
    assert "flight_duration" in db["flight"].columns
    assert_same_rows(db["flight"], reference.rows("flight"))


def test_register_passengers(spark, db, extracts):
    reference = ReferenceDatabase(extracts)
    verdicts = reference.register_passengers()
    assert_same_rows(intake.register_passengers(spark, db), verdicts)
    assert_same_rows(db["passenger"], reference.rows("passenger"))
    rejected = [
        row for row in verdicts if row["verdict"] in ("invalid", "passport_clash")
    ]
    assert_same_rows(db["passenger_refused"], rejected, ["log_id"])


def test_upsert_aircraft(spark, db, extracts):
    expected, rejected = ReferenceDatabase(extracts).upsert_aircraft()
    assert_same_rows(intake.upsert_aircraft(spark, db), expected)
    assert_same_rows(db["aircraft"], expected)
    assert_same_rows(db["aircraft_refused"], rejected, VERDICT_COLUMNS)


@pytest.mark.parametrize(
    "name, job",
    [
        ("aircraft", intake.upsert_aircraft),
        ("passenger", intake.register_passengers),
        ("flight", intake.append_flights),
        ("baggage", intake.append_baggage),
    ],
)
def test_rerun_after_crash_is_idempotent(
    spark, open_db, awkward, crash_on_write, name, job
):
    crash_on_write(f"{name}_refused")
    with pytest.raises(InterruptedError):
        job(spark, open_db(awkward))
    assert_same_rows(open_db(awkward)[name], awkward[name])

    job(spark, open_db(awkward))
    snapshot = open_db(awkward)
    assert snapshot[name].count() > len(awkward[name])
    job(spark, open_db(awkward))
    for table in (name, f"{name}_refused"):
        assert_same_rows(open_db(awkward)[table], snapshot[table])


def test_incremental_load_resumes_from_last_log_position(spark, open_db, awkward):
    db = open_db(awkward)
    intake.append_baggage(spark, db, log=db["statement_log"].filter("log_id < 1500"))
    intake.append_baggage(spark, db)
    reference = ReferenceDatabase(awkward)
    assert_same_rows(
        db["baggage_verdicts"], reference.append("baggage"), VERDICT_COLUMNS
    )
    assert_same_rows(db["baggage"], reference.rows("baggage"))


def test_rejected_baggage_does_not_reserve_tag_number(spark, small_db):
    db = small_db(
        ticket=[{"ticket_id": 1}],
        statement_log=[
            insert(1, "baggage", tag_number="T", weight_kg="0.004", ticket_id="1"),
            insert(2, "baggage", tag_number="T", weight_kg="5", ticket_id="2"),
            insert(3, "baggage", tag_number="T", weight_kg="0.005", ticket_id="1"),
            insert(4, "baggage", tag_number="T", weight_kg="5", ticket_id="2"),
        ],
    )
    verdicts = collect_as_map(intake.append_baggage(spark, db), *VERDICT_COLUMNS)
    assert verdicts == {1: "bad_row", 2: "orphan", 3: "accepted", 4: "duplicate"}
    assert collect_as_map(db["baggage"], "baggage_id", "checked_in_time") == {1: AS_OF}


@pytest.mark.parametrize("start_afresh", [truncate_cascade, build_database])
def test_inserts_are_replayed_after_truncate_or_rebuild(spark, small_db, start_afresh):
    db = small_db(statement_log=[insert(1, "baggage", tag_number="T", weight_kg="5")])
    intake.append_baggage(spark, db)
    start_afresh(spark, db)
    assert db["baggage"].isEmpty()
    intake.append_baggage(spark, db)
    assert collect_as_map(db["baggage"], "baggage_id", "tag_number") == {1: "T"}


def iter_well_formed_inserts(extracts):
    for name in INSERT_TARGET_TABLES:
        for statement, _, error in offers(extracts["statement_log"], name):
            if error != "malformed":
                yield BOOKINGS[name], statement, parse_payload(statement["payload"])


def test_conform_offered_values(spark, extracts):
    column_by_type = {
        "boolean": "flag_value",
        "date": "date_value",
        "timestamp": "time_value",
    }
    expected = []
    for table, statement, payload in iter_well_formed_inserts(extracts):
        for field in table.fields[1:]:
            if field.type != "string" and (text := payload.get(field.name)) is not None:
                value = parse_or_none(text, field.type)
                expected.append(
                    statement
                    | {
                        "column_name": field.name,
                        "raw_text": text,
                        "readable": value is not None,
                    }
                    | dict.fromkeys(["number_value", *column_by_type.values()])
                    | {column_by_type.get(field.type, "number_value"): value}
                )
    assert_same_rows(previews.conform_offered_values(spark, extracts.folder), expected)


def test_apply_defaults(spark, extracts):
    default_statuses = {
        "aircraft": "Active",
        "reservation": "Confirmed",
        "flight": "Scheduled",
    }
    timestamp_cols = {
        "reservation": "reservation_timestamp",
        "baggage": "checked_in_time",
    }
    expected = []
    for table, statement, payload in iter_well_formed_inserts(extracts):
        status_col = f"{table.name}_status"
        timestamp_col = timestamp_cols.get(table.name)
        payload_time = parse_or_none(payload.get(timestamp_col), "timestamp")
        time_defaulted = timestamp_col is not None and timestamp_col not in payload
        resolved = {
            "status": payload.get(
                status_col, default_statuses.get(table.name, "Checked-In")
            ),
            "status_defaulted": status_col not in payload,
            "stamped_at": statement["logged_at"] if time_defaulted else payload_time,
            "time_defaulted": time_defaulted,
        }
        expected += [] if table.name == "passenger" else [statement | resolved]
    assert_same_rows(previews.apply_defaults(spark, extracts.folder), expected)


def test_unquoted_json_numbers_are_read_as_raw_text(spark, small_db):
    payloads = [
        ("baggage", '{"tag_number": "A", "weight_kg": 1e2}'),
        ("baggage", '{"tag_number": 1.50, "weight_kg": 1.00499999999999999999}'),
        ("baggage", '{"tag_number": "1.5", "weight_kg": 2}'),
        ("reservation", '{"reference_code": "R", "total_price": 12345678.90}'),
    ]
    log = [
        insert(n, table) | {"payload": text} for n, (table, text) in enumerate(payloads)
    ]
    db = small_db(statement_log=log)
    verdicts = collect_as_map(intake.append_baggage(spark, db), "log_id", "verdict")
    assert verdicts == {0: "unreadable", 1: "accepted", 2: "accepted"}
    assert collect_as_map(db["baggage"], "tag_number", "weight_kg") == {
        "1.50": 1,
        "1.5": 2,
    }
    result_df = intake.append_reservations(spark, db, strict=True)
    assert collect_as_map(result_df, "verdict", "total_price") == {
        "accepted": Decimal("12345678.90")
    }


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("aircraft", intake.upsert_aircraft),
        ("passenger", intake.register_passengers),
        ("flight", intake.append_flights),
        ("reservation", intake.append_reservations),
        ("baggage", intake.append_baggage),
    ],
)
def test_strict_load_writes_nothing_if_any_row_is_rejected(spark, small_db, name, job):
    db = small_db(statement_log=[insert(7, name)])
    with pytest.raises(IntegrityError, match="log 7 was refused: bad_row"):
        job(spark, db, strict=True)
    assert not db.is_written(name) and not db.is_written(f"{name}_verdicts")
