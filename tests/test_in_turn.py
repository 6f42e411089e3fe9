"""Tests that order-dependent jobs match a sequential, row-by-row reference implementation."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from random import Random

import pytest

from skyledger import Database
from skyledger.jobs import get_reference_queries
from skyledger.model.bookings import BOOKINGS, CREW_ROLES
from skyledger.operators.violations import IntegrityError
from skyledger.plans import rostering
from skyledger.plans.crew import REQUIRED_ROLES
from skyledger.plans.offer_batches import load_offer_batches
from skyledger.plans.rebooking import move_stranded_tickets
from skyledger.plans.recovery import reload_quarantined_rows
from skyledger.sources.offers import INSERT_TARGET_TABLES
from tests.support import row_by_row
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows
from tests.support.extracts import Extracts
from tests.support.row_by_row import (
    ReferenceDatabase,
    group_by_passenger,
    deduplicate_events,
    overlap,
    unique_keys,
)
from tests.support.rows import flight, insert


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build extracts with few people, flights and keys, so many verdicts depend on earlier ones."""
    rng = Random(3)
    route = {"departure_airport_id": 1, "arrival_airport_id": 2}
    flights = [
        flight(
            n, departure_hour := rng.randrange(30), departure_hour + rng.randint(1, 4)
        )
        | route
        | {"flight_status": rng.choice(["Cancelled", None])}
        for n in range(-3, 21)
    ]
    tickets = [
        rng.choice(flights)
        | {"ticket_id": n, "passenger_id": n % 30, "ticket_status": "Valid"}
        for n in range(120)
    ]
    # The personal data is synthetic.
    person = dict.fromkeys(["fname", "lname", "nationality"], "X")
    person |= dict.fromkeys(["passport_expiry", "date_of_birth"], "2000-01-01")
    log = []
    for n in range(120):
        key, other_key, parent_id = (str(rng.randrange(size)) for size in (25, 25, 6))
        payload = person | {
            "email": f"{key}@example.com",
            "passport_no": other_key,
            "model": "M",
        }
        payload |= {
            "reference_code": key,
            "total_price": "1",
            "passenger_id": parent_id,
        }
        payload |= {"registration_no": key, "seat_capacity": other_key}
        payload |= {"last_maintenance_date": f"{1900 + n}-01-01"}
        table = rng.choice(["passenger", "reservation", "aircraft"])
        log.append(
            insert(n, table, 3 * n, **payload) | {"login_name": rng.choice(["a", None])}
        )
    return Extracts.write(
        tmp_path_factory.mktemp("crowded"),
        flight=flights,
        ticket=tickets,
        crew=[{"crew_id": n, "crew_role": CREW_ROLES[n % 3 % 2]} for n in range(5)],
        flight_crew=[{"flight_id": n, "crew_id": n % 5} for n in range(0, 20, 4)],
        statement_log=log,
    )


def get_expected_rows(extracts, job_name, order_by):
    return deduplicate_events(
        collect_rows(extracts.query(get_reference_queries()[job_name])), order_by
    )


@pytest.fixture(scope="module")
def started(spark, request, tmp_path_factory):
    """Run the jobs of all selected tests concurrently, as a single job leaves most cores idle."""

    def run_job(job, extracts, store):
        db = Database(spark, extracts.folder, store)
        return db, job(spark, db)

    tests = [test for test in request.session.items if "started" in test.fixturenames]
    test_params = [test.callspec.params for test in tests]
    cases = [
        (case["job"], request.getfixturevalue(case["extracts"])) for case in test_params
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(rostering, "CANDIDATES", 2)
        yield {
            case: pool.submit(run_job, *case, tmp_path_factory.mktemp("store"))
            for case in cases
        }


def parametrize_job(job, extracts=("sample", "awkward", "crowded", "empty")):
    cases = [pytest.param(job, name, id=name) for name in extracts]
    return pytest.mark.parametrize(("job", "extracts"), cases, indirect=["extracts"])


@parametrize_job(move_stranded_tickets)
def test_move_stranded_tickets_matches_sequential_reference(started, job, extracts):
    reference = ReferenceDatabase(extracts)
    expected = []
    by_passenger = group_by_passenger(reference.rows("ticket")) | {None: []}
    for move in get_expected_rows(extracts, "rebook_cancelled_flights", "ticket_id"):
        ticket = reference.tables["ticket"][move["ticket_id"]]
        rebooked = reference.stamped(ticket | {"flight_id": move["new_flight_id"]})
        others = [
            other
            for other in by_passenger[ticket["passenger_id"]]
            if other is not ticket
        ]
        verdict = row_by_row.first_true(
            no_flight=move["new_flight_id"] is None,
            duplicate=any(
                other["flight_id"] == rebooked["flight_id"] for other in others
            ),
            overlap=any(overlap(rebooked, other) for other in others),
            moved=True,
        )
        ticket.update(rebooked if verdict == "moved" else {})
        expected.append(
            move | ticket | {"old_flight_id": move["flight_id"], "verdict": verdict}
        )
    db, result = started[job, extracts].result()
    assert_same_rows(result, expected)
    assert_same_rows(db["ticket"], reference.rows("ticket"))
    assert_same_rows(
        db["ticket_moves_refused"], [r for r in expected if r["verdict"] != "moved"]
    )


def test_explicit_moves_support_strict_mode_and_are_idempotent(spark, small_db):
    flights = [flight(n, n, n + 1) for n in (1, 2, 3)]
    tickets = [
        row | {"ticket_id": row["flight_id"], "passenger_id": 1} for row in flights[:2]
    ]
    db = small_db(flight=flights, ticket=tickets)
    moves_df = spark.range(1, 3).selectExpr(
        "id AS ticket_id", "id + 1 AS new_flight_id"
    )
    with pytest.raises(IntegrityError, match="ticket 1 was refused: duplicate"):
        move_stranded_tickets(spark, db, moves=moves_df, strict=True)
    assert not db.is_written("ticket")
    for _ in range(2):
        move_stranded_tickets(spark, db, moves=moves_df)
        assert collect_as_map(db["ticket"], "ticket_id", "flight_id") == {1: 1, 2: 3}


@parametrize_job(rostering.assign_missing_crew)
def test_assign_missing_crew_matches_sequential_reference(started, job, extracts):
    def has_conflict(a, b):
        times = [f[time] for time in ("departure_time", "arrival_time") for f in (a, b)]
        is_active = b["flight_status"] != "Cancelled"
        return is_active and None not in times and max(times[:2]) < min(times[2:])

    def is_available(crew_id, target_flight):
        return not any(has_conflict(target_flight, duty) for duty in duties[crew_id])

    flights = ReferenceDatabase(extracts).tables["flight"]
    duties = defaultdict(list)
    expected = []
    for assignment in (
        row for row in extracts["flight_crew"] if row["flight_id"] in flights
    ):
        duties[assignment["crew_id"]].append(flights[assignment["flight_id"]])
    crew = deduplicate_events(extracts["crew"], "crew_id")
    for understaffed in get_expected_rows(
        extracts, "flights_missing_crew", "flight_id"
    ):
        target = flights[understaffed["flight_id"]]
        for role in (
            role
            for count_col, role in REQUIRED_ROLES.items()
            if understaffed[count_col] == 0
        ):
            roster = [
                member["crew_id"] for member in crew if member["crew_role"] == role
            ]
            candidates = [
                roster[(target["flight_id"] + i + 1) % len(roster)]
                for i in range(len(roster))
            ]
            available = (
                (i, crew_id)
                for i, crew_id in enumerate(candidates)
                if is_available(crew_id, target)
            )
            skipped, crew_id = next(available, (len(roster), None))
            duties[crew_id].append(target)
            expected.append(
                target | dict(crew_role=role, crew_id=crew_id, passed_over=skipped)
            )

    db, result = started[job, extracts].result()
    assert_same_rows(result, expected)
    new_assignments = [row for row in expected if row["crew_id"] is not None]
    assert_same_rows(db["flight_crew"], extracts["flight_crew"] + new_assignments)


@parametrize_job(load_offer_batches)
def test_load_offer_batches_matches_sequential_reference(started, job, extracts):
    reference, batches, expected = ReferenceDatabase(extracts), defaultdict(list), []
    for statement in deduplicate_events(extracts["statement_log"], "log_id"):
        if (
            statement["verb"] == "insert"
            and statement["target_table"] in INSERT_TARGET_TABLES
        ):
            batch = (
                statement["login_name"],
                statement["target_table"],
                statement["logged_at"].date(),
            )
            batches[batch].append(statement)
    for (_, name, day), statements in batches.items():
        staged = copy(reference)
        staged.tables = reference.tables | {
            name: {k: dict(r) for k, r in reference.tables[name].items()}
        }
        staged.lists, staged.last_id = {"statement_log": statements}, dict(
            reference.last_id
        )
        staged.emails, staged.passports = set(reference.emails), set(
            reference.passports
        )
        if name == "aircraft":
            verdicts = staged.upsert_aircraft()[1]
        else:
            verdicts = (
                staged.register_passengers()
                if name == "passenger"
                else staged.append(name)
            )
        rejected = sum(
            row["verdict"] not in ("accepted", "inserted", "skipped")
            for row in verdicts
        )
        new_ids = (
            []
            if rejected
            else range(reference.last_id[name] + 1, staged.last_id[name] + 1)
        )
        reference = reference if rejected else staged
        counts = {
            "offers": len(statements),
            "refused_offers": rejected,
            "rows_inserted": len(new_ids),
        }
        outcome = {
            "committed": not rejected,
            "first_new_id": min(new_ids, default=None),
        }
        batch = statements[0] | {"batch_id": statements[0]["log_id"], "batch_date": day}
        expected.append(batch | counts | outcome)

    db, result = started[job, extracts].result()
    assert_same_rows(result, expected)
    for name in INSERT_TARGET_TABLES:
        assert_same_rows(db[name], reference.rows(name), BOOKINGS[name].columns)
    rolled_back = sum(db[f"{name}_undone"].count() for name in INSERT_TARGET_TABLES)
    assert rolled_back == sum(
        batch["offers"] for batch in expected if not batch["committed"]
    )


def test_load_offer_batches_is_idempotent(spark, small_db):
    times = {name: str(time) for name, time in flight(0, 1, 2).items()}
    db = small_db(statement_log=[insert(1, "flight", flight_number="ZZ1", **times)])
    for _ in range(2):
        assert collect_as_map(
            load_offer_batches(spark, db), "batch_id", "first_new_id"
        ) == {1: 1}
    assert db["flight"].count() == 1


def repaired(row):
    for (name, *other_columns), predicate in row_by_row.CHECKS.items():
        if other_columns or row.get(name) is None:
            continue
        if name in ("latitude", "longitude") and not predicate(row[name]):
            row = row | {name: None}
        for allowed in getattr(predicate, "__self__", ()):
            if row[name].strip(" ").encode().lower() == allowed.encode().lower():
                row = row | {name: allowed}
    return row


@parametrize_job(reload_quarantined_rows, ["sample", "awkward", "empty"])
def test_reload_quarantined_rows_matches_sequential_reference(started, job, extracts):
    reference = ReferenceDatabase(extracts)
    expected = []
    reference.build()
    for table in BOOKINGS:
        name, loaded, quarantined = table.name, reference.rows(table.name), []
        unmatched_keys = {tuple(row[c] for c in table.key) for row in loaded}
        existing_keys = unmatched_keys | {
            key for row in loaded for key in unique_keys(name, row)
        }
        by_passenger = group_by_passenger(loaded if name == "ticket" else [])
        for row in extracts[name]:
            quarantined += (
                []
                if (key := tuple(row[c] for c in table.key)) in unmatched_keys
                else [row]
            )
            unmatched_keys.discard(key)
        for row in sorted(
            map(repaired, quarantined), key=lambda row: row.get(table.id, 0)
        ):
            row = reference.stamped(row) if name == "ticket" else row
            keys = {tuple(row[c] for c in table.key), *unique_keys(name, row)}
            passenger_tickets = (
                by_passenger[row["passenger_id"]] if name == "ticket" else []
            )
            verdict = row_by_row.first_true(
                bad_row=row_by_row.get_violation_kinds(name, row),
                orphaned=reference.is_orphan(name, row),
                duplicated=keys & existing_keys,
                overlapping=any(overlap(row, other) for other in passenger_tickets),
                loaded=True,
            )
            if verdict == "loaded":
                existing_keys |= keys
                passenger_tickets.append(row)
                loaded.append(row)
                reference.tables.get(name, {})[row[table.key[0]]] = row
            ids = {
                "row_id": row[table.key[0]],
                "crew_id": None if table.id else row["crew_id"],
            }
            expected.append(ids | {"table_name": name, "verdict": verdict})

    db, result = started[job, extracts].result()
    assert_same_rows(result, expected, ["table_name", "row_id", "crew_id", "verdict"])
    for table in BOOKINGS:
        compared_columns = [
            column for column in table.columns if column != "aircraft_status"
        ]
        assert_same_rows(db[table.name], reference.rows(table.name), compared_columns)
    remaining = sum(
        row["copies"]
        for t in BOOKINGS
        for row in collect_rows(db[f"{t.name}_quarantine"])
    )
    assert remaining == sum(row["verdict"] != "loaded" for row in expected)
