"""Tests that replay produces the same final state as applying every event sequentially."""

from collections import Counter
from decimal import Decimal

import pytest

from skyledger.jobs import get_reference_queries
from skyledger.model.bookings import BOOKINGS
from skyledger.plans import lifetimes
from skyledger.plans.replay import FEED_ORDER, replay_all_writes
from skyledger.sources.offers import INSERT_TARGET_TABLES
from tests.support.awkward import make_interleaved_tables
from tests.support.compare import assert_same_rows, column, collect_as_map, collect_rows
from tests.support.extracts import Extracts
from tests.support.row_by_row import EARLIEST, ReferenceDatabase, deduplicate_events
from tests.support.rows import flight, hour, insert, request


def build_event_timeline(extracts):
    events = []
    for rank, feed in enumerate(FEED_ORDER):
        max_event_time = EARLIEST
        for event in deduplicate_events(extracts[feed.name], feed.id):
            max_event_time = max(max_event_time, event[feed.time] or max_event_time)
            events.append((max_event_time, rank, event[feed.id], feed.name, event))
    return [event[3:] for event in sorted(events)]


def run_reference_replay(extracts):
    """Return the final reference database and verdicts for ticket requests and child inserts."""
    reference_db = ReferenceDatabase(extracts)
    verdicts = {name: [] for name in (*INSERT_TARGET_TABLES, "ticket")}
    denied_log_ids = set(
        column(extracts.query(get_reference_queries()["audit_access"]), "log_id")
    )
    used_ticket_ids = column(
        extracts["ticket"] + extracts["ticket_changes"], "ticket_id"
    )
    for feed, event in build_event_timeline(extracts):
        reference_db.lists[feed] = [event]
        if feed == "ticket_changes":
            reference_db.apply_change(event)
            reference_db.pass_on_to_bags([event])
        elif feed == "ticket_requests":
            verdicts["ticket"] += reference_db.judge_requests(
                ids_above=max(used_ticket_ids, default=None)
            )
        elif (
            event["log_id"] in denied_log_ids
            or event["target_table"] not in INSERT_TARGET_TABLES
        ):
            continue
        elif event["target_table"] == "aircraft":
            reference_db.upsert_aircraft()
        elif event["target_table"] == "passenger":
            reference_db.register_passengers()
        else:
            verdicts[event["target_table"]] += reference_db.append(
                event["target_table"]
            )
    reference_db.settle_totals()
    return reference_db, verdicts


@pytest.fixture
def interleaved(tmp_path):
    return Extracts.write(tmp_path / "extracts", **make_interleaved_tables(10))


@pytest.mark.parametrize(
    "extracts", ["sample", "awkward", "interleaved", "empty"], indirect=True
)
def test_replay_matches_reference_and_is_idempotent(spark, db, extracts):
    summary = collect_rows(replay_all_writes(spark, db))
    reference_db, verdicts = run_reference_replay(extracts)
    for name in ("flight", "reservation", "ticket", "baggage"):
        id_column = "request_id" if name == "ticket" else "log_id"
        assert_same_rows(db[f"{name}_verdicts"], verdicts[name], [id_column, "verdict"])
    for table in BOOKINGS:
        assert_same_rows(db[table.name], reference_db.rows(table.name), table.columns)

    writes_per_feed = Counter()
    for row in summary:
        writes_per_feed[row["feed"]] += row["writes"]
    assert writes_per_feed == Counter(
        feed
        for feed, event in build_event_timeline(extracts)
        if feed != "statement_log"
        or (event["verb"] == "insert" and event["target_table"] in INSERT_TARGET_TABLES)
    )
    ticket_dirs = db.folders("ticket")
    assert (
        collect_rows(replay_all_writes(spark, db)) == summary
        and db.folders("ticket") == ticket_dirs
    )


def test_events_are_validated_against_point_in_time_state(spark, small_db):
    def make_baggage_insert(log_id, at, ticket_id):
        return insert(
            log_id, "baggage", at, ticket_id=ticket_id, tag_number="T", weight_kg="9"
        )

    new_flight = {name: str(value) for name, value in flight(0, 70, 72).items()}
    db = small_db(
        passenger=[{"passenger_id": 1}],
        reservation=[{"reservation_id": 1}],
        flight=[flight(1, 50, 53), flight(2, 52, 54)],
        ticket=[
            flight(1, 50, 53)
            | {"ticket_id": 1, "passenger_id": 1, "ticket_status": "Valid"}
        ],
        baggage=[{"baggage_id": 1, "ticket_id": 1, "tag_number": "T"}],
        ticket_changes=[
            {"change_id": 1, "changed_at": hour(3), "op": "delete", "ticket_id": 1}
        ],
        ticket_requests=[
            request(1, 2, requested_at=hour(1)),
            request(2, 3, requested_at=hour(4)),
            request(3, 2, requested_at=hour(2)),
            request(4, 3, requested_at=hour(6)),
        ],
        statement_log=[
            make_baggage_insert(1, at=2, ticket_id=1),
            insert(2, "flight", at=5, flight_number="ZZ3", **new_flight),
            make_baggage_insert(3, at=5, ticket_id=3),
            make_baggage_insert(4, at=7, ticket_id=3) | {"role_names": ["operations"]},
            make_baggage_insert(5, at=7, ticket_id=3),
        ],
    )
    replay_all_writes(spark, db)
    ticket_verdicts = collect_as_map(db["ticket_verdicts"], "request_id", "verdict")
    assert ticket_verdicts == {1: "overlap", 2: "orphan", 3: "accepted", 4: "accepted"}
    baggage_verdicts = collect_as_map(db["baggage_verdicts"], "log_id", "verdict")
    assert baggage_verdicts == {1: "duplicate", 3: "orphan", 5: "accepted"}
    assert collect_as_map(db["baggage"], "baggage_id", "ticket_id") == {2: 3}
    assert column(db["reservation"], "total_price") == [Decimal("20.02")]


def test_incremental_run_applies_and_reports_only_new_events(spark, small_db):
    def make_change(change_id, op, ticket_id):
        return dict(
            change_id=change_id, changed_at=hour(change_id), op=op, ticket_id=ticket_id
        )

    tables = {
        "passenger": [{"passenger_id": 1}],
        "reservation": [{"reservation_id": 1}],
        "flight": [flight(1, 50, 52), flight(2, 60, 62)],
        "ticket": [{"ticket_id": 1}, {"ticket_id": 2}],
        "ticket_changes": [make_change(2, "delete", 1)],
        "ticket_requests": [request(1, 1, requested_at=hour(1))],
        "statement_log": [
            insert(1, "baggage", 2, ticket_id=3, tag_number="T", weight_kg="9")
        ],
    }
    replay_all_writes(spark, small_db(**tables))
    tables["ticket_changes"] += [
        make_change(1, "update", 1),
        make_change(3, "delete", 2),
    ]
    tables["ticket_changes"] += [make_change(4, "insert", 3)]
    tables["ticket_requests"] += [
        request(n + 1, n, requested_at=hour(5)) for n in (1, 2)
    ]
    db = small_db(**tables)
    summary = collect_rows(replay_all_writes(spark, db).filter("table_name = 'ticket'"))
    expected = {
        "delete": 2,
        "insert": 1,
        "superseded": 1,
        "accepted": 2,
        "duplicate": 1,
    }
    assert collect_as_map(summary, "outcome", "writes") == expected
    assert collect_as_map(db["ticket"], "ticket_id", "flight_id") == {
        3: None,
        4: 1,
        5: 2,
    }
    assert column(db["baggage"], "ticket_id") == [4]


def test_overlap_search_skips_changes_unrelated_to_requests(
    spark, small_db, monkeypatch
):
    input_counts = []

    def record_input_counts(search_fn):
        def wrapper(probes_df, versions_df):
            input_counts.append((probes_df.count(), versions_df.count()))
            return search_fn(probes_df, versions_df)

        return wrapper

    for name in ("ids_overlapping", "ids_overlapping_at"):
        monkeypatch.setattr(
            lifetimes, name, record_input_counts(getattr(lifetimes, name))
        )
    base_insert = {
        "changed_at": hour(0),
        "op": "insert",
        "flight_id": 1,
        "ticket_status": "Valid",
    }
    db = small_db(
        passenger=[{"passenger_id": 1}, {"passenger_id": 99}],
        reservation=[{"reservation_id": 1}],
        flight=[flight(1, 50, 53), flight(2, 52, 54)],
        ticket_changes=[
            base_insert | dict(change_id=n, ticket_id=n, passenger_id=n)
            for n in range(50)
        ],
        ticket_requests=[
            request(1, 1, requested_at=hour(1)),
            request(2, 2, requested_at=hour(1)),
            request(3, 2, requested_at=hour(1), passenger_id=99),
        ],
    )
    replay_all_writes(spark, db)
    verdicts = collect_as_map(db["ticket_verdicts"], "request_id", "verdict")
    assert verdicts == {1: "duplicate", 2: "overlap", 3: "accepted"}
    assert sorted(input_counts) == [(1, 1), (2, 1)]
