"""Tests that streams match their batch results across micro-batch boundaries and restarts."""

import pytest
from skyledger.streaming.change_feed import stream_check_ins
from skyledger.streaming.request_feed import stream_admit_tickets, stream_overlap_guard
from skyledger.streaming.upserts import UpsertTable, build_pushdown_filter
from tests.support.compare import assert_same_rows, column, collect_as_map
from tests.support.extracts import Extracts, write_rows
from tests.support.row_by_row import ReferenceDatabase
from tests.support.rows import flight, hour, request

# Maps each stream to its source feed and a table that it writes in every micro-batch.
STREAMS = {
    "stream_admit_tickets": ("ticket_requests", "refused_requests"),
    "stream_route_demand": ("ticket_requests", "route_demand"),
    "stream_overlap_guard": ("ticket_requests", "overlap_verdicts"),
    "stream_ticket_mirror": ("ticket_changes", "ticket_mirror"),
    "stream_check_ins": ("ticket_changes", "bag_updates"),
    "stream_booking_totals": ("ticket_changes", "booking_totals"),
    "stream_access_denials": ("statement_log", "hourly_access"),
}


class StreamingExtracts:
    """Extracts in which one feed is a directory that receives new files incrementally."""

    def __init__(self, folder, feed, **tables):
        self.folder = Extracts.write(folder, **tables | {feed: None}).folder
        self._feed = feed
        self._deliveries = folder / f"{feed}.parquet"
        self._deliveries.mkdir()

    def deliver(self, rows):
        file_index = len(list(self._deliveries.iterdir()))
        write_rows(self._deliveries / f"{file_index}.parquet", self._feed, rows)


def uncommit_last_batch(store):
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = next(store.glob("_streams/*/commits"))
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_overlap_guard_matches_reference_implementation(spark, extracts):
    verdicts_df = stream_overlap_guard(spark, extracts.folder)
    assert_same_rows(verdicts_df, ReferenceDatabase(extracts).overlap_guard())


def test_late_request_recomputes_dependent_verdicts(spark, open_db, tmp_path):
    def run_and_get_blocking_ids():
        return collect_as_map(
            stream_overlap_guard(spark, open_db(source)), "request_id", "blocked_by"
        )

    flights = [flight(1, 8, 10), flight(2, 9, 12), flight(3, 11, 13)]
    source = StreamingExtracts(tmp_path / "extracts", "ticket_requests", flight=flights)
    assert run_and_get_blocking_ids() == {}
    source.deliver([request(2, 2), request(3, 3)])
    assert run_and_get_blocking_ids() == {2: None, 3: 2}
    source.deliver([request(1, 1)])
    assert run_and_get_blocking_ids() == {1: None, 2: 1, 3: None}


def test_keeps_late_rows_and_deduplicates_with_single_state_store(
    spark, open_db, tmp_path
):
    def run_and_get_admitted_ids():
        return sorted(
            column(stream_admit_tickets(spark, open_db(source)), "request_id")
        )

    def make_request_at(hours):
        return request(hours, None, requested_at=hour(hours))

    source = StreamingExtracts(tmp_path / "extracts", "ticket_requests")
    source.deliver([make_request_at(1), make_request_at(100_000)])
    assert run_and_get_admitted_ids() == [1, 100_000]
    source.deliver(
        [make_request_at(1), make_request_at(2), make_request_at(2), request(7, None)]
    )
    assert run_and_get_admitted_ids() == [1, 2, 7, 100_000]
    assert len(list(tmp_path.glob("store/_streams/*/state/[0-9]*"))) == 1


def test_sorted_baggage_copy_is_rebuilt_only_after_baggage_write(
    spark, open_db, tmp_path
):
    def check_in(change_id):
        change = {
            "change_id": change_id,
            "changed_at": hour(1),
            "op": "update",
            "ticket_id": 1,
        }
        source.deliver([change | {"old_checked_in": False, "checked_in": True}])
        stored_statuses = collect_as_map(
            stream_check_ins(spark, open_db(source)), "change_id", "stored_status"
        )
        return stored_statuses[change_id], open_db(source).folders("bags_by_ticket")

    bags = [{"baggage_id": 1, "ticket_id": 1, "baggage_status": "Lost"}]
    source = StreamingExtracts(tmp_path / "extracts", "ticket_changes", baggage=bags)
    status, initial_dirs = check_in(1)
    assert status == "Lost" and check_in(2) == ("Lost", initial_dirs)

    db = open_db(source)
    db.replace("baggage", db["baggage"].replace("Lost", "Loaded"))
    status, rebuilt_dirs = check_in(3)
    assert status == "Loaded" and rebuilt_dirs != initial_dirs


def test_key_lookup_reads_only_matching_parquet_pages(spark, small_db):
    table = UpsertTable(small_db(), "state", ["id"])
    keys_df = spark.range(7, 1_000_000, 50_000)
    table.upsert(
        spark.range(1_000_000, numPartitions=1).selectExpr("id * 7 % 1000000 AS id"), 0
    )
    result_df = table.current(where=build_pushdown_filter(keys_df, "id"))
    assert len(result_df.collect()) == 20
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20 * 1_000


def test_upserts_are_compacted_at_max_folders(spark, small_db):
    table = UpsertTable(small_db(), "counts", ["id"], max_folders=3)
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert collect_as_map(table.current(), "id", "value") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 3,
    }
    assert len(table.db.folders("counts")) == 2
