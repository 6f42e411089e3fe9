"""Tests for table exports and published reports, as read by downstream tools."""

import pyarrow.parquet as pq
import pytest

from skyledger.jobs import get_reference_queries
from skyledger.model.bookings import BOOKINGS
from skyledger.plans import publishing
from skyledger.plans.publishing import export_tables, publish_reports
from tests.support.compare import assert_same_rows, column, collect_rows


def test_export_matches_source_tables(spark, extracts, tmp_path):
    profile_df = export_tables(spark, extracts.folder, target=str(tmp_path))
    expected = []
    for table in BOOKINGS:
        rows = extracts[table.name]
        assert_same_rows(pq.read_table(tmp_path / table.name), rows, table.columns)
        for name in table.columns:
            values = [row[name] for row in rows]
            counts = {
                "null_count": values.count(None),
                "distinct_count": len(set(values) - {None}),
            }
            expected.append(
                {"table_name": table.name, "column_name": name, "row_count": len(rows)}
            )
            expected[-1].update(counts)
    assert len(expected) == 69
    assert_same_rows(profile_df, expected)


def test_export_is_idempotent_and_sorts_reservations(spark, sample, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for _ in range(2):
        export_tables(spark, sample.folder, target=str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path / "airport")), sample["airport"])
    files = sorted((tmp_path / "reservation").glob("*.parquet"))
    ids = [
        row_id
        for file in files
        for row_id in column(pq.read_table(file), "reservation_id")
    ]
    assert len(files) > 1 and ids == sorted(ids)


def test_export_only_overwrites_previous_exports(spark, small_db, tmp_path):
    db = small_db(airport=[{"airport_id": 1}])
    unrelated_dir = tmp_path / "other" / "airport"
    db.replace("airport", db["airport"])
    unrelated_dir.mkdir(parents=True)
    for target in (db.store, str(unrelated_dir.parent)):
        with pytest.raises(ValueError, match="choose another target"):
            export_tables(spark, db, target=target)
    assert db["airport"].count() == 1 and not list(unrelated_dir.iterdir())


def test_publish_overwrites_previous_output_only_if_all_reports_succeed(
    spark, sample, awkward, tmp_path, monkeypatch
):
    def assert_published(extracts, summary):
        assert len(summary) == 12
        for row in summary:
            report_dir = tmp_path / row["report_name"]
            expected = extracts.query(get_reference_queries()[row["report_name"]])
            assert_same_rows(spark.read.parquet(str(report_dir)), expected)
            assert (
                row["row_count"]
                == expected.num_rows
                == pq.read_table(report_dir).num_rows
            )
            assert row["null_cells"] == sum(
                values.null_count for values in expected.columns
            )
        expected_sorted = extracts.query(get_reference_queries()["monthly_revenue"])
        published = pq.read_table(tmp_path / "monthly_revenue")
        assert column(published, "month") == column(expected_sorted, "month")

    def failing_report(*_):
        raise InterruptedError

    first_summary = collect_rows(
        publish_reports(spark, sample.folder, target=str(tmp_path))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        reports = [*publishing.STANDARD_REPORTS, failing_report]
        patch.setattr(publishing, "STANDARD_REPORTS", reports)
        publish_reports(spark, awkward.folder, target=str(tmp_path))
    assert_published(sample, first_summary)
    assert_published(
        awkward,
        collect_rows(publish_reports(spark, awkward.folder, target=str(tmp_path))),
    )
