"""Tests for the CLI and for SQL queries over the tables."""

import pytest

from skyledger.cli import main
from skyledger.jobs import discover_jobs
from tests.support.compare import column


@pytest.fixture
def run(spark, sample, tmp_path):
    def run_job(job, *options):
        main(
            [
                job,
                "--extracts",
                str(sample.folder),
                "--store",
                str(tmp_path / "store"),
                *options,
            ]
        )

    return run_job


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_report_reads_changes_from_previous_command(spark, run, tmp_path):
    run("flag_maintenance_due", "--as-of", "2099-01-01")
    run("maintenance_by_model", "--output", str(tmp_path / "result"))
    due_df = spark.read.parquet(str(tmp_path / "result")).dropna(
        subset="next_required_maintenance"
    )
    assert set(column(due_df, "aircraft_status")) == {"Maintenance"}


def test_options_are_parsed_by_type(run, capsys):
    run("top_flights_by_revenue", "--top", "2")
    assert capsys.readouterr().out.count("\n|") == 3
    run("search_crew_documents", "--pattern", '{"languages": ["No such language"]}')
    assert capsys.readouterr().out.count("\n|") == 1


def test_strict_mode_failure_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("validate_tables", "--mode", "strict")
    assert exc_info.value.code == 1
    assert "validate_tables changed nothing: airport row" in capsys.readouterr().err


def test_sql_can_query_extracts_stored_tables_and_derived_columns(
    spark, open_db, sample
):
    db = open_db(sample)
    db.replace("watched", spark.range(1, 100).toDF("flight_id"))
    query = "SELECT flight_id FROM flight JOIN watched USING (flight_id) WHERE {} ORDER BY 1"
    actual = db.sql(
        query.format("flight_duration > make_dt_interval(0, :hours)"), hours=6
    )
    expected = sample.query(
        "WITH watched (flight_id) AS (FROM range(1, 100)) "
        + query.format("arrival_time > departure_time + INTERVAL 6 HOURS")
    )
    assert column(actual, "flight_id") == column(expected, "flight_id") != []
