"""Tests for full-table validation and database builds."""

import re
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from skyledger import Database
from skyledger.model.bookings import AS_OF, BOOKINGS, PASSENGER
from skyledger.model.rules import RowRule, unique
from skyledger.operators.violations import IntegrityError, violations
from skyledger.plans import build
from skyledger.plans.build import build_database
from skyledger.plans.integrity import (
    check_columns_agree,
    check_email_format,
    validate_tables,
)
from skyledger.sources.generator import Generator
from skyledger.sources.scratch import materialize
from tests.support.compare import assert_same_rows, column, collect_as_map, collect_rows
from tests.support.row_by_row import ReferenceDatabase
from tests.support.rows import flight


def test_validation_splits_valid_and_invalid_rows(spark, db, extracts):
    summary_df = validate_tables(spark, db)
    expected = []
    reference_db = ReferenceDatabase(extracts)
    for name in (table.name for table in BOOKINGS):
        row_results = list(reference_db.faults(name))
        assert_same_rows(
            db[f"{name}_valid"], [row for row, kinds in row_results if not kinds]
        )
        assert_same_rows(
            db[f"{name}_invalid"], [row for row, kinds in row_results if kinds]
        )
        expected += [
            {
                "table_name": name,
                "rule_kind": kind,
                "bad_rows": count,
                "table_rows": len(row_results),
            }
            for kind, count in Counter(
                kind for _, kinds in row_results for kind in kinds
            ).items()
        ]
    assert_same_rows(summary_df, expected)


def test_strict_validation_raises_on_violation_and_writes_nothing(spark, small_db):
    db = small_db(flight_crew=[{"flight_id": 1, "crew_id": 2}])
    with pytest.raises(
        IntegrityError, match=r"flight_crew row \[1, 2\] breaks \w+_known"
    ):
        validate_tables(spark, db, mode="strict")
    assert not db.is_written("flight_crew_violations")


def test_rules_can_be_added_and_renamed_for_loaded_table(spark, awkward):
    stricter_table = PASSENGER.with_rule(
        RowRule("has_phone", "phone_number IS NOT NULL")
    )
    stricter_table = stricter_table.with_rule_renamed("email", "one_record_per_email")
    db = Database(spark, awkward.folder, model=BOOKINGS.with_table(stricter_table))
    validate_tables(spark, db, mode="report")
    counts = Counter(column(db["passenger_violations"], "rule_name"))
    assert counts["has_phone"] == sum(
        row["phone_number"] is None for row in awkward["passenger"]
    )
    assert counts["one_record_per_email"] and not counts["email"]
    assert not db.is_written("passenger_valid")
    phone_violations_df = check_columns_agree(spark, db).filter(
        "rule_name = 'has_phone'"
    )
    assert phone_violations_df.count() == counts["has_phone"]


def test_primary_key_check_is_distributed_across_partitions(spark, settings):
    db = Database(spark)
    db.replace_all(Generator(spark, 20_000).tables())
    db.append("ticket", db["ticket"])
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    violations_df = violations(db, BOOKINGS["ticket"])
    partition_counts = (
        violations_df.groupBy("rule_kind", spark_partition_id()).count().collect()
    )
    pk_counts = [
        row["count"] for row in partition_counts if row["rule_kind"] == "primary_key"
    ]
    assert sum(pk_counts) == 20_000 and max(pk_counts) < 8_000


def test_duplicate_or_unknown_rule_name_raises():
    with pytest.raises(ValueError, match="several rules named email"):
        PASSENGER.with_rule(unique("email"))
    with pytest.raises(KeyError, match="no rule named nickname"):
        PASSENGER.with_rule_renamed("nickname", "alias")


def test_build_loads_exactly_the_valid_rows(spark, db, extracts):
    reference_db = ReferenceDatabase(extracts)
    expected_counts = reference_db.build()
    report = collect_rows(build_database(spark, db))
    assert len(report) == 9
    for report_row in report:
        table_name = report_row.pop("table_name")
        assert Counter(report_row) == expected_counts[table_name], table_name

    for aircraft in reference_db.rows("aircraft"):
        if (
            aircraft["next_maintenance_date"]
            and aircraft["next_maintenance_date"] <= AS_OF.date()
        ):
            aircraft["aircraft_status"] = "Maintenance"
    for flight in reference_db.rows("flight"):
        flight["flight_duration"] = flight["arrival_time"] - flight["departure_time"]
    for table in BOOKINGS:
        assert_same_rows(db[table.name], reference_db.rows(table.name))
        assert not any(kinds for _, kinds in reference_db.faults(table.name))
    assert "flight_duration" in db["flight"].columns


def test_overlap_check_includes_quarantined_tickets_with_lower_ids(spark, small_db):
    generator = Generator(spark, 4)
    flights = [flight(1, 8, 10), flight(2, 9, 12), flight(3, 11, 13), flight(4, 13, 14)]
    ticket_overrides = {"passenger_id": lit(1), "flight_id": col("ticket_id")}
    db = small_db(
        passenger=collect_rows(generator.passenger()),
        reservation=collect_rows(generator.reservation()),
        flight=[row | {"flight_number": "ZZ1"} for row in flights],
        ticket=collect_rows(generator.ticket().withColumns(ticket_overrides)),
    )
    build_database(spark, db)
    stages = collect_as_map(db["ticket_quarantine"], "ticket_id", "stage")
    assert stages == {2: "overlapping", 3: "overlapping"}


def test_small_orphan_set_is_detected_without_shuffling_full_rows(
    spark, small_db, settings, monkeypatch, capsys
):
    def explain_and_materialize(df):
        if "reference_code" in df.columns:
            df.explain()
        return materialize(df)

    generator = Generator(spark, 5000)
    db = small_db(
        passenger=collect_rows(generator.passenger().filter("passenger_id <> 7")),
        reservation=collect_rows(generator.reservation()),
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    monkeypatch.setattr(build, "materialize", explain_and_materialize)
    build_database(spark, db)
    assert collect_as_map(db["reservation_quarantine"], "passenger_id", "stage") == {
        7: "orphaned"
    }
    plan = capsys.readouterr().out
    assert "reference_code" in plan and "Exchange hashpartitioning" not in plan


def test_interrupted_build_commits_nothing_and_can_be_rerun(
    spark, open_db, awkward, crash_on_write
):
    crash_on_write("flight")
    with pytest.raises(InterruptedError):
        build_database(spark, open_db(awkward))
    assert not open_db(awkward).is_written("airport")
    build_database(spark, open_db(awkward))
    assert validate_tables(spark, open_db(awkward), mode="strict").isEmpty()


def test_email_rule_matches_reference_regex_in_linear_time(spark, small_db):
    emails = [
        "".join(chars)
        for length in range(7)
        for chars in product("@.😀\n", repeat=length)
    ]
    expected = [
        n for n, email in enumerate(emails) if not re.fullmatch(r"(?s).+@.+\..+", email)
    ]
    expected.append(len(emails))
    emails += ["@" * 1_000_000, "@" * 1_000_000 + ".x", None]
    db = small_db(
        passenger=[
            {"passenger_id": n, "email": email} for n, email in enumerate(emails)
        ]
    )
    start_time = time.monotonic()
    assert sorted(column(check_email_format(spark, db), "passenger_id")) == expected
    assert time.monotonic() - start_time < 30
