"""Tests for atomic commits, snapshot isolation and the location of intermediate results."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from skyledger import Database
from skyledger.model.bookings import AS_OF, BAGGAGE, FLIGHT
from skyledger.operators.columns import conform_to_schema, with_derived_columns
from skyledger.sources.database import UnknownTableError
from skyledger.sources.files import Folder
from skyledger.sources.scratch import materialize, get_shared_folder
from tests.support.compare import column, collect_as_map, collect_rows


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Database(spark, store=tmp_path / "a store")


def test_commit_is_atomic_across_tables(spark, reopen):
    db = reopen()
    with db.commit("both", 3):
        db.replace("a", spark.range(1))
        assert db["a"].count() == 1 and not reopen().is_written("a")
        db.replace("b", spark.range(2))
    reopened_db = reopen()
    assert (reopened_db["a"].count(), reopened_db["b"].count()) == (1, 2)
    assert reopened_db.is_done("both", 3) and not reopened_db.is_done("both", 4)


def test_failed_write_rolls_back_commit(spark, reopen):
    db = reopen()
    db.replace("a", spark.range(1))
    failing_df = spark.range(9).filter(assert_true(col("id") < 5, "bad row").isNull())
    with pytest.raises(Exception, match="bad row"):
        db.replace_all({"a": spark.range(5), "b": failing_df})
    for snapshot in (db, reopen()):
        assert snapshot["a"].count() == 1 and not snapshot.is_written("b")
    assert len(db.superseded_folders()) == 2
    assert not set(db.superseded_folders()) & set(db.folders("a"))


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, reopen):
    reopen().replace("a", spark.range(1))
    stale_db = reopen()
    reopen().replace("a", spark.range(2))
    assert stale_db["a"].count() == 1
    with pytest.raises(FileExistsError):
        stale_db.replace("a", spark.range(3))
    assert reopen()["a"].count() == 2


def test_reopen_finds_latest_commit(reopen):
    for position in range(10):
        with reopen().commit("count", position):
            pass
        assert reopen().is_done("count", position)


def test_append_does_not_rewrite_extract(spark, small_db):
    db = small_db(flight_crew=[{"flight_id": 1, "crew_id": 2}])
    extract_folders = db.folders("flight_crew")
    db.append("flight_crew", spark.sql("SELECT 4 AS crew_id, 3 AS flight_id"))
    assert collect_as_map(db["flight_crew"], "flight_id", "crew_id") == {1: 2, 3: 4}
    assert db.folders("flight_crew")[:1] == extract_folders


def test_unknown_table_error_includes_table_name(reopen):
    with pytest.raises(UnknownTableError, match="no table named ticket"):
        reopen()["ticket"]


def test_stored_derived_column_is_recomputed_when_inputs_change(small_db):
    db = small_db(
        flight=[{"flight_id": 1, "departure_time": AS_OF, "arrival_time": AS_OF}]
    )
    db.replace("flight", with_derived_columns(db["flight"], FLIGHT))
    db.replace(
        "flight",
        db["flight"].withColumn("arrival_time", lit(AS_OF + timedelta(hours=2))),
    )
    assert column(db["flight"], "flight_duration") == [timedelta(hours=2)]


def test_default_applies_to_missing_column_but_not_explicit_null(spark):
    input_df = spark.sql("SELECT NULL AS baggage_status, 7 AS weight_kg")
    [bag] = collect_rows(conform_to_schema(input_df, BAGGAGE, lit(AS_OF)))
    assert bag == dict.fromkeys(BAGGAGE.columns) | {
        "weight_kg": 7,
        "checked_in_time": AS_OF,
    }


def test_intermediate_results_and_default_store_use_shared_folder(spark):
    shared_path = Folder(spark, get_shared_folder(spark)).qualified()
    for path in [*materialize(spark.range(3)).inputFiles(), Database(spark).store]:
        assert Folder(spark, path).qualified().startswith(shared_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
