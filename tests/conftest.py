"""Shared fixtures: a Spark session and the sample, edge-case and empty extracts most jobs run on."""

import os
from pathlib import Path

import pytest

from skyledger import Database, build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.extracts import Extracts


@pytest.fixture(scope="session")
def spark():
    local_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", local_settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return Extracts(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return Extracts(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    seed = int(os.environ.get("AWKWARD_SEED", 1))
    return Extracts.write(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Extracts.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def extracts(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def open_db(spark, tmp_path):
    """Return a factory that opens the test's store over extracts. Reopening simulates a restart."""
    return lambda extracts: Database(spark, extracts.folder, tmp_path / "store")


@pytest.fixture
def db(open_db, extracts):
    return open_db(extracts)


@pytest.fixture
def small_db(open_db, tmp_path):
    """Return a factory that builds a database from the given rows. Omitted columns are null."""
    return lambda **tables: open_db(Extracts.write(tmp_path / "extracts", **tables))


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash_on_write(monkeypatch):
    """Simulate a job crash by making the ``nth`` write to a table fail once."""

    def inject_failure(table, nth=1):
        original_write, calls = Database._write, []

        def failing_write(self, name, *args, **kwargs):
            calls.append(name)
            if name == table and calls.count(table) == nth:
                raise InterruptedError(f"stopped before writing {name}")
            return original_write(self, name, *args, **kwargs)

        monkeypatch.setattr(Database, "_write", failing_write)

    return inject_failure
