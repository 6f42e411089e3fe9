"""Tests that every job with a reference SQL query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import discover_jobs, get_reference_queries
from tests.support.compare import assert_same_rows, column

JOBS = discover_jobs()
STATEMENTS = get_reference_queries()

# Column used to verify the row order of each sorted result. Ties may appear in any order.
SORT_COLUMNS = {
    "fare_by_cabin": "average_fare",
    "monthly_revenue": "month",
    "delays_by_airport": "delayed_flights",
    "lost_bags_by_route": "lost_bags",
    "top_flights_by_revenue": "flight_id",
    "flights_by_status": "number_of_flights",
    "bag_weight_by_cabin": "average_baggage_weight",
    "top_cancelling_passengers": "passenger_id",
    "flights_longer_than_average": "duration_seconds",
    "maintenance_by_model": "next_required_maintenance",
    "arrivals_by_airport": "incoming_flights",
    "scan_table": "reservation_id",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the jobs for all selected cases concurrently, as a single job leaves most cores idle."""

    def run_job(name, extracts):
        return JOBS[name](spark, extracts.folder).toArrow()

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if "results" in test.fixturenames
    ]
    cases = [
        (case["name"], request.getfixturevalue(case["extracts"]))
        for case in selected_params
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_query(results, extracts, name):
    actual = results[name, extracts].result()
    expected = extracts.query(STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected, actual.column_names)
    if name in SORT_COLUMNS:
        assert column(actual, SORT_COLUMNS[name]) == column(
            expected, SORT_COLUMNS[name]
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_query_returns_rows_on_sample_data(sample, name):
    assert sample.query(STATEMENTS[name]).num_rows > 0
