"""Tests for the error bounds of approximate aggregates and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col

from skyledger.model.bookings import ROUTE_COLUMNS
from skyledger.operators.changes import update_where
from skyledger.plans import estimates, forecasts
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows

ALL_SIZES = pytest.mark.parametrize(
    "extracts", ["large_sample", "awkward", "empty"], indirect=True
)
TEST_PERIOD_FILTER = ">= TIMESTAMPTZ '2025-01-01 00:00:00+00'"


@ALL_SIZES
def test_approx_route_passengers(spark, extracts):
    exact = extracts.query(
        """SELECT departure_airport_id, arrival_airport_id, count(*) AS tickets,
                  count(DISTINCT passenger_id) AS passengers
           FROM ticket JOIN flight USING (flight_id)
           WHERE ticket_status <> 'Refunded' AND passenger_id IS NOT NULL
             AND departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
           GROUP BY ROLLUP (departure_airport_id, arrival_airport_id)"""
    )
    result = collect_rows(estimates.approx_route_passengers(spark, extracts.folder))
    assert_same_rows(result, exact, [*ROUTE_COLUMNS, "tickets"])
    exact_counts = {
        tuple(row[c] for c in ROUTE_COLUMNS): row["passengers"]
        for row in collect_rows(exact)
    }
    for row in result:
        expected = exact_counts[tuple(row[c] for c in ROUTE_COLUMNS)]
        assert abs(row["passengers"] - expected) <= max(3, 0.05 * expected)


@ALL_SIZES
def test_approx_fare_quantiles(spark, extracts):
    fares = defaultdict(list)
    for row in collect_rows(
        extracts.query("FROM ticket WHERE fare IS NOT NULL ORDER BY fare")
    ):
        fares[row["cabin_class"]].append(row["fare"])
    result = collect_rows(estimates.approx_fare_quantiles(spark, extracts.folder))
    assert collect_as_map(result, "cabin_class", "fares") == {
        k: len(v) for k, v in fares.items()
    }
    for row in result:
        group = fares[row["cabin_class"]]
        tolerance = 0.005 * len(group) + 1
        for name, quantile in estimates.FARE_QUANTILES.items():
            first = bisect_left(group, row[name]) + 1
            last = bisect_right(group, row[name])
            assert (
                first <= last
                and first - tolerance <= quantile * len(group) <= last + tolerance
            )


@ALL_SIZES
def test_approx_frequent_keys(spark, extracts):
    result = collect_rows(estimates.approx_frequent_keys(spark, extracts.folder))
    for table, columns in estimates.JOIN_COLUMNS.items():
        rows = extracts[table]
        for name in columns:
            counts = Counter(row[name] for row in rows if row[name] is not None)
            actual = [
                r
                for r in result
                if (r["table_name"], r["column_name"]) == (table, name)
            ]
            non_null_count = counts.total()
            frequent = {
                value
                for value, count in counts.items()
                if count >= 0.01 * non_null_count
            }
            assert frequent <= {row["key_value"] for row in actual}
            for row in actual:
                assert row["filled_rows"] == non_null_count
                assert counts[row["key_value"]] >= 0.005 * non_null_count
                assert (
                    abs(row["estimated_rows"] - counts[row["key_value"]])
                    <= 0.001 * non_null_count
                )


def roc_auc(rows, label):
    negatives = sorted(row["probability"] for row in rows if not row[label])
    positives = [row["probability"] for row in rows if row[label]]
    mean_rank = (
        fmean(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return mean_rank / len(negatives)


@ALL_SIZES
def test_predict_booking_cancellation(spark, extracts):
    result = collect_rows(
        forecasts.predict_booking_cancellation(spark, extracts.folder)
    )
    labels = extracts.query(
        f"""SELECT reservation_id, reservation_status = 'Cancelled' AS cancelled FROM reservation
            WHERE reservation_status IN ('Confirmed', 'Cancelled')
              AND reservation_timestamp {TEST_PERIOD_FILTER}"""
    )
    assert_same_rows(result, labels, labels.column_names)
    assert all(0 <= row["probability"] <= 1 for row in result)
    assert len(result) < 1000 or roc_auc(result, "cancelled") > 0.68


@ALL_SIZES
def test_predict_late_departure(spark, extracts):
    result = collect_rows(forecasts.predict_late_departure(spark, extracts.folder))
    labels = extracts.query(
        f"""SELECT flight_id, actual_departure > departure_time + INTERVAL 15 MINUTES AS late
            FROM flight WHERE actual_departure IS NOT NULL AND departure_time {TEST_PERIOD_FILTER}"""
    )
    assert_same_rows(result, labels, labels.column_names)
    assert all(0 <= row["probability"] <= 1 for row in result)
    assert len(result) < 800 or roc_auc(result, "late") > 0.65


@ALL_SIZES
def test_predict_ticket_fare(spark, extracts):
    result = collect_rows(forecasts.predict_ticket_fare(spark, extracts.folder))
    tickets = collect_rows(
        extracts.query(
            f"""SELECT ticket_id, fare, reservation_timestamp {TEST_PERIOD_FILTER} AS later
                FROM ticket JOIN flight USING (flight_id) JOIN reservation USING (reservation_id)"""
        )
    )
    assert_same_rows(
        result, [row for row in tickets if row["later"]], ["ticket_id", "fare"]
    )
    assert all(
        isfinite(row["predicted_fare"]) and row["predicted_fare"] > 0 for row in result
    )
    priced = [row for row in result if (row["fare"] or 0) > 0]
    if len(priced) >= 1000:
        baseline = median(
            t["fare"] for t in tickets if t["later"] is False and (t["fare"] or 0) > 0
        )
        mae = fmean(abs(row["predicted_fare"] - float(row["fare"])) for row in priced)
        assert mae < 0.4 * fmean(abs(baseline - row["fare"]) for row in priced)


def test_holdout_labels_do_not_leak_into_predictions(spark, open_db, sample):
    def predict_probabilities():
        predictions_df = forecasts.predict_booking_cancellation(spark, db)
        return collect_as_map(predictions_df, "reservation_id", "probability")

    db = open_db(sample)
    before = predict_probabilities()
    is_scored = col("reservation_id").isin(list(before))
    relabelled_df = update_where(
        db["reservation"], is_scored, reservation_status="Cancelled"
    )
    db.replace("reservation", relabelled_df)
    assert predict_probabilities() == pytest.approx(before, abs=1e-9)
