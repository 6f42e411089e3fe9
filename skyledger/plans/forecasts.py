"""Prediction jobs. Each trains on the rows before ``split`` and scores the later rows.

To avoid target leakage, no feature uses data that is only known after the event, such as a status
or an actual time. The actual outcome is returned with each prediction, so accuracy can be measured
on held-out rows.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    hour,
    isnotnull,
    log,
    month,
    when,
)

from skyledger.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    elapsed_micros,
)
from skyledger.model.bookings import (
    ARRIVAL_AFTER_DEPARTURE,
    CABINS,
    DELAY_THRESHOLD_MINUTES,
    SCHEDULE_COLUMNS,
)
from skyledger.operators.joins import lookup
from skyledger.operators.learning import (
    FeatureSpec,
    quantize_log_scale,
    fit_predict,
    piecewise_linear_features,
    fourier_features,
)
from skyledger.sources.database import Source, connect

TRAIN_TEST_SPLIT_DATE = datetime(2025, 1, 1, tzinfo=UTC)

# Knots of the piecewise linear features: the points at which the slope may change.
LEAD_DAYS = (1, 3, 7, 14, 30, 60, 90, 180)
FLIGHT_HOURS = (0.5, 1, 1.5, 2, 3, 4, 6, 8, 12, 18)
PARTY_SIZES = (1, 4, 8)


def predict_booking_cancellation(
    spark: SparkSession, source: Source, *, split: datetime = TRAIN_TEST_SPLIT_DATE
) -> DataFrame:
    """Predict each booking's cancellation probability from channel, lead time and party size."""
    db = connect(spark, source)
    status = col("reservation_status")
    labeled_bookings = db["reservation"].filter(status.isin("Confirmed", "Cancelled"))
    departures = db["flight"].select("flight_id", "departure_time")
    itineraries = (
        lookup(
            db["ticket"].select("reservation_id", "flight_id"), departures, "flight_id"
        )
        .groupBy("reservation_id")
        .agg(
            F.min("departure_time").alias("departure_time"), count("*").alias("tickets")
        )
    )
    bookings = labeled_bookings.join(itineraries, "reservation_id", "left")
    features = FeatureSpec(
        inputs={
            "channel": col("channel"),
            "lead_days": _lead_days(),
            "party": quantize_log_scale(
                col("tickets"), PARTY_SIZES[0], PARTY_SIZES[-1], 2
            ),
        },
        numbers=[
            *piecewise_linear_features(col("lead_days"), LEAD_DAYS),
            *piecewise_linear_features(col("party"), PARTY_SIZES),
        ],
        categories=["channel"],
        buckets=4096,
    )
    return fit_predict(
        bookings.withColumn("cancelled", status == "Cancelled"),
        features,
        label=col("cancelled"),
        is_past=col("reservation_timestamp") < split,
        keep=["reservation_id", "cancelled"],
    ).withColumnRenamed("prediction", "probability")


def predict_late_departure(
    spark: SparkSession, source: Source, *, split: datetime = TRAIN_TEST_SPLIT_DATE
) -> DataFrame:
    """Predict each flight's probability of departing late from origin, time of day and season."""
    db = connect(spark, source)
    delay = elapsed_micros("departure_time", "actual_departure")
    flights = db["flight"].withColumn(
        "late", delay > DELAY_THRESHOLD_MINUTES * MICROS_PER_MINUTE
    )
    features = FeatureSpec(
        inputs={
            "origin": col("departure_airport_id"),
            "hour": hour("departure_time"),
            "month": month("departure_time"),
        },
        numbers=[
            *fourier_features(col("hour"), 24, 2),
            *fourier_features(col("month"), 12, 2),
        ],
        categories=["origin"],
        buckets=4096,
    )
    return fit_predict(
        flights.filter(isnotnull("late")),
        features,
        label=col("late"),
        is_past=col("departure_time") < split,
        keep=["flight_id", "late"],
    ).withColumnRenamed("prediction", "probability")


def predict_ticket_fare(
    spark: SparkSession, source: Source, *, split: datetime = TRAIN_TEST_SPLIT_DATE
) -> DataFrame:
    """Predict each ticket's typical fare from cabin, channel, flight duration and lead time.

    These effects are multiplicative, so the model is fit on log fare and predictions are positive.
    """
    db = connect(spark, source)
    bookings = db["reservation"].select(
        "reservation_id", "reservation_timestamp", "channel"
    )
    tickets = lookup(
        db["ticket"].drop(*SCHEDULE_COLUMNS), bookings, "reservation_id", "inner"
    )
    tickets = lookup(
        tickets,
        db["flight"].select("flight_id", *SCHEDULE_COLUMNS),
        "flight_id",
        "inner",
    )
    duration_hours = when(
        expr(ARRIVAL_AFTER_DEPARTURE),
        elapsed_micros(*SCHEDULE_COLUMNS) / MICROS_PER_HOUR,
    )
    features = FeatureSpec(
        inputs={
            "cabin": col("cabin_class"),
            "channel": col("channel"),
            "hours": quantize_log_scale(
                duration_hours, FLIGHT_HOURS[0], FLIGHT_HOURS[-1], 12
            ),
            "lead_days": _lead_days(),
        },
        numbers=[
            *(col("cabin") == cabin for cabin in CABINS),
            *piecewise_linear_features(col("hours"), FLIGHT_HOURS),
            *piecewise_linear_features(col("lead_days"), LEAD_DAYS),
        ],
        categories=["channel"],
    )
    predictions = fit_predict(
        tickets,
        features,
        label=when(col("fare") > 0, log("fare")),
        is_past=col("reservation_timestamp") < split,
        keep=["ticket_id", "fare"],
    )
    return predictions.select(
        "ticket_id", "fare", exp("prediction").alias("predicted_fare")
    )


def _lead_days() -> Column:
    days = elapsed_micros("reservation_timestamp", "departure_time") / MICROS_PER_DAY
    return quantize_log_scale(days, LEAD_DAYS[0], LEAD_DAYS[-1], 3)
