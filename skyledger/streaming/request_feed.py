"""Streaming jobs over the ticket request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, nullif, window

from skyledger.model.bookings import CANCELLED_FLIGHT, ROUTE_COLUMNS, TICKET_OVERLAP
from skyledger.model.feeds import TICKET_REQUESTS
from skyledger.operators.admission import admit_in_order
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.periods import INTERVAL_COLUMNS, is_valid_interval
from skyledger.operators.violations import with_rule_interval
from skyledger.plans.business_rules import (
    reject_cancelled_flight_requests,
    enrich_with_flight_times,
)
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.offers import parse_ticket_requests
from skyledger.sources.scratch import materialize
from skyledger.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    deduplicate_stream,
    materialize_batch,
    read_feed,
    run_until_caught_up,
)
from skyledger.streaming.upserts import UpsertTable, build_pushdown_filter


def stream_admit_tickets(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Enrich incoming requests with flight times and reject those for cancelled flights.

    Each request is appended exactly once, to either ``admitted_requests`` or ``refused_requests``.
    """
    db = connect(spark, source)
    output_filters = {
        "admitted_requests": "admitted",
        "refused_requests": "NOT admitted",
    }

    def write_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = reject_cancelled_flight_requests(
            materialize_batch(db, batch_df), db["flight"]
        )
        db.append_all(
            {
                name: validated_df.filter(condition)
                for name, condition in output_filters.items()
            }
        )

    run_until_caught_up(
        db, "admit_tickets", _read_request_stream(db, batches), write_batch
    )
    return union_all(db[name] for name in output_filters)


def stream_route_demand(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Count requests per route in ``route_demand``, over seven-day windows sliding at midnight."""
    db = connect(spark, source)
    routes_df = (
        db["flight"]
        .dropna(subset=ROUTE_COLUMNS)
        .select("flight_id", *ROUTE_COLUMNS, "flight_status")
    )
    demand_table = UpsertTable(db, "route_demand", ["window_start", *ROUTE_COLUMNS])
    is_cancelled = F.expr(CANCELLED_FLIGHT)
    aggregations = {
        "requests": count("*"),
        "on_cancelled_flights": count_if(is_cancelled),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sliding_window = window("requested_at", "7 days", "1 day")
        totals_df = (
            lookup(materialize_batch(db, batch_df), routes_df, "flight_id", "inner")
            .groupBy(sliding_window["start"].alias("window_start"), *ROUTE_COLUMNS)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        if demand_table.exists:
            combined_df = totals_df.unionByName(
                demand_table.current(matching=totals_df.select(*demand_table.key))
            )
            totals_df = combined_df.groupBy(*demand_table.key).agg(
                *(F.sum(name).alias(name) for name in aggregations)
            )
        demand_table.upsert(totals_df, batch_id)

    run_until_caught_up(
        db, demand_table.name, _read_request_stream(db, batches), write_batch
    )
    return demand_table.current()


def stream_overlap_guard(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Admit each request unless it overlaps an admitted one with the same passenger and a lower id.

    A late request can change the decisions for higher ids, so the state is the passenger's full
    request history. It is stored in the ``overlap_verdicts`` table rather than in one state row per
    passenger, so that a skewed passenger key is spread across many tasks. Each micro-batch reads
    only the Parquet pages of that table that contain its own passengers.
    """
    db = connect(spark, source)
    decisions_table = UpsertTable(
        db, "overlap_verdicts", ["request_id"], sorted_by="owner"
    )
    state_columns = ("request_id", "passenger_id", *INTERVAL_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_with_flight_times(
            parse_ticket_requests(batch_df, db.model["ticket"]), db["flight"]
        )
        requests_df = (
            with_rule_interval(enriched_df, TICKET_OVERLAP)
            .select(*state_columns)
            .distinct()
        )
        requests_df = requests_df.selectExpr(
            "*", "true AS is_new", "CAST(NULL AS bigint) AS blocked_by"
        )
        if decisions_table.exists:
            requests_df = _with_affected_requests(
                materialize(requests_df, spark), decisions_table
            )
        requests_df = materialize(requests_df, spark)
        candidates_df = requests_df.filter(is_valid_interval()).withColumn(
            "id", col("request_id")
        )
        evaluated_df = lookup(
            requests_df, admit_in_order(candidates_df), INTERVAL_COLUMNS
        )
        blocking_id = nullif("holder", "request_id")
        changed_df = evaluated_df.filter(
            col("is_new") | ~blocking_id.eqNullSafe(col("blocked_by"))
        )
        decisions_table.upsert(
            changed_df.select(*state_columns, blocking_id.alias("blocked_by")), batch_id
        )

    run_until_caught_up(
        db, decisions_table.name, read_feed(db, TICKET_REQUESTS, batches), write_batch
    )
    is_admitted = isnull("blocked_by").alias("admitted")
    return decisions_table.current().select(
        "request_id", "passenger_id", is_admitted, "blocked_by"
    )


def _read_request_stream(db: Database, batches: int) -> DataFrame:
    stream_df = read_feed(db, TICKET_REQUESTS, batches)
    requests_df = stream_df.select("request_id", "requested_at", "flight_id")
    return deduplicate_stream(requests_df, TICKET_REQUESTS)


def _with_affected_requests(
    incoming_df: DataFrame, decisions_table: UpsertTable
) -> DataFrame:
    """Return the new requests, plus stored ones that can block them or may need re-evaluation.

    A duplicate of a request with no valid interval counts as new and gets the same decision again.
    """
    owners_df = incoming_df.filter(is_valid_interval()).select("owner").distinct()
    history_df = decisions_table.current(
        matching=owners_df, where=build_pushdown_filter(owners_df, "owner")
    )
    new_df = lookup(incoming_df, history_df, "request_id", "anti")
    min_ids_df = incoming_df.groupBy("owner").agg(F.min("request_id").alias("first"))
    affected_df = lookup(history_df, min_ids_df, "owner").filter(
        "blocked_by IS NULL OR request_id > first"
    )
    return union_all([new_df, affected_df.drop("first")])
