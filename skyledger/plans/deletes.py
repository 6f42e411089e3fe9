"""Bulk deletes. Each delete updates all affected tables in one commit, so no orphans are left."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from skyledger.model.bookings import CANCELLED_FLIGHT, RETENTION_CUTOFF
from skyledger.operators.cascade import plan_delete
from skyledger.operators.joins import union_all, with_child_aggregates
from skyledger.operators.measures import compute_table_stats
from skyledger.plans import ledger
from skyledger.sources.database import Source, connect


def purge_cancelled_bookings(
    spark: SparkSession,
    source: Source,
    *,
    before: datetime = RETENTION_CUTOFF,
    price_below: float = 300,
) -> DataFrame:
    """Delete cancelled bookings below the date and price cutoffs, cascading to tickets and bags.

    Returns each deleted row with the id of the booking that caused its deletion.
    """
    db = connect(spark, source)
    is_expired = (
        (col("reservation_status") == "Cancelled")
        & (col("reservation_timestamp") < before)
        & (col("total_price") < price_below)
    )
    delete_plan = plan_delete(db, "reservation", is_expired)
    db.replace_all(delete_plan.kept)
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            col(db.model[name].id).alias("row_id"),
            col("cause").alias("reservation_id"),
        )
        for name, df in delete_plan.removed.items()
    )


def delete_cancelled_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Delete cancelled flights and their crew assignments, skipping flights that still have tickets.

    Returns every cancelled flight with its counts of blocking tickets and deleted assignments.
    """
    db = connect(spark, source)
    cancelled = db["flight"].filter(CANCELLED_FLIGHT).select("flight_id")
    delete_plan = plan_delete(db, "flight", expr(CANCELLED_FLIGHT))
    db.replace_all(delete_plan.kept)
    flights = with_child_aggregates(
        cancelled, db["ticket"], "flight_id", blocking_tickets=count("*")
    )
    return with_child_aggregates(
        flights.withColumn("deleted", col("blocking_tickets") == 0),
        delete_plan.removed["flight_crew"],
        "flight_id",
        assignments_deleted=count("*"),
    )


def delete_crew_cascade(spark: SparkSession, source: Source) -> DataFrame:
    """Delete crew members without a licence, and count the assignments deleted for each."""
    db = connect(spark, source)
    delete_plan = plan_delete(db, "crew", isnull("license_no"))
    db.replace_all(delete_plan.kept)
    return with_child_aggregates(
        delete_plan.removed["crew"].select("crew_id"),
        delete_plan.removed["flight_crew"],
        "crew_id",
        assignments_deleted=count("*"),
        flights_affected=count_distinct("flight_id"),
    )


def truncate_cascade(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "passenger",
    copy_others: bool = True,
) -> DataFrame:
    """Truncate a table and all its dependent tables, and restart their id sequences at 1.

    With ``copy_others``, tables that exist only as extracts are copied so the store is complete.
    Returns each table's row count before and after, and the next id it would assign.
    """
    db = connect(spark, source)
    truncated_tables = {table, *db.model.dependants(table)}
    stats_before = compute_table_stats(db).select(
        "table_name", col("row_count").alias("rows_before")
    )
    tables_to_copy = {
        t.name: db[t.name]
        for t in db.model
        if copy_others and not db.is_written(t.name)
    }
    with db.commit():
        db.replace_all(
            tables_to_copy | {name: db[name].limit(0) for name in truncated_tables}
        )
        for name in truncated_tables:
            ledger.reset_ledger(db, name)
    has_id_column = col("table_name").isin([t.name for t in db.model if t.id])
    stats_after = compute_table_stats(db).select(
        "table_name",
        col("row_count").alias("rows_after"),
        when(has_id_column, zeroifnull("highest_id") + 1).alias("next_id"),
    )
    return stats_before.join(stats_after, "table_name")
