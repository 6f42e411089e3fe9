"""Run the bulk change script as a single resumable job."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.model.bookings import RETENTION_CUTOFF
from skyledger.operators.joins import union_all
from skyledger.plans import deletes, intake, updates
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates

_TABLES_WITH_STATUS = ("aircraft", "reservation", "flight", "ticket", "baggage")


def run_change_script(
    spark: SparkSession,
    source: Source,
    *,
    run: str = "change_script",
    seed: int = 0,
    log: DataFrame | None = None,
) -> DataFrame:
    """Run the eleven bulk changes in order, and return row counts by table and status.

    Each step is committed separately and recorded under the name ``run``. Rerunning with the same
    store and name resumes after the last committed step.
    """
    db = connect(spark, source)
    # Extend the cutoff by one second so the purge includes the bookings that were just backdated.
    purge_before = RETENTION_CUTOFF + timedelta(seconds=1)
    steps = (
        (updates.backfill_ticket_times, {"keep_result": False}),
        (updates.backdate_bookings, {}),
        (deletes.purge_cancelled_bookings, {"before": purge_before}),
        (intake.upsert_aircraft, {"log": log}),
        (intake.register_passengers, {"log": log}),
        (updates.reassign_booking_status, {}),
        (updates.reassign_flight_status, {}),
        (updates.reprice_tickets, {"seed": seed}),
        (updates.mark_baggage, {}),
        (intake.append_flights, {"log": log}),
        (updates.redirect_flights, {}),
    )
    for job, options in steps:
        step_id = f"{run}/{job.__name__}"
        if not db.is_done(step_id):
            with discarding_intermediates(spark), db.commit(step_id):
                job(spark, db, **options)
    return _count_rows_by_status(db)


def _count_rows_by_status(db: Database) -> DataFrame:
    counts = {
        name: db[name].groupBy(col(f"{name}_status").alias("status")).count()
        for name in _TABLES_WITH_STATUS
    }
    counts["passenger"] = db["passenger"].groupBy().count()
    combined = union_all(
        df.withColumn("table_name", lit(name)) for name, df in counts.items()
    )
    return combined.select("table_name", "status", col("count").alias("row_count"))
