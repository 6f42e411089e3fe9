"""Streaming job over the statement log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from skyledger.model.feeds import STATEMENT_LOG
from skyledger.model.grants import GRANTS, Grant, is_permitted
from skyledger.sources.database import Source, connect
from skyledger.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    deduplicate_stream,
    read_feed,
    run_until_caught_up,
)
from skyledger.streaming.upserts import UpsertTable


def stream_access_denials(
    spark: SparkSession,
    source: Source,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    grants: Sequence[Grant] = GRANTS,
) -> DataFrame:
    """Count statements and denials per login and hour, and return the rows with a denial.

    All hourly counts are stored in ``hourly_access``.
    """
    db = connect(spark, source)
    statements_df = read_feed(db, STATEMENT_LOG, batches).select(
        "log_id", "logged_at", "login_name", is_permitted(grants).alias("permitted")
    )
    counts_df = (
        deduplicate_stream(statements_df, STATEMENT_LOG)
        .groupBy(window("logged_at", "1 hour"), "login_name")
        .agg(
            count("*").alias("statements"), count_if(~col("permitted")).alias("denied")
        )
        .select(
            col("window.start").alias("hour_start"),
            "login_name",
            "statements",
            "denied",
        )
    )
    hourly_table = UpsertTable(db, "hourly_access", ["hour_start", "login_name"])
    run_until_caught_up(db, hourly_table.name, counts_df, hourly_table.upsert, "update")
    return hourly_table.current().filter("denied > 0")
