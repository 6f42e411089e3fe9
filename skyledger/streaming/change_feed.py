"""Streaming jobs over the change data capture (CDC) feed of committed ticket changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from skyledger.functions.numbers import MONEY_TOTAL_TYPE
from skyledger.model.feeds import (
    AFTER_IMAGE_COLUMNS,
    IS_CHECK_IN,
    IS_DELETE,
    TICKET_CHANGES,
)
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.keys import get_latest_per_key
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import materialize
from skyledger.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    deduplicate_stream,
    materialize_batch,
    read_feed,
    run_until_caught_up,
)
from skyledger.streaming.upserts import UpsertTable, build_pushdown_filter, store_sorted


def stream_ticket_mirror(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert the latest values of each changed ticket into ``ticket_mirror``.

    Deleted tickets are kept as tombstones so that a late change cannot reinsert them.
    """
    db = connect(spark, source)
    is_deleted = expr(IS_DELETE)
    changes_df = read_feed(db, TICKET_CHANGES, batches).select(
        "ticket_id",
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_deleted.alias("deleted"),
        *(
            when(~is_deleted, col(column)).alias(column)
            for column in AFTER_IMAGE_COLUMNS
        ),
    )
    mirror_table = UpsertTable(db, "ticket_mirror", ["ticket_id"])
    latest_df = get_latest_per_key(changes_df, mirror_table.key, "last_change_id")
    run_until_caught_up(db, mirror_table.name, latest_df, mirror_table.upsert, "update")
    return mirror_table.current()


def stream_check_ins(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Append a row to ``bag_updates`` for each of a ticket's bags when the ticket is checked in.

    Each micro-batch looks up its tickets in ``bags_by_ticket``, a sorted copy of the baggage table
    that a run rebuilds only if that table has been written to since the last build.
    """
    db = connect(spark, source)
    bags_by_ticket_df = _get_bags_by_ticket(db)
    stream_df = read_feed(db, TICKET_CHANGES, batches).filter(IS_CHECK_IN)
    stream_df = stream_df.select("change_id", "ticket_id", "changed_at")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        check_ins_df = materialize_batch(db, batch_df)
        bags_df = check_ins_df.join(
            bags_by_ticket_df.filter(build_pushdown_filter(check_ins_df, "ticket_id")),
            "ticket_id",
        )
        updates_df = bags_df.select(
            "change_id",
            "baggage_id",
            "ticket_id",
            col("baggage_status").alias("stored_status"),
            lit("Checked-In").alias("baggage_status"),
            col("changed_at").alias("checked_in_time"),
        )
        db.append("bag_updates", updates_df)

    run_until_caught_up(
        db, "check_ins", deduplicate_stream(stream_df, TICKET_CHANGES), write_batch
    )
    return db["bag_updates"]


def stream_booking_totals(
    spark: SparkSession, source: Source, *, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain the ticket count and total of each booking in the change feed in ``booking_totals``.

    The first run snapshots the stored fares and their per-booking totals into tables sorted for
    lookups. ``ticket_fares`` then tracks the booking and fare of each changed ticket. A micro-batch
    looks up only its own tickets and applies the delta between their stored state and each newer
    change to the booking totals. Stale and duplicate changes therefore do not affect the totals.
    """
    db = connect(spark, source)
    fares_table = UpsertTable(db, "ticket_fares", ["ticket_id"])
    totals_table = UpsertTable(db, "booking_totals", ["reservation_id"])
    if not db.is_written("opening_fares"):
        snapshot_df = db["ticket"].select("ticket_id", "reservation_id", "fare")
        with db.commit():
            store_sorted(db, "opening_fares", snapshot_df, "ticket_id")
            store_sorted(
                db,
                "opening_totals",
                _sum_by_booking(_get_booking_contributions(snapshot_df)),
                "reservation_id",
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transitions_df = materialize(
            _get_ticket_transitions(db, batch_df, fares_table), spark
        )
        fares_table.upsert(transitions_df.drop("before"), batch_id)
        referenced_id = explode(array("reservation_id", "old_reservation_id")).alias(
            "reservation_id"
        )
        deltas_df = _sum_by_booking(
            _get_booking_contributions(transitions_df),
            _get_booking_contributions(transitions_df.select("before.*"), sign=-1),
            batch_df.select(referenced_id, lit(True).alias("named")),
        )
        totals_table.upsert(
            _apply_deltas(db, materialize(deltas_df, spark), totals_table), batch_id
        )

    run_until_caught_up(
        db, totals_table.name, read_feed(db, TICKET_CHANGES, batches), write_batch
    )
    return totals_table.current().filter("named").drop("named")


def _get_bags_by_ticket(db: Database) -> DataFrame:
    bags_df = db["baggage"].select("ticket_id", "baggage_id", "baggage_status")
    # Every write adds a uniquely named folder, so the last folder identifies the table version.
    step = f"bags_by_ticket/{db.folders('baggage')[-1]}"
    if not db.is_done(step):
        with db.commit(step):
            store_sorted(db, "bags_by_ticket", bags_df, "ticket_id", "baggage_id")
    return db["bags_by_ticket"]


def _get_ticket_transitions(
    db: Database, batch_df: DataFrame, fares_table: UpsertTable
) -> DataFrame:
    """Return each ticket's latest change if newer than its stored state, added as ``before``."""
    reservation_id = when(~expr(IS_DELETE), col("reservation_id")).alias(
        "reservation_id"
    )
    changes_df = batch_df.select("ticket_id", "change_id", reservation_id, "fare")
    latest_df = get_latest_per_key(changes_df, ["ticket_id"], "change_id")
    # Snapshot rows have a null change id, so they sort before any change.
    history_df = db["opening_fares"].withColumn("change_id", lit(None).cast("bigint"))
    history_df = (
        union_all([history_df, fares_table.versions()])
        if fares_table.exists
        else history_df
    )
    before_df = (
        lookup(
            history_df.filter(build_pushdown_filter(batch_df, "ticket_id")),
            latest_df,
            "ticket_id",
            "semi",
        )
        .groupBy("ticket_id")
        .agg(F.max(struct("change_id", "reservation_id", "fare")).alias("before"))
    )
    joined_df = latest_df.join(before_df, "ticket_id", "left")
    return joined_df.filter("before.change_id IS NULL OR before.change_id < change_id")


def _get_booking_contributions(tickets_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return each ticket's contribution to its booking totals, negated if ``sign`` is -1."""
    exprs = (
        f"{sign} AS ticket_count",
        f"{sign} * fare AS total_price",
        "false AS named",
    )
    return tickets_df.selectExpr("reservation_id", *exprs)


def _sum_by_booking(*contribution_dfs: DataFrame) -> DataFrame:
    grouped = (
        union_all(contribution_dfs)
        .dropna(subset="reservation_id")
        .groupBy("reservation_id")
    )
    return grouped.agg(
        zeroifnull(F.sum("ticket_count")).alias("ticket_count"),
        zeroifnull(F.sum("total_price")).cast(MONEY_TOTAL_TYPE).alias("total_price"),
        bool_or("named").alias("named"),
    )


def _apply_deltas(
    db: Database, deltas_df: DataFrame, totals_table: UpsertTable
) -> DataFrame:
    """Add the deltas to each affected booking's latest totals, falling back to the snapshot."""
    keys_df = deltas_df.select("reservation_id")
    pushdown_filter = build_pushdown_filter(keys_df, "reservation_id")
    snapshot_df = lookup(
        db["opening_totals"].filter(pushdown_filter), keys_df, "reservation_id", "semi"
    )
    if not totals_table.exists:
        return _sum_by_booking(deltas_df, snapshot_df)
    latest_df = totals_table.current(matching=keys_df, where=pushdown_filter)
    return _sum_by_booking(
        deltas_df, latest_df, snapshot_df.join(latest_df, "reservation_id", "anti")
    )
