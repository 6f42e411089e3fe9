"""Shared ingestion helpers that process each incoming row exactly once and record its verdict.

``<table>_verdicts`` holds every processed row, and ``<table>_refused`` quarantines the rejected
ones. Both are committed together with the table itself. This makes jobs idempotent and incremental:
a rerun, or a run on a feed that has grown, processes only the new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull

from skyledger.functions.choices import first_match
from skyledger.model.rules import RowRule, violates_any
from skyledger.model.table import Table
from skyledger.operators.columns import with_derived_columns
from skyledger.operators.joins import lookup
from skyledger.operators.keys import with_sequential_ids
from skyledger.operators.violations import IntegrityError
from skyledger.sources.database import Database
from skyledger.sources.offers import parse_inserts
from skyledger.sources.scratch import materialize

ACCEPTED = "accepted"
# Not an error: the row already exists.
SKIPPED = "skipped"
# Records every processed ticket change and whether it was applied.
SEEN_CHANGES_TABLE = "ticket_changes_seen"

# Jobs track their writes to a table in history tables named ``<table>_<suffix>``.
_HISTORY_TABLE_SUFFIXES = (
    "verdicts",
    "refused",
    "changes_seen",
    "moves",
    "moves_refused",
    "batched",
    "undone",
)


def filter_unprocessed(
    db: Database, table: Table, feed: DataFrame, feed_id_column: str
) -> DataFrame:
    """Return the feed rows that have no verdict in the table's ledger."""
    verdicts_table = f"{table.name}_verdicts"
    if not db.is_written(verdicts_table):
        return feed
    return lookup(
        feed, db[verdicts_table].select(feed_id_column), feed_id_column, "anti"
    )


def reset_ledger(db: Database, table_name: str) -> None:
    """Truncate the history tables of a reinitialized table, so its feeds can be reprocessed."""
    for suffix in _HISTORY_TABLE_SUFFIXES:
        if db.is_written(history_table := f"{table_name}_{suffix}"):
            db.replace(history_table, db[history_table].limit(0))


def get_pending_inserts(db: Database, table: Table, log: DataFrame | None) -> DataFrame:
    """Return the unprocessed inserts for ``table`` from ``log``, by default the statement log."""
    log = db["statement_log"] if log is None else log
    return parse_inserts(filter_unprocessed(db, table, log, "log_id"), table)


def is_pending() -> Column:
    """Return a predicate that is true for rows with no verdict yet."""
    return isnull("verdict")


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def is_rejected() -> Column:
    return ~col("verdict").isin(ACCEPTED, SKIPPED)


def raise_on_rejection(offers: DataFrame, id_column: str) -> None:
    """Raise ``IntegrityError`` identifying the first rejected row, if there is one."""
    if (
        first := offers.filter(is_rejected())
        .select(id_column, "verdict")
        .orderBy(id_column)
        .first()
    ):
        raise IntegrityError(
            f"{id_column.removesuffix('_id')} {first[0]} was refused: {first[1]}"
        )


def assign_verdicts(offers: DataFrame, **conditions: Column) -> DataFrame:
    """Set each pending row's verdict to the name of the first condition it matches."""
    verdict = first_match((condition, name) for name, condition in conditions.items())
    return offers.withColumn("verdict", coalesce("verdict", verdict))


def reject_invalid_rows(offers: DataFrame, table: Table) -> DataFrame:
    return assign_verdicts(offers, bad_row=violates_any(table.rules_of(RowRule)))


def commit_verdicts(
    db: Database, table: Table, offers: DataFrame, append: bool = False
) -> DataFrame:
    """Accept the rows that are still pending, and commit all verdicts and the quarantined rows.

    With ``append``, the accepted rows are also appended to the table. Returns the stored verdicts.
    """
    with db.commit():
        verdicts = db.append(
            f"{table.name}_verdicts", offers.fillna(ACCEPTED, "verdict")
        )
        rejected = verdicts.filter(is_rejected())
        accepted = {table.name: verdicts.filter(is_accepted())} if append else {}
        db.append_all({f"{table.name}_refused": rejected, **accepted})
    return verdicts


def insert_pending_rows(
    db: Database,
    table: Table,
    offers: DataFrame,
    feed_id_column: str,
    ids_above: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert the pending rows with the next sequential ids in feed order, and record all verdicts.

    With ``strict``, any rejection raises ``IntegrityError`` before anything is written.
    """
    max_id = db.highest_id(table.name)
    id_offset = max_id if ids_above is None else max(max_id, ids_above)
    offers = materialize(with_derived_columns(offers, table))
    if strict:
        raise_on_rejection(offers, feed_id_column)
    with db.commit():
        backfill_derived_columns(db, table)
        rows_with_ids = with_sequential_ids(
            offers, table.id, [feed_id_column], id_offset, where=is_pending()
        )
        return commit_verdicts(db, table, rows_with_ids, append=True)


def backfill_derived_columns(db: Database, table: Table) -> None:
    """Add missing derived columns to a stored table before appending rows that include them."""
    if any(derived.name not in db[table.name].columns for derived in table.derived):
        db.replace(table.name, with_derived_columns(db[table.name], table))
