"""Load offers (logged inserts) in atomic batches.

A batch holds all offers from one login to one table on one UTC day. Its outcome depends on earlier
batches only through the keys and ids they inserted, so parent tables are loaded first and all
batches for a table are validated together.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    lit,
    struct,
    to_date,
)

from skyledger.model.rules import ForeignKey
from skyledger.model.table import Table
from skyledger.operators.changes import update_from
from skyledger.operators.columns import with_derived_columns
from skyledger.operators.joins import lookup, union_all, with_match_flag
from skyledger.operators.keys import (
    get_latest_per_key,
    with_sequential_ids,
    with_key_conflict_flag,
)
from skyledger.operators.settling import iterate_to_fixed_point
from skyledger.operators.violations import with_orphan_flag
from skyledger.plans import ledger
from skyledger.plans.business_rules import apply_maintenance_status
from skyledger.plans.intake import AIRCRAFT_UPSERT_COLUMNS
from skyledger.session import map_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.offers import is_insert_into, parse_inserts
from skyledger.sources.scratch import discarding_intermediates, materialize

# Each table's unique keys, in the order they are checked, mapped to the verdict on conflict.
_ON_CONFLICT_VERDICTS = {
    "aircraft": {"registration_no": "updated"},
    "passenger": {"email": ledger.SKIPPED, "passport_no": "passport_clash"},
    "flight": {},
    "reservation": {"reference_code": "duplicate"},
    "baggage": {"tag_number": "duplicate"},
}
_TABLE_LOAD_ORDER = (("aircraft", "flight"), ("passenger", "reservation"), ("baggage",))
_IS_REJECTED = f"(verdict NOT IN ('updated', '{ledger.SKIPPED}')) IS TRUE"
_IS_INSERTED = "committed AND verdict IS NULL"
_BATCH_COLUMNS = ("batch_id", "login_name", "target_table", "batch_date")


def load_offer_batches(
    spark: SparkSession, source: Source, *, log: DataFrame | None = None
) -> DataFrame:
    """Load offers in atomic batches per login, table and day, ordered by each batch's first offer.

    Offers are validated with the same rules as the ``intake`` jobs. One rejection rolls back the
    batch, which then consumes no keys or ids and is stored in full in ``<table>_undone`` with a
    ``reason`` on each rejected offer. Returns every batch with its counts. Offers processed by an
    earlier run are skipped, so late-arriving offers form their own batch. ``log`` overrides the
    database's statement log.
    """
    db = connect(spark, source)
    log = (db["statement_log"] if log is None else log).filter(is_insert_into())
    ledger_tables = [f"{name}_batched" for name in _ON_CONFLICT_VERDICTS]
    if processed_ids := [
        db[name].select("log_id") for name in ledger_tables if db.is_written(name)
    ]:
        log = lookup(log, union_all(processed_ids), "log_id", "anti")

    def load_tables(table_names: tuple[str, ...]) -> None:
        loaded = {}
        for name in table_names:
            loaded[name] = _load_committed_batches(
                db, db.model[name], _prevalidate_inserts(db, name, log, batches, loaded)
            )

    with discarding_intermediates(spark), db.commit():
        batches = materialize(_assign_batches(log))
        map_concurrently(spark, load_tables, _TABLE_LOAD_ORDER)
    by_batch = union_all(db[name] for name in ledger_tables).groupBy(*_BATCH_COLUMNS)
    return by_batch.agg(
        count("*").alias("offers"),
        count("reason").alias("refused_offers"),
        bool_and("committed").alias("committed"),
        count("new_id").alias("rows_inserted"),
        F.min("new_id").alias("first_new_id"),
    )


def _assign_batches(log: DataFrame) -> DataFrame:
    batch_key = struct(
        "login_name", "target_table", to_date("logged_at").alias("batch_date")
    )
    offers = log.select("log_id", batch_key.alias("batch")).distinct()
    batch_ids = offers.groupBy("batch").agg(F.min("log_id").alias("batch_id"))
    return lookup(offers, batch_ids, "batch").select("log_id", "batch_id", "batch.*")


def _prevalidate_inserts(
    db: Database,
    name: str,
    log: DataFrame,
    batches: DataFrame,
    loaded: dict[str, DataFrame],
) -> DataFrame:
    """Parse a table's offers and run the checks that don't depend on which batches commit."""
    table = db.model[name]
    offers = parse_inserts(log, table).join(batches, "log_id")
    if name == "aircraft":
        offers = apply_maintenance_status(offers, col("logged_at"))
    offers = with_orphan_flag(db, ledger.reject_invalid_rows(offers, table), table)
    for key in (key for key in table.rules_of(ForeignKey) if key.parent in loaded):
        parents = loaded[key.parent].select(f"{key.parent}_id", "batch_id").dropna()
        offers = lookup(offers, parents.toDF(key.column, "parent_batch"), key.column)
        offers = offers.withColumn(
            "orphan", expr("orphan OR (parent_batch > batch_id) IS TRUE")
        )
    for key in _ON_CONFLICT_VERDICTS[name]:
        offers = with_match_flag(
            offers, db[name].select(key).distinct(), key, f"{key}_stored"
        )
    return offers.withColumns({"alone": col("verdict"), "committed": lit(False)})


def _validate_batches(name: str, offers: DataFrame) -> DataFrame:
    """Validate every batch against the current estimate of what earlier batches insert."""
    rows = offers.withColumn("verdict", col("alone")).drop("committed")
    for key, verdict in _ON_CONFLICT_VERDICTS[name].items():
        first_batch_by_key = (
            offers.filter(_IS_INSERTED)
            .groupBy(key)
            .agg(F.min("batch_id").alias("taker"))
        )
        is_eligible = ledger.is_pending() & ~col("orphan")
        rows = lookup(
            with_key_conflict_flag(rows, ["batch_id", key], "log_id", is_eligible),
            first_batch_by_key,
            key,
        )
        has_conflict = expr(f"{key}_stored OR taken OR taker < batch_id")
        rows = materialize(
            ledger.assign_verdicts(rows, **{verdict: has_conflict}).drop(
                "taken", "taker"
            )
        )
    rows = ledger.assign_verdicts(rows, orphan=col("orphan"))
    batch_status = rows.groupBy("batch_id").agg(
        (~bool_or(expr(_IS_REJECTED))).alias("committed")
    )
    return lookup(rows, batch_status, "batch_id")


def _load_committed_batches(db: Database, table: Table, offers: DataFrame) -> DataFrame:
    """Write the committed batches and return all offers, with ids assigned to inserted rows."""
    offers = iterate_to_fixed_point(
        offers, partial(_validate_batches, table.name), _IS_INSERTED
    )
    order_by = ["batch_id", "log_id"]
    max_id = db.highest_id(table.name)
    offers = materialize(
        with_sequential_ids(offers, table.id, order_by, max_id, expr(_IS_INSERTED))
    )
    ledger.backfill_derived_columns(db, table)
    audit_columns = (
        "log_id",
        *_BATCH_COLUMNS,
        f"if({_IS_REJECTED}, verdict, NULL) AS reason",
    )
    outcomes = offers.selectExpr(*audit_columns, "committed", f"{table.id} AS new_id")
    db.append_all(
        {
            table.name: with_derived_columns(offers.filter(_IS_INSERTED), table),
            f"{table.name}_batched": outcomes,
            f"{table.name}_undone": offers.filter("NOT committed").selectExpr(
                *audit_columns, "payload"
            ),
        }
    )
    if table.name == "aircraft":
        committed = offers.filter("committed").withColumn("turn", struct(*order_by))
        latest = get_latest_per_key(committed, ["registration_no"], "turn")
        updates = latest.select("registration_no", *AIRCRAFT_UPSERT_COLUMNS)
        db.replace(table.name, update_from(db[table.name], updates, "registration_no"))
    return offers
