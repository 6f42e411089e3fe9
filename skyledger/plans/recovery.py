"""Repair, revalidate and reload rows quarantined during a build."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, when

from skyledger.functions.choices import first_match
from skyledger.functions.text import ascii_lower
from skyledger.model.bookings import AS_OF
from skyledger.model.rules import NoOverlap, RowRule, UniqueKey, violates_any
from skyledger.model.table import Table
from skyledger.operators.admission import admit_in_order
from skyledger.operators.changes import update_from
from skyledger.operators.columns import with_derived_columns
from skyledger.operators.joins import lookup, matching, union_all, with_match_flag
from skyledger.operators.keys import with_key_conflict_flag
from skyledger.operators.periods import (
    INTERVAL_COLUMNS,
    ids_overlapping,
    is_valid_interval,
)
from skyledger.operators.settling import iterate_to_fixed_point
from skyledger.operators.violations import (
    get_rule_intervals,
    with_orphan_flag,
    with_rule_interval,
)
from skyledger.plans import ledger
from skyledger.plans.build import build_database
from skyledger.plans.business_rules import (
    apply_maintenance_status,
    enrich_with_flight_times,
)
from skyledger.session import map_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates, materialize

# Out-of-range values in these columns are set to null during repair.
COORDINATE_COLUMNS = ("latitude", "longitude")


def reload_quarantined_rows(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair quarantined rows and append those that now pass validation to their tables.

    Enum values that differ only in ASCII case or surrounding spaces are normalized, and
    out-of-range coordinates are set to null. Rows keep their ids and are validated as if
    sequentially, parent tables first. Only rejected rows remain in quarantine. If the store has no
    quarantine tables yet, ``build_database`` runs first.

    Returns each row with the ``stage`` that originally rejected it and its verdict: bad_row,
    orphaned, duplicated, overlapping or loaded.
    """
    db = connect(spark, source)
    if not all(db.is_written(f"{table.name}_quarantine") for table in db.model):
        build_database(spark, db, as_of=as_of)

    def reload_table(table: Table) -> DataFrame:
        quarantine = f"{table.name}_quarantine"
        validated = materialize(
            _validate_rows(
                db, table, _repair_rows(db[quarantine].drop("verdict"), table)
            )
        )
        accepted = with_derived_columns(validated.filter(ledger.is_pending()), table)
        if table.name == "aircraft":
            accepted = apply_maintenance_status(accepted, lit(as_of))
        db.append(table.name, accepted)
        db.replace(quarantine, validated.filter(~ledger.is_pending()))
        return validated.select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).alias("row_id"),
            (lit(None).cast("bigint") if table.id else col("crew_id")).alias("crew_id"),
            "stage",
            coalesce("verdict", lit("loaded")).alias("verdict"),
            "copies",
        )

    with discarding_intermediates(spark), db.commit():
        reports = [
            union_all(map_concurrently(spark, reload_table, g))
            for g in db.model.generations()
        ]
        report = db.replace("reload_verdicts", union_all(reports))
    return report.withColumn("copies", F.expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def _repair_rows(df: DataFrame, table: Table) -> DataFrame:
    repairs = {}
    for rule in table.rules_of(RowRule):
        if rule.allowed:
            normalized = ascii_lower(trim(rule.column))
            cases = ((normalized == value.lower(), value) for value in rule.allowed)
            repairs[rule.column] = first_match(cases, col(rule.column))
        elif rule.family == "range" and rule.column in COORDINATE_COLUMNS:
            repairs[rule.column] = when(F.expr(rule.condition), col(rule.column))
    return df.withColumns(repairs)


def _validate_rows(db: Database, table: Table, df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column, which is null for rows that can be loaded."""
    columns = [*df.columns, "verdict"]
    enriched = (
        enrich_with_flight_times(df, db["flight"]) if table.name == "ticket" else df
    )
    failures = [
        (violates_any(table.rules_of(RowRule)), "bad_row"),
        (col("orphan"), "orphaned"),
    ]
    df = with_orphan_flag(db, enriched, table, df).withColumn(
        "verdict", first_match(failures)
    )
    df = materialize(df.select(*columns))
    rejected = df.filter(~ledger.is_pending())
    pending = materialize(df.filter(ledger.is_pending()))
    candidates, keys = _with_key_columns(pending, table)
    existing, _ = _with_key_columns(db[table.name], table)
    conflicts = union_all(
        lookup(
            candidates, matching(existing.select(*key), candidates, *key), key, "semi"
        )
        for key in keys
    ).select(*table.key)
    candidates = materialize(
        with_match_flag(candidates, conflicts.distinct(), table.key, "held")
    )
    if not table.id:
        return union_all([rejected, *_deduplicate_links(candidates)]).select(*columns)
    if rules := table.rules_of(NoOverlap):
        validated = _reject_overlaps(candidates, existing, table.id, *keys[1:], *rules)
    else:
        validated = iterate_to_fixed_point(
            candidates,
            lambda df: _reject_duplicate_keys(df, table.id, keys[1:]),
            "verdict",
        )
    return update_from(df, validated.select(table.id, "verdict"), table.id)


def _with_key_columns(df: DataFrame, table: Table) -> tuple[DataFrame, list[list[str]]]:
    """Add a column per primary and unique key expression; also return each key's column names."""
    keys = [table.key, *(rule.expressions for rule in table.rules_of(UniqueKey))]
    aliased_keys = [
        {f"key{k}_{n}": expr for n, expr in enumerate(key)}
        for k, key in enumerate(keys)
    ]
    key_columns = {
        name: F.expr(expr) for key in aliased_keys for name, expr in key.items()
    }
    return df.withColumns(key_columns), [list(key) for key in aliased_keys]


def _deduplicate_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    duplicate_values = {
        "copies": F.expr("copies - if(held, 0, 1)"),
        "verdict": lit("duplicated"),
    }
    new_links = links.filter("NOT held").withColumn("copies", lit(1).cast("bigint"))
    return new_links, links.withColumns(duplicate_values).filter("copies > 0")


def _reject_duplicate_keys(
    df: DataFrame, id_column: str, keys: list[list[str]]
) -> DataFrame:
    """Reject rows that share a key with an existing row or an earlier row not yet rejected."""
    df = df.withColumn("clash", col("held"))
    for key in keys:
        df = with_key_conflict_flag(
            df, key, id_column, ledger.is_pending() & ~col("held")
        )
        df = df.withColumn("clash", F.expr("clash OR taken")).drop("taken")
    return df.withColumn("verdict", when(col("clash"), "duplicated")).drop("clash")


def _reject_overlaps(
    df: DataFrame, existing: DataFrame, id_column: str, key: list[str], rule: NoOverlap
) -> DataFrame:
    """Reject rows with a duplicate key or an overlapping interval.

    Rows with the same key share an interval, so only the first eligible one competes for it.
    """
    owners = df.select(rule.owner).distinct()
    existing_intervals = get_rule_intervals(
        lookup(existing, owners, rule.owner, "semi"), rule, id_column
    )
    overlap_ids = ids_overlapping(
        get_rule_intervals(df, rule, id_column), existing_intervals
    ).toDF(id_column)
    df = materialize(
        with_rule_interval(with_match_flag(df, overlap_ids, id_column, "overlap"), rule)
    )
    is_eligible = F.expr("NOT (held OR overlap)")
    candidates = with_key_conflict_flag(df, key, id_column, is_eligible).filter(
        is_eligible & is_valid_interval()
    )
    holders = admit_in_order(
        candidates.withColumn("id", when(~col("taken"), col(id_column)))
    )
    has_overlap = F.expr(f"overlap OR (holder < {id_column}) IS TRUE")
    df = materialize(
        lookup(df, holders, INTERVAL_COLUMNS).withColumn("overlap", has_overlap)
    )
    return ledger.assign_verdicts(
        with_key_conflict_flag(df, key, id_column, is_eligible),
        duplicated=F.expr("held OR taken"),
        overlapping=col("overlap"),
    )
