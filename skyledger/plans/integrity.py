"""Full-table data quality checks: one job per rule category, and one that runs all rules.

Rules are read from the database's model, so any rule added there is checked automatically.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count_if,
    lit,
    rtrim,
    when,
    zeroifnull,
)

from skyledger.model.bookings import SCHEDULE_COLUMNS, TICKET_OVERLAP
from skyledger.model.rules import RuleCategory, RowRule, UniqueKey, violates_any
from skyledger.model.table import Table
from skyledger.operators.cascade import count_blocking_children
from skyledger.operators.joins import lookup, union_all
from skyledger.operators.keys import find_duplicate_key_rows
from skyledger.operators.measures import compute_table_stats
from skyledger.operators.periods import count_overlaps, overlapping
from skyledger.operators.violations import (
    count_bad_rows,
    has_null_key,
    find_orphans,
    raise_on_violations,
    find_row_violations,
    row_key,
    get_rule_intervals,
    violations,
)
from skyledger.session import map_concurrently
from skyledger.sources.database import Database, Source, connect
from skyledger.sources.scratch import discarding_intermediates

# Child tables whose references mark a parent row as in use. A flight with a crew but no tickets
# counts as unused.
REFERENCING_TABLES = {
    "passenger": ("reservation", "ticket"),
    "reservation": ("ticket",),
    "flight": ("ticket",),
    "aircraft": ("flight",),
    "crew": ("flight_crew",),
}


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings do not count as missing."""
    return _check_rows(
        connect(spark, source), "required", lambda _, rule: _describe_rule_column(rule)
    )


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range coordinates, capacities, years, prices, fares and weights."""

    def describe(_: Table, rule: RowRule) -> dict[str, Column]:
        return {
            **_describe_rule_column(rule),
            "bad_value": col(rule.column).cast("decimal(16,6)"),
        }

    return _check_rows(connect(spark, source), "range", describe)


def check_allowed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find statuses, roles and cabins that do not exactly match an allowed value."""

    def describe(_: Table, rule: RowRule) -> dict[str, Column]:
        return {**_describe_rule_column(rule), "bad_value": col(rule.column)}

    return _check_rows(connect(spark, source), "allowed", describe)


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings over their column's maximum length in code points, ignoring trailing spaces."""

    def describe(table: Table, rule: RowRule) -> dict[str, Column]:
        return {
            **_describe_rule_column(rule),
            "text_length": char_length(rtrim(rule.column)),
            "max_length": lit(table.field(rule.column).max_length),
        }

    return _check_rows(connect(spark, source), "length", describe)


def check_columns_agree(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that violate a cross-column rule, such as a flight arriving before it departs."""
    db = connect(spark, source)
    return _check_rows(db, "agreement", lambda _, rule: {"rule_name": lit(rule.name)})


def check_email_format(spark: SparkSession, source: Source) -> DataFrame:
    """Find passengers whose email is not of the form ``local@domain.tld``."""
    db = connect(spark, source)
    rules = db.model["passenger"].rules_of(RowRule)
    format_rules = [
        rule for rule in rules if (rule.family, rule.column) == ("pattern", "email")
    ]
    return (
        db["passenger"]
        .filter(violates_any(format_rules))
        .select("passenger_id", "email")
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null, distinct and duplicate primary keys in each table."""
    db = connect(spark, source)

    def compute_key_stats(table: Table) -> DataFrame:
        row_count = col("count")
        is_null = has_null_key(table)
        is_duplicate = ~is_null & (row_count > 1)
        key_counts = db[table.name].groupBy(*table.key).count()
        return key_counts.agg(
            lit(table.name).alias("table_name"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            zeroifnull(F.sum(when(is_null, row_count))).alias("null_key_rows"),
            count_if(~is_null).alias("distinct_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            zeroifnull(F.sum(when(is_duplicate, row_count))).alias("repeated_rows"),
        )

    return union_all(compute_key_stats(table) for table in db.model)


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows with a duplicate business key, with the lowest id and row count for that key."""
    db = connect(spark, source)
    return union_all(
        find_duplicate_key_rows(db[table.name], key.expressions, table.key[0]).select(
            lit(table.name).alias("table_name"),
            lit(key.name).alias("key_name"),
            col(table.key[0]).alias("row_id"),
            col("first_holder").alias("first_row_id"),
            "rows_with_key",
        )
        for table in db.model
        for key in table.rules_of(UniqueKey)
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the missing parent ids of each foreign key, with the number of referencing rows."""
    db = connect(spark, source)
    return union_all(
        find_orphans(db, db[table.name].groupBy(key.column).count(), key).select(
            lit(table.name).alias("table_name"),
            lit(key.column).alias("column_name"),
            col(key.column).alias("missing_id"),
            col("count").alias("orphan_rows"),
        )
        for table, key in db.model.foreign_keys()
    )


def check_delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that cannot be deleted, with the number of blocking child rows per foreign key."""
    db = connect(spark, source)
    return union_all(
        blockers.join(db[table.name], col("parent_id") == col(table.id), "semi").select(
            lit(table.name).alias("parent_table"), "*"
        )
        for table in db.model
        if (blockers := count_blocking_children(db, table.name)) is not None
    )


def childless_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find unreferenced rows, such as bookings without tickets and aircraft without flights."""
    db = connect(spark, source)

    def find_unreferenced(table: Table) -> DataFrame:
        referenced_ids = union_all(
            db[child].select(table.id) for child in REFERENCING_TABLES[table.name]
        ).distinct()
        unreferenced = db[table.name].join(referenced_ids, table.id, "anti")
        return unreferenced.select(
            lit(table.name).alias("table_name"), col(table.id).alias("row_id")
        )

    return union_all(find_unreferenced(db.model[name]) for name in REFERENCING_TABLES)


def check_ticket_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find active tickets that overlap for the same passenger, or arrive before they depart."""
    tickets = connect(spark, source)["ticket"]
    overlapping_tickets = overlapping(
        get_rule_intervals(tickets, TICKET_OVERLAP, "ticket_id")
    )
    reversed_tickets = tickets.filter(TICKET_OVERLAP.among).filter(
        "passenger_id IS NOT NULL AND arrival_time < departure_time"
    )
    return union_all(
        df.select(
            "ticket_id",
            "passenger_id",
            *SCHEDULE_COLUMNS,
            lit(problem).alias("problem"),
        )
        for problem, df in (
            ("overlap", overlapping_tickets),
            ("reversed", reversed_tickets),
        )
    )


def count_overlapping_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Count the overlapping pairs of active tickets, and the tickets involved, per passenger."""
    intervals = get_rule_intervals(
        connect(spark, source)["ticket"], TICKET_OVERLAP, "ticket_id"
    )
    return count_overlaps(intervals).toDF(
        "passenger_id", "overlapping_pairs", "tickets_involved"
    )


def validate_tables(
    spark: SparkSession,
    source: Source,
    *,
    mode: Literal["report", "quarantine", "strict"] = "quarantine",
) -> DataFrame:
    """Check every declared rule, and count the invalid rows per table and rule kind.

    Every violation is written to ``<table>_violations``. In quarantine mode each table's rows are
    also split into ``<table>_valid`` and ``<table>_invalid``. In strict mode any violation
    raises ``IntegrityError``, and nothing is committed.
    """
    if mode not in ("report", "quarantine", "strict"):
        raise ValueError(f"unknown mode: {mode}")
    db = connect(spark, source)

    def validate(table: Table) -> DataFrame:
        violations_df = violations(db, table)
        if mode == "strict":
            raise_on_violations(violations_df)
            return violations_df.limit(0)
        violations_df = db.replace(f"{table.name}_violations", violations_df)
        if mode == "quarantine":
            _write_valid_and_invalid(db, table, violations_df)
        return violations_df

    with discarding_intermediates(spark), db.commit():
        all_violations = union_all(map_concurrently(spark, validate, db.model))
    row_counts = compute_table_stats(db).select(
        "table_name", col("row_count").alias("table_rows")
    )
    return count_bad_rows(all_violations, "table_name", "rule_kind").join(
        row_counts, "table_name"
    )


def _write_valid_and_invalid(
    db: Database, table: Table, violations_df: DataFrame
) -> None:
    # Joining on a scalar id is faster than on the array needed for a nullable composite key.
    def join_key(key: Column) -> Column:
        return (key[0] if table.id else key).alias("_key")

    keyed_df = db[table.name].select("*", join_key(row_key(table)))
    invalid_keys = violations_df.select(join_key(col("row_key"))).distinct()
    db.replace_all(
        {
            f"{table.name}_{suffix}": lookup(keyed_df, invalid_keys, "_key", how).drop(
                "_key"
            )
            for suffix, how in (("valid", "anti"), ("invalid", "semi"))
        }
    )


def _describe_rule_column(rule: RowRule) -> dict[str, Column]:
    return {"column_name": lit(rule.column)}


def _check_rows(
    db: Database,
    category: RuleCategory,
    describe: Callable[[Table, RowRule], dict[str, Column]],
) -> DataFrame:
    """Return table_name, row_id and the ``describe`` columns for each violation in a rule category.

    Junction tables are skipped, as they have no row id; ``check_primary_keys`` counts their nulls.
    """

    def check(table: Table, rules: list[RowRule]) -> DataFrame:
        id_columns = {"table_name": lit(table.name), "row_id": col(table.id)}
        return find_row_violations(
            db[table.name], rules, lambda rule: id_columns | describe(table, rule)
        )

    return union_all(
        check(table, rules)
        for table in db.model
        if table.id
        and (rules := [r for r in table.rules_of(RowRule) if r.family == category])
    )
