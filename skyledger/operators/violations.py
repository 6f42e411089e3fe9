"""Detect rows that violate the declared integrity rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from skyledger.model.rules import (
    ForeignKey,
    NoOverlap,
    PrimaryKey,
    RowRule,
    Rule,
    UniqueKey,
    violates_any,
)
from skyledger.model.table import Table
from skyledger.operators.joins import lookup, union_all, with_match_flag
from skyledger.operators.keys import find_duplicate_key_rows
from skyledger.operators.periods import to_intervals, overlapping, with_interval_columns
from skyledger.session import map_concurrently
from skyledger.sources.database import Database
from skyledger.sources.scratch import materialize


class IntegrityError(Exception):
    """Raised by a strict write when rows violate a rule. No table is modified."""


def row_key(table: Table) -> Column:
    """Return the primary key as an array of ids. Array elements are compared null-safely."""
    return array(*table.key)


def has_null_key(table: Table) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in table.key))


def select_parent_ids(db: Database, foreign_key: ForeignKey) -> DataFrame:
    """Select the parent table's ids, aliased to the foreign key column name."""
    return db[foreign_key.parent].select(
        col(db.model[foreign_key.parent].id).alias(foreign_key.column)
    )


def find_orphans(db: Database, df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Return the rows whose non-null foreign key has no matching parent."""
    return lookup(
        df.filter(isnotnull(foreign_key.column)),
        select_parent_ids(db, foreign_key),
        foreign_key.column,
        "anti",
    )


def with_orphan_flag(
    db: Database, df: DataFrame, table: Table, references: DataFrame | None = None
) -> DataFrame:
    """Add an ``orphan`` flag that is true if any foreign key references a missing parent.

    If given, ``references`` must be a stored table containing every foreign key value in ``df``.
    Missing ids are then computed from its key columns alone, which avoids shuffling the full rows
    when few ids are missing.
    """

    def find_missing_ids(foreign_key: ForeignKey) -> DataFrame:
        return materialize(
            find_orphans(
                db, references.select(foreign_key.column).distinct(), foreign_key
            )
        )

    foreign_keys = table.rules_of(ForeignKey)
    if references is None:
        id_dfs = [select_parent_ids(db, foreign_key) for foreign_key in foreign_keys]
        is_missing = ~col("_listed")
    else:
        id_dfs = map_concurrently(db.spark, find_missing_ids, foreign_keys)
        is_missing = col("_listed")
    df = df.withColumn("orphan", lit(False))
    for foreign_key, ids in zip(foreign_keys, id_dfs, strict=True):
        df = with_match_flag(df, ids, foreign_key.column, "_listed")
        is_orphan = isnotnull(foreign_key.column) & is_missing
        df = df.withColumn("orphan", col("orphan") | is_orphan).drop("_listed")
    return df


def get_rule_intervals(df: DataFrame, rule: NoOverlap, id_column: str) -> DataFrame:
    """Return the intervals that a ``NoOverlap`` rule applies to."""
    return to_intervals(
        df.filter(rule.among), rule.owner, id_column, rule.start, rule.end
    )


def with_rule_interval(df: DataFrame, rule: NoOverlap) -> DataFrame:
    """Add the interval columns for a ``NoOverlap`` rule. Exempt rows get a null ``owner``."""
    return with_interval_columns(
        df, when(expr(rule.among), col(rule.owner)), rule.start, rule.end
    )


def find_row_violations(
    df: DataFrame,
    rules: Sequence[RowRule],
    build_columns: Callable[[RowRule], dict[str, Column]],
) -> DataFrame:
    """Return the columns from ``build_columns(rule)`` for each row and each rule it violates.

    All rules are evaluated in a single scan, without a shuffle.
    """
    rule_results = [
        when(rule.broken(), struct(*_alias_columns(build_columns(rule))))
        for rule in rules
    ]
    exploded = df.filter(violates_any(rules)).select(
        explode(array(*rule_results)).alias("finding")
    )
    return exploded.filter(isnotnull("finding")).select("finding.*")


def violations(
    db: Database, table: Table, written_rows: DataFrame | None = None
) -> DataFrame:
    """Return the table's violations as table_name, rule_name, rule_kind, row_key and row_count.

    Rules are evaluated independently, and every row involved in a duplicate key or an overlap is
    reported. Each violation represents one row, or all rows sharing a null or duplicate primary
    key. If ``written_rows`` is given, only those rows and the rows that share a key or an owner
    with them are checked.
    """

    def build_columns(rule: Rule) -> dict[str, Column]:
        return {
            "table_name": lit(table.name),
            "rule_name": lit(rule.name),
            "rule_kind": lit(rule.kind),
            "row_key": row_key(table),
            "row_count": col("count") if isinstance(rule, PrimaryKey) else lit(1),
        }

    def get_rows_to_check(rule: Rule) -> DataFrame:
        return (
            db[table.name]
            if written_rows is None
            else _get_conflict_candidates(db[table.name], written_rows, rule)
        )

    def check_rule(rule: Rule) -> DataFrame:
        violating_rows = _find_violating_rows(db, get_rows_to_check(rule), table, rule)
        return materialize(violating_rows.select(*_alias_columns(build_columns(rule))))

    # Spark allocates tasks to the branches of a union by compressed size, which would put all of a
    # table's ids in a single task. Run each rule that needs a shuffle as a separate job instead.
    violation_dfs = map_concurrently(
        db.spark, check_rule, [r for r in table.rules if not isinstance(r, RowRule)]
    )
    if row_rules := table.rules_of(RowRule):
        violation_dfs.append(
            find_row_violations(
                get_rows_to_check(row_rules[0]), row_rules, build_columns
            )
        )
    return union_all(violation_dfs)


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise an ``IntegrityError`` describing one of the violations, if there are any."""
    if first := violations_df.first():
        raise IntegrityError(
            f"{first.table_name} row {first.row_key} breaks {first.rule_name}"
        )


def count_bad_rows(violations_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``bad_rows`` per group, counting each row once even if it violates several rules.

    Duplicate rows share the same key and violations, so any one rule gives the number of copies.
    """
    per_rule = violations_df.groupBy(*group_columns, "row_key", "rule_name").agg(
        F.sum("row_count").alias("rows")
    )
    per_key = per_rule.groupBy(*group_columns, "row_key").agg(
        F.max("rows").alias("copies")
    )
    return per_key.groupBy(*group_columns).agg(F.sum("copies").alias("bad_rows"))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _get_conflict_candidates(
    stored_rows: DataFrame, written_rows: DataFrame, rule: Rule
) -> DataFrame:
    """Return the written rows plus any stored rows that could conflict with them under ``rule``."""
    match rule:
        case PrimaryKey(columns=key_parts) | UniqueKey(expressions=key_parts):
            join_key = struct(
                *(expr(part).alias(f"part{n}") for n, part in enumerate(key_parts))
            )
        case NoOverlap():
            join_key = col(rule.owner)
        case _:
            return written_rows
    written_keys = written_rows.select(join_key.alias("_rivalry")).distinct()
    return lookup(
        stored_rows.withColumn("_rivalry", join_key), written_keys, "_rivalry", "semi"
    ).drop("_rivalry")


def _find_violating_rows(
    db: Database, df: DataFrame, table: Table, rule: Rule
) -> DataFrame:
    match rule:
        case PrimaryKey():
            key_counts = df.groupBy(*rule.columns).count()
            return key_counts.filter(has_null_key(table) | (col("count") > 1))
        case UniqueKey():
            return find_duplicate_key_rows(df, rule.expressions, table.key[0])
        case ForeignKey():
            return find_orphans(db, df, rule)
        case NoOverlap():
            return overlapping(get_rule_intervals(df, rule, table.key[0]))
    raise TypeError(f"unknown kind of rule: {rule!r}")
