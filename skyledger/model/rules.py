"""Integrity rule types that a table can declare."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

RuleCategory = Literal["required", "length", "range", "allowed", "pattern", "agreement"]


@dataclass(frozen=True)
class RowRule:
    """A row-level SQL check constraint. Only false is a violation; a null result passes."""

    name: str
    condition: str
    family: RuleCategory = "agreement"
    column: str | None = None
    allowed: tuple[str, ...] = ()

    @property
    def kind(self) -> str:
        return self.family if self.family in ("required", "length") else "check"

    def broken(self) -> Column:
        return violates_any([self])


@dataclass(frozen=True)
class PrimaryKey:
    """Columns that identify a row. The key must be non-null and unique."""

    name: str
    columns: tuple[str, ...]
    kind: ClassVar[str] = "primary_key"


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on SQL expressions. Keys that contain a null never conflict."""

    name: str
    expressions: tuple[str, ...]
    kind: ClassVar[str] = "unique"


@dataclass(frozen=True)
class ForeignKey:
    """A column that must be null or reference an id in the ``parent`` table.

    Deletes of the parent row cascade if ``cascades`` is set, and are restricted otherwise.
    """

    name: str
    column: str
    parent: str
    cascades: bool = False
    kind: ClassVar[str] = "reference"


@dataclass(frozen=True)
class NoOverlap:
    """An exclusion constraint: [start, end) intervals with the same ``owner`` must not overlap.

    Applies only to rows that match the ``among`` predicate.
    """

    name: str
    owner: str
    start: str
    end: str
    among: str = "true"
    kind: ClassVar[str] = "overlap"


Rule = RowRule | PrimaryKey | UniqueKey | ForeignKey | NoOverlap


def violates_any(rules: Iterable[RowRule]) -> Column:
    """Return a predicate that is true if a row violates any rule, and false or null otherwise.

    The predicate can be pushed down to file scans.
    """
    return expr(" OR ".join(f"NOT ({rule.condition})" for rule in rules) or "false")


def required(column: str) -> RowRule:
    return RowRule(f"{column}_required", f"{column} IS NOT NULL", "required", column)


def max_length_rule(column: str, max_length: int) -> RowRule:
    """Build a rule that allows at most ``max_length`` code points, ignoring trailing spaces."""
    return RowRule(
        f"{column}_length",
        f"char_length(rtrim({column})) <= {max_length}",
        "length",
        column,
    )


def range_rule(column: str, bounds: str) -> RowRule:
    """Build a range check from SQL ``bounds`` such as ``"> 0"`` or ``"BETWEEN -90 AND 90"``."""
    return RowRule(f"{column}_range", f"{column} {bounds}", "range", column)


def allowed_values_rule(column: str, values: Iterable[str]) -> RowRule:
    allowed_values = tuple(values)
    in_list = ", ".join(map(_quote_sql_string, allowed_values))
    return RowRule(
        f"{column}_allowed",
        f"{column} IN ({in_list})",
        "allowed",
        column,
        allowed_values,
    )


def email_format_rule(column: str) -> RowRule:
    """Build a rule that requires the format ``<text>@<text>.<text>``, with no part empty.

    Only the first eligible ``@`` and dot need checking, so there is no backtracking.
    """
    at_pos = f"locate('@', {column}, 2)"
    dot_pos = f"locate('.', {column}, {at_pos} + 2)"
    condition = f"{column} IS NULL OR {at_pos} > 0 AND {dot_pos} BETWEEN 1 AND length({column}) - 1"
    return RowRule(f"{column}_format", condition, "pattern", column)


def unique(column: str) -> UniqueKey:
    return UniqueKey(column, (column,))


def foreign_key_rule(
    column: str, parent_table: str, cascades: bool = False
) -> ForeignKey:
    return ForeignKey(f"{column}_known", column, parent_table, cascades)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
