"""Table definitions, and a data model of tables linked by foreign keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter
from typing import TypeVar

from skyledger.model.rules import (
    ForeignKey,
    PrimaryKey,
    Rule,
    max_length_rule,
    required,
)

RuleType = TypeVar("RuleType", bound=Rule)

# Sentinel for a field that defaults to the timestamp at which the row is written.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition, with its Spark SQL type and the default used when a write omits it."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    default: object = None

    def rules(self) -> Iterator[Rule]:
        if self.required:
            yield required(self.name)
        if self.max_length:
            yield max_length_rule(self.name, self.max_length)


@dataclass(frozen=True)
class DerivedColumn:
    """A stored column computed from other columns by a SQL expression."""

    name: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table's columns and validation rules. Create instances with ``define_table``."""

    name: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...]
    derived: tuple[DerivedColumn, ...] = ()

    def __post_init__(self) -> None:
        names = [rule.name for rule in self.rules]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(
                f"{self.name} has several rules named {', '.join(duplicates)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> tuple[str, ...]:
        return self.rules_of(PrimaryKey)[0].columns

    @property
    def id(self) -> str | None:
        """The id column, or None if the primary key is composite, as in a junction table."""
        return self.key[0] if len(self.key) == 1 else None

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def rules_of(self, rule_type: type[RuleType]) -> list[RuleType]:
        return [rule for rule in self.rules if isinstance(rule, rule_type)]

    def with_field(self, field: Field) -> Table:
        """Return a copy with ``field`` appended. ``migrate_schema`` adds it to the stored rows."""
        return replace(
            self, fields=(*self.fields, field), rules=(*self.rules, *field.rules())
        )

    def with_rule(self, rule: Rule) -> Table:
        return replace(self, rules=(*self.rules, rule))

    def with_rule_renamed(self, old_name: str, new_name: str) -> Table:
        if all(rule.name != old_name for rule in self.rules):
            raise KeyError(f"{self.name} has no rule named {old_name}")
        rules = (
            replace(rule, name=new_name) if rule.name == old_name else rule
            for rule in self.rules
        )
        return replace(self, rules=tuple(rules))


def define_table(
    name: str,
    fields: list[Field],
    rules: Iterable[Rule] = (),
    key: tuple[str, ...] | None = None,
    derived: Iterable[DerivedColumn] = (),
) -> Table:
    """Create a table, adding its field-level rules. The primary key defaults to the first field."""
    primary_key = PrimaryKey("primary_key", key or (fields[0].name,))
    field_rules = (rule for field in fields for rule in field.rules())
    return Table(
        name, tuple(fields), (primary_key, *field_rules, *rules), tuple(derived)
    )


class Model:
    """A set of tables whose foreign keys form a directed acyclic graph."""

    def __init__(self, *tables: Table) -> None:
        self._tables = {table.name: table for table in tables}

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def with_table(self, table: Table) -> Model:
        """Return a copy with ``table`` added, replacing any table of the same name."""
        return Model(*self, table)

    def foreign_keys(self, parent: str | None = None) -> list[tuple[Table, ForeignKey]]:
        """Return (child table, foreign key) pairs, optionally only those referencing ``parent``."""
        return [
            (table, fk)
            for table in self
            for fk in table.rules_of(ForeignKey)
            if parent in (None, fk.parent)
        ]

    def generations(self) -> Iterator[list[Table]]:
        """Yield groups of mutually independent tables in topological order, parents first."""
        sorter = TopologicalSorter(
            {
                table.name: [fk.parent for fk in table.rules_of(ForeignKey)]
                for table in self
            }
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            yield [self[name] for name in ready]
            sorter.done(*ready)

    def dependants(self, name: str) -> set[str]:
        """Return the names of the tables that reference ``name``, directly or transitively."""
        children = {table.name for table, _ in self.foreign_keys(self[name].name)}
        return children.union(*(self.dependants(child) for child in children))
