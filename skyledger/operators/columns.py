"""Conform DataFrames to a table's declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from skyledger.model.table import NOW, Field, Table


def default_value(field: Field, now: Column) -> Column:
    """Return the field's declared default, or a typed null if it has none."""
    return now if field.default is NOW else lit(field.default).cast(field.type)


def conform_to_schema(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Select exactly the table's columns, in schema order and cast to their declared types.

    Columns missing from ``df`` are filled with their defaults. Nulls in existing columns stay null.
    """
    defaults = {
        f.name: default_value(f, now) for f in table.fields if f.name not in df.columns
    }
    return df.withColumns(defaults).select(
        *(col(f.name).cast(f.type) for f in table.fields)
    )


def with_derived_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's derived columns. Once stored, they are recomputed on every write."""
    return df.withColumns({d.name: expr(d.expression) for d in table.derived})
