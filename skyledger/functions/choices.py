"""Conditional and lookup expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, when


def first_match(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def cyclic_element_at(values: Sequence[object], index: Column) -> Column:
    """Return the element at the zero-based ``index``, modulo the length of ``values``."""
    return get(lit(list(values)), pmod(index, lit(len(values))).cast("int"))
