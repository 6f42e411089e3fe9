"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, timestamp_micros, unix_micros

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(duration_micros: Column) -> Column:
    """Convert microseconds to whole seconds, truncating towards zero."""
    return call_function("div", duration_micros, lit(MICROS_PER_SECOND))


def add_micros(timestamp: Column, duration_micros: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration_micros)
