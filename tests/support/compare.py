"""Helpers for comparing results regardless of row order."""

from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result) -> list[dict]:
    """Convert a DataFrame, an Arrow table or a list of dicts to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def column(result, name: str) -> list:
    return [_to_comparable(row[name]) for row in collect_rows(result)]


def collect_as_map(result, key_column: str, value_column: str) -> dict:
    return {row[key_column]: row[value_column] for row in collect_rows(result)}


def assert_same_rows(actual, expected, columns=None) -> None:
    """Assert that the rows match as multisets on ``columns`` (default: ``actual.columns``)."""
    columns = columns or actual.columns
    actual_counts, expected_counts = (
        Counter(
            tuple(_to_comparable(row[name]) for name in columns)
            for row in collect_rows(side)
        )
        for side in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"in {columns}\n{len(unexpected)} unexpected: {sorted(unexpected, key=str)[:3]}"
        f"\n{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_uniform(values, low, high) -> None:
    """Assert that the values lie in [low, high] and their empirical CDF is close to uniform."""
    count = len(values)
    for rank, value in enumerate(sorted(map(float, values))):
        assert low <= value <= high
        assert abs(rank / count - (value - low) / (high - low)) < 0.001 + 2 / count**0.5


def _to_comparable(value):
    if isinstance(value, float):
        # The offset stops nearly equal values that end in 5 from rounding in opposite directions.
        return round(value + 1.234e-8, 6)
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value
