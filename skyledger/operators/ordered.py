"""Skew-tolerant running aggregates (prefix scans) over ordered groups.

A window function sorts each group in a single task, which fails under heavy key skew. This module
samples the data to find oversized groups and choose boundaries that split them into ranges. Each
range is an ordinary window partition, and one summary row per range carries the running values
across ranges. Sampling only affects load balancing; results are exact for any boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 20
# Caps the sample, the boundary list and the broadcast summaries, regardless of the input size.
MAX_RANGES = 16_384


@dataclass(frozen=True)
class WindowScan:
    """A value computed for each row from the preceding or following rows of its group."""

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum over preceding rows, or 0 if there are none."""
    return _make_aggregate_scan(value, F.sum, _null_safe_add, backwards=False)


def sum_after(value: Column) -> WindowScan:
    return _make_aggregate_scan(value, F.sum, _null_safe_add, backwards=True)


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum non-null value of preceding rows, or null if there is none."""
    return _make_aggregate_scan(value, F.max, greatest, backwards=False)


def min_before(value: Column) -> WindowScan:
    return _make_aggregate_scan(value, F.min, least, backwards=False)


def min_after(value: Column) -> WindowScan:
    return _make_aggregate_scan(value, F.min, least, backwards=True)


def min_after_ascending(value: Column) -> WindowScan:
    """Like ``min_after``, but avoids a second sort. Non-null values must ascend in window order."""

    def next_non_null(column: Column, window: WindowSpec) -> Column:
        offset = lit(1)
        default = lit(None)
        ignore_nulls = lit(True)
        return call_function("lead", column, offset, default, ignore_nulls).over(window)

    return WindowScan(value, next_non_null, lambda column, _: F.min(column), least)


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the previous row's ``columns``, null for a group's first row."""
    return WindowScan(
        struct(*columns), lambda v, window: lag(v).over(window), max_by, coalesce
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the next row's ``columns``, null for a group's last row."""
    return WindowScan(
        struct(*columns), lambda v, window: lead(v).over(window), min_by, coalesce
    )


def with_window_scans(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order``.

    ``order`` should be unique within each group. Without keys, all rows form one group. ``df`` is
    read several times, so materialize it first if it is expensive to compute.
    """
    return SkewedGroupPartitioner(df, keys, order).scan(df, **scans)


class SkewedGroupPartitioner:
    """Range-partitions the skewed groups of ``df``. Reusable for similarly distributed data."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        self._group = xxhash64(lit(0), *keys)
        self._place = struct(self._group.alias("group"), *order)
        self._cuts, self._hot_groups, self._cut_count = _choose_range_boundaries(
            df.select(self._place.alias("place"))
        )

    def scan(
        self,
        df: DataFrame,
        summary_source_df: DataFrame | None = None,
        **scans: WindowScan,
    ) -> DataFrame:
        """Add one column per scan to ``df``.

        Pass ``summary_source_df`` to avoid a second pass over an expensive ``df``. It must yield the
        same summary for each range, e.g. the rows before a ``distinct`` if all scans are min or max.
        """
        values = {name: scan.value for name, scan in scans.items()}
        if not self._cut_count:
            return df.withColumns(
                _build_window_columns(scans, values, self._keys, self._order)
            )

        ranged_df = df.withColumn("_piece", self._piece())
        partial_df = ranged_df.withColumns(
            _build_window_columns(scans, values, [*self._keys, "_piece"], self._order)
        )
        range_key = struct(*self._keys, "_piece")
        if summary_source_df is not None:
            ranged_df = summary_source_df.withColumn("_piece", self._piece())
        joined_df = partial_df.join(
            broadcast(self._carried(ranged_df, scans, range_key)),
            range_key == col("_address"),
            "left",
        )
        return joined_df.select(
            *df.columns,
            *(s.combine(col(n), col("_carried")[n]).alias(n) for n, s in scans.items()),
        )

    def _piece(self) -> Column:
        """Return the range index for rows of skewed groups, by binary search over the boundaries."""

        def search_step(index: Column, stride: Column) -> Column:
            reaches_boundary = get(self._cuts, index + stride - 1) <= self._place
            return when(reaches_boundary, index + stride).otherwise(index)

        strides = [1 << bit for bit in reversed(range(self._cut_count.bit_length()))]
        range_index = aggregate(lit(strides), lit(0), search_step)
        return when(self._group.isin(self._hot_groups), range_index)

    def _carried(
        self, ranged_df: DataFrame, scans: dict[str, WindowScan], range_key: Column
    ) -> DataFrame:
        """Compute each range's carry-over from the rest of its group: at most two rows per boundary."""
        sort_key = struct(*self._order)
        summaries_df = (
            ranged_df.filter(self._group.isin(self._hot_groups))
            .groupBy(*self._keys, "_piece")
            .agg(
                *(
                    s.summarize(s.value, sort_key).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        carry_columns = _build_window_columns(
            scans, {name: col(name) for name in scans}, self._keys, ["_piece"]
        )
        return summaries_df.select(
            range_key.alias("_address"),
            struct(
                *(column.alias(name) for name, column in carry_columns.items())
            ).alias("_carried"),
        )


def _choose_range_boundaries(sort_keys_df: DataFrame) -> tuple[Column, list[int], int]:
    """Return the sorted boundaries (a constant array), skewed group hashes and boundary count."""
    num_partitions = int(
        sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = (
        min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES) * SAMPLES_PER_RANGE
    )
    sample_df = sort_keys_df.sample(
        min(1.0, sample_size / max(sort_keys_df.count(), 1)), seed=0
    )

    def is_boundary(sort_key: Column, index: Column) -> Column:
        previous_candidate = get("sample", index - SAMPLES_PER_RANGE)
        return (index % SAMPLES_PER_RANGE == 0) & (
            sort_key["group"] == previous_candidate["group"]
        )

    sorted_sample_df = sample_df.agg(sort_array(collect_list("place")).alias("sample"))
    boundaries_json = sorted_sample_df.select(
        to_json(F.filter("sample", is_boundary))
    ).first()[0]
    group_hashes = [boundary["group"] for boundary in json.loads(boundaries_json)]
    boundaries = from_json(
        lit(boundaries_json), sorted_sample_df.schema["sample"].dataType
    )
    return boundaries, sorted(set(group_hashes)), len(group_hashes)


def _build_window_columns(
    scans: dict[str, WindowScan],
    values: dict[str, Column],
    keys: list[str],
    order: list[str],
) -> dict[str, Column]:
    # Keys are empty only for the summaries or for inputs too small to split. A constant partition
    # key suppresses Spark's warning about moving all data to a single partition.
    window = Window.partitionBy(*keys or [F.hash(*order) * 0])
    # Scan following rows by sorting in descending order: Spark evaluates an unbounded following
    # frame in quadratic time.
    asc_window = window.orderBy(*order)
    desc_window = window.orderBy(*map(desc, order))
    return {
        name: scan.within(values[name], desc_window if scan.backwards else asc_window)
        for name, scan in scans.items()
    }


def _make_aggregate_scan(
    value: Column, agg_fn: Callable, combine_fn: Callable, backwards: bool
) -> WindowScan:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        running_agg = agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(running_agg) if agg_fn is F.sum else running_agg

    return WindowScan(
        value,
        aggregate_preceding,
        lambda column, _: agg_fn(column),
        combine_fn,
        backwards,
    )


def _null_safe_add(a: Column, b: Column) -> Column:
    return zeroifnull(a) + zeroifnull(b)
