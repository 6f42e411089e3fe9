"""Greedy interval scheduling: admit a period unless it overlaps a previously admitted one.

This differs from overlap detection. If A overlaps B and B overlaps C, all three are involved in an
overlap, yet A and C are both admitted, because the rejected B blocks nothing. Each decision depends
on earlier ones, so a queue of competing periods has to be processed sequentially.

A queue is resolved in one pass only if it has at most ``queue_limit`` periods. A longer one is
split into blocks of that size, and only its first block is resolved. The periods admitted there are
checked against all other blocks in parallel. This rejects most of their periods, and the rest split
into independent overlap groups, which become the queues of the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    lit,
    when,
)

from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import min_before, with_window_scans, sum_before
from skyledger.operators.periods import INTERVAL_COLUMNS, with_overlap_group_start
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

MAX_QUEUE_SIZE = 200_000

_QUEUE_KEYS = ("owner", "stretch")
_QUEUE_ORDER = ("asks_only", "id", "opens", "closes")


def admit_in_order(
    periods_df: DataFrame, queue_limit: int = MAX_QUEUE_SIZE
) -> DataFrame:
    """Admit periods in ascending id order, and return each distinct interval's ``holder``.

    The holder is the lowest admitted id whose period overlaps the interval. A period was admitted
    if its id equals the holder, and was otherwise blocked by the holder. A period with a null id is
    a probe: it is never admitted and only looks up its holder. Intervals with no holder are dropped.
    """
    if queue_limit < 1:
        raise ValueError("queue_limit must be at least 1")
    # Deduplicate identical periods: only the lowest id can be admitted, and all share one holder.
    pending_df = (
        periods_df.groupBy(*INTERVAL_COLUMNS)
        .agg(F.min("id").alias("id"))
        .withColumn("stretch", lit(0))
    )
    resolved_dfs = []
    while True:
        pending_df = materialize(
            pending_df.withColumns({"asks_only": isnull("id"), "block": lit(0)})
        )
        sizes_df = pending_df.groupBy(*_QUEUE_KEYS).agg(count("*"), count("id"))
        oversized_df = sizes_df.toDF(*_QUEUE_KEYS, "size", "rivals").filter(
            col("size") > queue_limit
        )
        if oversized_df.isEmpty():
            resolved_dfs.append(_resolve_blocks(pending_df))
            return union_all(
                df.select(*INTERVAL_COLUMNS, "holder") for df in resolved_dfs
            ).dropna()
        oversized_df = materialize(oversized_df)
        resolved_dfs.append(
            _resolve_blocks(lookup(pending_df, oversized_df, _QUEUE_KEYS, "anti"))
        )
        resolved_df, pending_df = _resolve_first_blocks(
            pending_df, oversized_df, queue_limit
        )
        resolved_dfs.append(resolved_df)


def _resolve_first_blocks(
    pending_df: DataFrame, oversized_df: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Resolve the first block of each oversized queue. Return the results and the next queues."""
    queued_df = lookup(pending_df, oversized_df, _QUEUE_KEYS, "inner")
    queued_df = with_window_scans(
        queued_df, _QUEUE_KEYS, _QUEUE_ORDER, place=sum_before(lit(1))
    )
    queued_df = materialize(
        queued_df.withColumn("block", expr(f"place div {block_size}"))
    )
    first_block_df = materialize(_resolve_blocks(queued_df.filter("block = 0")))

    # Replicating the admitted periods to each later block at most roughly doubles the row count.
    admitted_df = first_block_df.filter("holder = id").repartition(*INTERVAL_COLUMNS)
    later_blocks = explode(expr(f"sequence(1, (size - 1) div {block_size})"))
    probes_df = queued_df.filter("block > 0").withColumn("asks_only", lit(True))
    checked_df = _resolve_blocks(
        admitted_df.drop("holder")
        .withColumn("block", later_blocks)
        .unionByName(probes_df)
    )
    remaining_df = materialize(checked_df.filter("asks_only"))

    is_fully_checked = isnull("id") & (col("rivals") <= block_size)
    unresolved_df = remaining_df.filter(isnull("holder") & ~is_fully_checked).select(
        *INTERVAL_COLUMNS, "id"
    )
    next_queues_df = with_overlap_group_start(
        materialize(_demote_dominated_intervals(unresolved_df))
    )
    return first_block_df.unionByName(remaining_df), next_queues_df.withColumnRenamed(
        "chain_start", "stretch"
    )


def _demote_dominated_intervals(periods_df: DataFrame) -> DataFrame:
    """Turn a period into a probe (null id) if a shorter one with a lower id has the same start.

    Either the shorter period is admitted, or whatever blocks it also blocks the longer one. At
    minute granularity, this leaves a few candidates per minute regardless of the number of periods.
    """
    ranked_df = with_window_scans(
        periods_df, ["owner", "opens"], ["closes"], shorter=min_before(col("id"))
    )
    return ranked_df.selectExpr(*INTERVAL_COLUMNS, "if(shorter < id, NULL, id) AS id")


def _resolve_blocks(blocks_df: DataFrame) -> DataFrame:
    """Add ``holder``. Periods that overlap no other in their block bypass the Python UDF."""
    ship_library(blocks_df.sparkSession)
    time_window = Window.partitionBy(*_QUEUE_KEYS, "block").orderBy("opens", "closes")
    max_prior_end = F.max("closes").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = blocks_df.select(
        "*",
        coalesce(max_prior_end <= col("opens"), lit(True)).alias("starts_chain"),
        (lead("opens").over(time_window) < col("closes"))
        .eqNullSafe(True)
        .alias("meets_next"),
    )
    has_overlap = ~col("starts_chain") | col("meets_next")
    isolated_df = flagged_df.filter(~has_overlap).withColumn(
        "holder", when(~col("asks_only"), col("id"))
    )
    isolated_df = isolated_df.withColumn("holder", col("holder").cast("bigint"))
    sorted_df = flagged_df.filter(has_overlap).sortWithinPartitions(
        *_QUEUE_KEYS, "block", "opens", "closes"
    )
    resolved_df = sorted_df.mapInArrow(_resolve_overlap_chains, isolated_df.schema)
    return isolated_df.union(resolved_df).drop("starts_chain", "meets_next")


def _resolve_overlap_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no chain of overlapping periods spans two batches, and add ``holder``."""
    buffered = []
    for batch in batches:
        chain_starts = np.flatnonzero(
            batch["starts_chain"].to_numpy(zero_copy_only=False)
        )
        if len(chain_starts) and (buffered or chain_starts[-1]):
            yield _assign_holders(
                pa.concat_batches([*buffered, batch[: chain_starts[-1]]])
            )
            buffered, batch = [], batch[chain_starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield _assign_holders(pa.concat_batches(buffered))


def _assign_holders(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Admit or reject periods sequentially, then find all holders in one vectorized lookup."""
    starts_chain, is_probe, start_times, end_times = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("starts_chain", "asks_only", "opens", "closes")
    )
    ids = batch["id"].fill_null(0).to_numpy().astype(np.int64)
    # Coordinate compression: give each chain its own range, with one slot between adjacent bounds.
    low, high = _dense_ranks(
        np.cumsum(starts_chain) << 32 | _dense_ranks(np.stack([start_times, end_times]))
    )

    occupied, admitted = bytearray(2 * len(ids)), []
    candidates = np.flatnonzero(~is_probe)[np.argsort(ids[~is_probe])]
    for row, start, end in zip(
        candidates.tolist(), low[candidates].tolist(), high[candidates].tolist()
    ):
        if occupied.find(1, start, end) < 0:
            occupied[start:end] = b"\1" * (end - start)
            admitted.append(row)

    # Admitted periods are disjoint, so those overlapping a given period form a contiguous range.
    admitted = np.sort(np.array(admitted, int))
    start = np.searchsorted(high[admitted], low, "right")
    end = np.searchsorted(low[admitted], high)
    holders = pa.array(_range_minima(ids[admitted], start, end), mask=start >= end)
    return batch.append_column("holder", holders)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].reshape(values.shape)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each with two power-of-two windows (sparse table)."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    while len(values):
        at_level = (ends - starts) // width == 1
        minima[at_level] = np.minimum(
            values[starts[at_level]], values[ends[at_level] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
