"""Sweep-line overlap detection for half-open time intervals, grouped by owner.

A self-join on the owner compares every pair of its intervals. These operators avoid that, and they
handle skew by splitting an owner with many intervals across multiple tasks.

They all take *intervals* as produced by ``to_intervals``: rows with an ``owner``, an ``id``, and
``opens`` and ``closes`` in microseconds. Intervals that only share an endpoint don't overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
)

from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import (
    SkewedGroupPartitioner,
    max_before,
    min_after,
    min_after_ascending,
    min_before,
    next_row,
    previous_row,
    with_window_scans,
    sum_after,
    sum_before,
)
from skyledger.sources.scratch import materialize

# Sentinel for a null bound: about 36,000 years from the Unix epoch, in microseconds.
UNBOUNDED_MICROS = 1 << 60
INTERVAL_COLUMNS = ("owner", "opens", "closes")
# Maximum number of matches a row is exploded into. Larger ranges are split and repartitioned first.
PARTNERS_PER_BLOCK = 1024


def with_interval_columns(
    df: DataFrame, owner: Column | str, start: str, end: str
) -> DataFrame:
    """Add ``owner``, ``opens`` and ``closes``, treating a null start or end as unbounded."""
    return df.withColumns(
        {
            "owner": col(owner) if isinstance(owner, str) else owner,
            "opens": coalesce(unix_micros(start), lit(-UNBOUNDED_MICROS)),
            "closes": coalesce(unix_micros(end), lit(UNBOUNDED_MICROS)),
        }
    )


def is_valid_interval() -> Column:
    """Return a predicate that is true for intervals with an owner and a positive duration."""
    return expr("owner IS NOT NULL AND opens < closes")


def to_intervals(
    df: DataFrame, owner: str, row_id: str, start: str, end: str
) -> DataFrame:
    """Add the interval columns and ``id``, and drop rows whose interval is invalid."""
    return (
        with_interval_columns(df, owner, start, end)
        .withColumn("id", col(row_id))
        .filter(is_valid_interval())
    )


def overlapping(intervals: DataFrame) -> DataFrame:
    """Return the intervals that overlap another interval with the same owner."""
    scanned = with_window_scans(
        intervals,
        ["owner"],
        ["opens", "id"],
        _reach=max_before(col("closes")),
        _next=next_row("opens"),
    )
    return scanned.filter("_reach > opens OR _next.opens < closes").drop(
        "_reach", "_next"
    )


def ids_overlapping(probes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``id`` of each probe that overlaps an ``existing`` interval of the same owner."""
    combined = union_all(
        [
            probes.select(*INTERVAL_COLUMNS, "id"),
            existing.select(*INTERVAL_COLUMNS).distinct(),
        ]
    )
    is_existing = isnull("id")
    scanned = with_window_scans(
        materialize(combined),
        ["owner"],
        ["opens", "id", "closes"],
        reach=max_before(when(is_existing, col("closes"))),
        next_opens=min_after_ascending(when(is_existing, col("opens"))),
    )
    return (
        scanned.filter(~is_existing)
        .filter("reach > opens OR next_opens < closes")
        .select("id")
    )


def ids_overlapping_at(probes: DataFrame, versions: DataFrame) -> DataFrame:
    """Point-in-time variant of ``ids_overlapping`` for versioned intervals.

    Each probe is compared only with the versions valid at its time: ``since <= at < until``.

    Uses a segment tree decomposition. Each owner's probes are ranked by time, so that a version is
    visible to a contiguous range of ranks. That range splits into a few aligned blocks with
    power-of-two sizes, and each probe belongs to one block of each size. Within a block, every
    version is visible to every probe, so ``ids_overlapping`` applies directly.
    """
    distinct_versions = versions.select(*INTERVAL_COLUMNS, "since", "until").distinct()
    version_bounds = distinct_versions.withColumn(
        "at", explode(array("since", "until"))
    )
    is_probe = isnotnull("id").cast("bigint")
    events = materialize(
        union_all([probes.select(*INTERVAL_COLUMNS, "id", "at"), version_bounds])
    )
    ranked = materialize(
        with_window_scans(
            events,
            ["owner"],
            ["at", "id", "since", "until", "opens", "closes"],
            rank=sum_before(is_probe),
            later=sum_after(is_probe),
        )
    )
    probe_blocks = ranked.filter("id IS NOT NULL").selectExpr(
        "*", "explode(sequence(0, length(bin(rank + later + 1)) - 1)) AS level"
    )
    version_blocks = (
        ranked.filter("id IS NULL")
        .groupBy(*distinct_versions.columns)
        .agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
        .selectExpr("*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level")
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first",
            "shiftright(high, level) - 1 AS last",
        )
        .filter("first <= last")
        # Keep a boundary block unless it merges with its sibling at the next level up.
        .selectExpr(
            "*", "stack(2, first, first % 2 = 1, last, last % 2 = 0) AS (block, needed)"
        )
        .filter("needed")
    )
    probe_blocks = probe_blocks.withColumn("block", expr("shiftright(rank, level)"))
    block_key = struct("owner", "level", "block")
    return ids_overlapping(
        *(df.withColumn("owner", block_key) for df in (probe_blocks, version_blocks))
    ).distinct()


def with_overlap_group_start(intervals: DataFrame) -> DataFrame:
    """Add ``chain_start``, the earliest start in each group of transitively overlapping intervals."""
    partitioner = SkewedGroupPartitioner(intervals, ["owner"], ["opens", "closes"])
    scanned = partitioner.scan(intervals, _reach=max_before(col("closes")))
    flagged = scanned.withColumn("_own", expr("if(_reach > opens, NULL, opens)"))
    forward_filled = partitioner.scan(flagged, _earlier=max_before(col("_own")))
    return forward_filled.select(
        *intervals.columns, coalesce("_own", "_earlier").alias("chain_start")
    )


def sessionize(intervals: DataFrame, max_gap: int, *detail_columns: str) -> DataFrame:
    """Group each owner's intervals into sessions, splitting on gaps over ``max_gap`` microseconds.

    Returns one row per session with its bounds, its ``size``, and ``first`` and ``last`` structs
    holding the ``detail_columns`` of its first and last interval. The scan detects both session
    boundaries, which avoids a second shuffle to aggregate the session.
    """
    partitioner = SkewedGroupPartitioner(intervals, ["owner"], ["opens", "id"])
    scanned = partitioner.scan(
        intervals,
        reach=max_before(col("closes")),
        rank=sum_before(lit(1)),
        next=next_row("opens"),
    ).withColumn("closes", greatest("reach", "closes"))
    gaps = {"starts": expr("opens - reach"), "ends": expr("next.opens - closes")}
    flagged = scanned.withColumns(
        {name: gap.isNull() | (gap > max_gap) for name, gap in gaps.items()}
    )
    fields = ("opens", "rank", *detail_columns)
    session_ends = partitioner.scan(
        flagged.filter("starts OR ends"), before=previous_row(*fields)
    ).filter("ends")
    first = when(col("starts"), struct(*fields)).otherwise(col("before"))
    return session_ends.withColumns(
        {"first": first, "last": struct(*fields)}
    ).selectExpr(
        "owner",
        "first.opens",
        "closes",
        "rank - first.rank + 1 AS size",
        "first",
        "last",
    )


def count_overlaps(intervals: DataFrame) -> DataFrame:
    """Count the overlapping ``pairs`` and the intervals ``involved`` for each owner with overlaps.

    Pairs are counted without enumerating them: an interval overlaps all those active at its start.
    """
    endpoints = intervals.selectExpr(
        "owner", "stack(2, opens, 1, 0, closes, 0, 1) AS (instant, opened, closed)"
    )
    endpoint_counts = endpoints.groupBy("owner", "instant").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    scanned = with_window_scans(
        materialize(endpoint_counts),
        ["owner"],
        ["instant"],
        open_before=sum_before(col("opened") - col("closed")),
        following=next_row("closed"),
    )
    opened = col("opened")
    still_open = col("open_before") - col("closed")
    is_isolated = (opened == 1) & (still_open == 0) & (col("following.closed") == 1)
    counts = scanned.groupBy("owner").agg(
        F.sum(opened * still_open + shiftright(opened * (opened - 1), 1)).alias(
            "pairs"
        ),
        (F.sum(opened) - count_if(is_isolated)).alias("involved"),
    )
    return counts.filter("pairs > 0")


def find_overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return each overlapping pair once: ``owner``, ``low_id``, ``high_id`` and the intersection.

    Each owner's intervals are ranked by start time. An interval's later matches are then the
    contiguous range of ranks that start before it ends, and are fetched by an equi-join on rank.
    The cost is proportional to the output size, since no candidate pairs need to be filtered out.
    """
    endpoints = intervals.selectExpr(
        *INTERVAL_COLUMNS,
        "id",
        "stack(2, opens, true, closes, false) AS (instant, opening)",
    )
    scanned = with_window_scans(
        endpoints,
        ["owner"],
        ["instant", "opening", "id"],
        opened=sum_before(col("opening").cast("bigint")),
    )
    ranked = materialize(
        scanned.groupBy(*INTERVAL_COLUMNS, "id").agg(
            F.min("opened").alias("rank"), (F.max("opened") - 1).alias("last_partner")
        )
    )
    block_starts = sequence(col("rank") + 1, "last_partner", lit(PARTNERS_PER_BLOCK))
    block_end = least(col("block") + PARTNERS_PER_BLOCK - 1, col("last_partner"))
    match_ranks = (
        ranked.filter("last_partner > rank")
        .withColumn("block", explode(block_starts))
        .repartition("owner", "id", "block")
        .select(
            "owner",
            col("id").alias("earlier_id"),
            col("closes").alias("earlier_closes"),
            explode(sequence("block", block_end)).alias("rank"),
        )
    )
    return lookup(match_ranks, ranked, ["owner", "rank"], "inner").select(
        "owner",
        least("id", "earlier_id").alias("low_id"),
        greatest("id", "earlier_id").alias("high_id"),
        "opens",
        least("closes", "earlier_closes").alias("closes"),
    )


def find_min_overlapping_id(intervals: DataFrame) -> DataFrame:
    """Return each distinct interval with ``lowest``, the minimum overlapping id, including its own.

    An interval with a null id gets a result but doesn't contribute to any minimum.

    Uses an implicit interval tree that recursively bisects the time axis. Each interval is stored
    at the coarsest split point it crosses (``resident``), and queries the nearest split point at
    that level and every level above (``visitor``). If two intervals overlap, one always queries the
    point where the other is stored, and they overlap exactly when the stored interval extends far
    enough from that point to reach the querying one. Sorting each side of a split point by distance
    reduces this to a running minimum, so an interval is exploded to one row per level used by its
    owner, regardless of how many intervals it overlaps.
    """
    # Shift and double the coordinates so every interval has two distinct, positive endpoints.
    first = (col("opens") + UNBOUNDED_MICROS) * 2
    last = (col("closes") + UNBOUNDED_MICROS) * 2 - 1
    distinct_intervals = materialize(
        intervals.groupBy(*INTERVAL_COLUMNS)
        .agg(F.min("id").alias("id"))
        .withColumn("level", length(F.bin(first.bitwiseXOR(last))) - 1)
    ).withColumns({"first": first, "last": last})
    levels = distinct_intervals.groupBy("owner").agg(
        collect_set("level").alias("levels")
    )

    # Even cells lie to the left of their split point. ``approach`` increases towards the point.
    index_entries = distinct_intervals.selectExpr(
        *INTERVAL_COLUMNS,
        "id",
        "level",
        "false AS visiting",
        "stack(2, shiftright(first, level), first, shiftright(last, level), -last)"
        " AS (cell, approach)",
    )
    queries = (
        lookup(distinct_intervals, levels, "owner", "inner")
        .withColumn("visited", explode("levels"))
        .filter("visited >= level")
        .selectExpr(
            *INTERVAL_COLUMNS,
            "id",
            "visited AS level",
            "true AS visiting",
            "shiftright(first, visited) AS cell",
            "if(bit_get(first, visited) = 0, last, -first) AS approach",
        )
    )
    is_query = col("visiting")
    scanned = with_window_scans(
        materialize(index_entries.unionByName(queries)),
        ["owner", "level", "cell"],
        ["approach", "visiting", "opens", "closes"],
        resident=min_before(when(~is_query, col("id"))),
        visitor=min_after(when(is_query, col("id"))),
    )
    overlapping_id = when(is_query, col("resident")).otherwise(col("visitor"))
    return scanned.groupBy(*INTERVAL_COLUMNS).agg(F.min(overlapping_id).alias("lowest"))
