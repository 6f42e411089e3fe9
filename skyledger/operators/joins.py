"""Join helpers that tolerate skewed join keys.

None of them forces a broadcast. Spark broadcasts a side only if its size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and adaptive query execution (AQE)
splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit, zeroifnull


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is left, inner, semi or anti. The columns of ``rows`` come first, in their original order.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # AQE splits a skewed partition only if both sides come directly from a shuffle, which isn't the
    # case if ``table`` was just grouped by the join key. A no-op key expression forces that shuffle.
    table = table.withColumns({key: greatest(key, key) for key in join_keys})
    added_columns = (
        []
        if how in ("semi", "anti")
        else [c for c in table.columns if c not in join_keys]
    )
    return rows.join(table, join_keys, how).selectExpr(
        *(f"`{c}`" for c in rows.columns + added_columns)
    )


def matching(rows: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` whose key exists in ``other_df`` (semi join). Both sides may be skewed."""
    return lookup(rows, other_df.select(*keys).distinct(), keys, "semi")


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Left join with ``lookup`` and add a boolean ``flag`` column marking the matched rows."""
    joined_df = lookup(rows, table.withColumn(flag, lit(True)), on)
    return joined_df.withColumn(flag, isnotnull(flag))


def with_child_aggregates(
    parents: DataFrame, children: DataFrame, on: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each parent's children, defaulting to 0 if there is nothing to aggregate.

    The children are pre-aggregated, so the join sees one row per parent.
    """
    aggregated_df = children.groupBy(on).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = parents.join(aggregated_df, on, "left")
    return joined_df.select(
        *parents.columns, *(zeroifnull(name).alias(name) for name in aggregates)
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
