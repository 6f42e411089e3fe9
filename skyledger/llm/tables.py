"""Materialize intermediate tables and join to them, handling key skew and large tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from skyledger.session import prepare, suggested
from skyledger.sources.scratch import materialize

MAX_BROADCAST_ENTRIES = 500_000
MAX_HOT_GROUPS = 5_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its upstream shuffle files."""
    with suggested(prepare(df.sparkSession), _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def join_groups_by_size(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    how: str = "left",
    entries: Column | int = 1,
) -> DataFrame:
    """Join ``df`` to ``groups_df`` with a broadcast or salted join, scanning ``df`` once.

    ``groups_df`` must be materialized and have one row per group, with a ``group_size`` column.
    It is broadcast if ``entries``, the size of each of its rows, sums to at most
    ``MAX_BROADCAST_ENTRIES``, which avoids shuffling the text in ``df``. Otherwise each group gets
    one salt per ``1 / MAX_HOT_GROUPS`` of the total row count it holds, and its rows are
    distributed across those salts. Fewer than ``MAX_HOT_GROUPS`` groups have multiple salts, and
    only their keys are broadcast.
    """
    total_entries, total_rows = groups_df.agg(
        F.sum(lit(entries)), F.sum("group_size")
    ).first()
    if (total_entries or 0) <= MAX_BROADCAST_ENTRIES:
        return df.join(broadcast(groups_df), join_key, how)
    n_salts = ceil(col("group_size") / math.ceil(total_rows / MAX_HOT_GROUPS)).cast(
        "int"
    )
    hot_keys_df = broadcast(
        groups_df.select(join_key, n_salts.alias("salts")).filter("salts > 1")
    )
    # Salt by partition id: it spreads even identical rows and is stable across task retries.
    salt = spark_partition_id() % coalesce("salts", lit(1))
    salted_df = (
        df.join(hot_keys_df, join_key, "left").withColumn("salt", salt).drop("salts")
    )
    replicated_df = groups_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def join_skewed_groups(
    df: DataFrame, groups_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``groups_df``, broadcasting the hot groups and shuffling only the rest.

    Both inputs must be materialized, and ``groups_df`` must have one row per group, with a
    ``group_size`` column. A group is hot if it holds more than ``1 / MAX_HOT_GROUPS`` of the rows,
    so at most ``MAX_HOT_GROUPS`` groups are broadcast. Their rows keep their existing partitioning.
    ``how`` must be left or inner.
    """
    total_rows = groups_df.agg(F.sum("group_size")).first()[0] or 0
    is_hot = col("group_size") > total_rows / MAX_HOT_GROUPS
    hot_groups_df = broadcast(groups_df.filter(is_hot))
    non_skewed_df = df.join(hot_groups_df, join_key, "anti").join(
        groups_df.filter(~is_hot), join_key, how
    )
    return df.join(hot_groups_df, join_key).unionByName(non_skewed_df)
