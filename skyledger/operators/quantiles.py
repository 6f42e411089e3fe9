"""Exact per-group medians that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from skyledger.operators.ordered import with_window_scans, sum_after, sum_before
from skyledger.sources.scratch import materialize


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls and averaging two middle values if needed.

    Spark's built-in ``median`` collects all of a group's values in one task. This counts each
    distinct value first, then selects the values with at most half of the group on either side.
    """
    value_counts = materialize(
        df.filter(isnotnull(value_column)).groupBy(*keys, value_column).count()
    )
    count = col("count")
    ranked = with_window_scans(
        value_counts,
        keys,
        [value_column],
        below=sum_before(count),
        above=sum_after(count),
    )
    middle_values = ranked.filter(F.abs(col("below") - col("above")) <= count)
    return middle_values.groupBy(*keys).agg(avg(value_column).alias("median"))
