"""Fixed-point iteration for evaluating sequential, row-by-row logic in parallel.

If each row's result depends only on the results of earlier rows, there is a unique fixed point.
Evaluating all rows against an initial estimate, and then against each iteration's output, always
converges to it, because every iteration resolves one more row in each dependency chain. The number
of iterations is therefore the length of the longest chain: two or three when conflicts are rare.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.sources.scratch import materialize


def iterate_to_fixed_point(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame], state_expr: str
) -> DataFrame:
    """Apply ``step`` repeatedly until the SQL expression ``state_expr`` is unchanged in every row.

    ``state_expr`` must cover everything ``step`` reads from an earlier row's result. ``step`` must
    return each row exactly once and preserve its input columns.
    """
    df = materialize(initial_df)
    changed = not df.isEmpty()
    while changed:
        df = materialize(step(df.withColumn("_before", expr(state_expr))))
        changed = not df.filter(~expr(state_expr).eqNullSafe(col("_before"))).isEmpty()
    return df.drop("_before")
