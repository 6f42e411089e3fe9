"""Sequential id assignment, unique key checks and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from skyledger.operators.joins import lookup, union_all
from skyledger.operators.ordered import with_window_scans, sum_before
from skyledger.sources.scratch import materialize


def with_sequential_ids(
    df: DataFrame,
    id_column: str,
    order: Sequence[str],
    after: int,
    where: Column | None = None,
) -> DataFrame:
    """Assign consecutive ids from ``after + 1`` to the rows matching ``where``; others get null.

    Ids ascend with the columns in ``order`` and don't depend on how the rows are partitioned.
    """
    needs_id = lit(True) if where is None else where
    counted_df = with_window_scans(
        df, [], order, _earlier=sum_before(needs_id.cast("bigint"))
    )
    return counted_df.withColumn(
        id_column, when(needs_id, col("_earlier") + after + 1)
    ).drop("_earlier")


def with_key_conflict_flag(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    is_eligible: Column,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``taken``: whether the row's key occurs in an earlier eligible row or in ``existing_df``.

    Only rows matching ``is_eligible`` reserve their key, and a key containing null never conflicts.
    Eligible rows whose key isn't taken are those that an insert-if-not-exists would insert.
    """
    non_null_df = df.dropna(subset=list(key))
    reserved_df = non_null_df.filter(is_eligible).select(
        *key, order, lit(False).alias("_stored")
    )
    if existing_df is not None:
        existing_keys_df = lookup(
            existing_df.select(*key).distinct(),
            non_null_df.select(*key).distinct(),
            key,
            "semi",
        )
        reserved_df = union_all(
            [reserved_df, existing_keys_df.withColumn("_stored", lit(True))]
        )
    first_seen_df = reserved_df.groupBy(*key).agg(
        F.max("_stored").alias("_stored"), F.min(order).alias("_by")
    )
    has_conflict = coalesce(col("_stored") | (col("_by") < col(order)), lit(False))
    return (
        lookup(df, first_seen_df, key)
        .withColumn("taken", has_conflict)
        .drop("_stored", "_by")
    )


def find_duplicate_key_rows(
    df: DataFrame, key_exprs: Sequence[str], order: str
) -> DataFrame:
    """Return all rows with a duplicate key. A key containing null is never a duplicate.

    ``rows_with_key`` counts the rows sharing the key, and ``first_holder`` is their minimum ``order``.
    """
    key_columns = {
        f"_key{index}": expr(expression) for index, expression in enumerate(key_exprs)
    }
    keyed_df = df.withColumns(key_columns).dropna(subset=list(key_columns))
    duplicate_keys_df = (
        keyed_df.groupBy(*key_columns)
        .agg(F.min(order).alias("first_holder"), count("*").alias("rows_with_key"))
        .filter("rows_with_key > 1")
    )
    # Materialize so Spark knows when duplicates are few and can avoid another full shuffle and sort.
    return lookup(
        keyed_df, materialize(duplicate_keys_df), list(key_columns), "inner"
    ).drop(*key_columns)


def get_latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, using map-side aggregation."""
    value_columns = [column for column in df.columns if column not in key]
    latest_df = df.groupBy(*key).agg(
        max_by(struct(*value_columns), order).alias("_latest")
    )
    return latest_df.select(*key, "_latest.*").select(*df.columns)
