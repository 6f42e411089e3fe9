"""Update and upsert transformations that take the current table and return the new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from skyledger.operators.joins import lookup, with_match_flag
from skyledger.operators.keys import with_sequential_ids
from skyledger.sources.scratch import materialize


def update_where(df: DataFrame, condition: Column, **values: object) -> DataFrame:
    """Set columns in the rows where ``condition`` is true.

    The condition and the values are evaluated against the original row. Column types are preserved.
    """
    schema = df.schema
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
    )


def update_from(
    target_df: DataFrame, source_df: DataFrame, on: str, flag: str | None = None
) -> DataFrame:
    """Overwrite columns with the same-named columns of ``source_df``, which must be unique by ``on``.

    Matched rows take the source values, including nulls; unmatched rows are unchanged. If ``flag``
    is given, a boolean column of that name marks the matched rows.
    """
    aliases = {column: f"_new_{column}" for column in source_df.columns if column != on}
    flag_column = flag or "_matched"
    joined_df = with_match_flag(
        target_df, source_df.withColumnsRenamed(aliases), on, flag_column
    )
    values = {column: col(alias) for column, alias in aliases.items()}
    return update_where(joined_df, col(flag_column), **values).drop(
        "_matched", *aliases.values()
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    *,
    key: str,
    order: str,
    overwrite: Sequence[str],
    id_column: str,
    highest_id: int,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` as if row by row in ``order``, and add ``outcome``.

    A source row with a new key is inserted in full and gets the next id. Any other updates only the
    ``overwrite`` columns of every row with its key. Only the first and last source rows per key
    therefore matter, and one aggregation selects them. ``outcome`` is inserted, updated or untouched.
    """
    insert_only_columns = [
        c for c in target_df.columns if c not in (id_column, key, *overwrite)
    ]
    changes_df = materialize(
        source_df.groupBy(key)
        .agg(
            min_by(struct(order, *insert_only_columns), order).alias("first"),
            max_by(struct(*overwrite), order).alias("last"),
        )
        .select(key, "first.*", "last.*")
    )
    existing_df = update_from(
        target_df, changes_df.select(key, *overwrite), key, flag="_hit"
    ).select(
        *target_df.columns,
        when(col("_hit"), "updated").otherwise("untouched").alias("outcome"),
    )
    unmatched_df = materialize(
        lookup(changes_df, target_df.select(key).distinct(), key, "anti")
    )
    inserts_df = with_sequential_ids(unmatched_df, id_column, [order], highest_id)
    return existing_df.unionByName(
        inserts_df.select(*target_df.columns, lit("inserted").alias("outcome"))
    )
