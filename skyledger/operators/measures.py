"""Exact table and column statistics that jobs use to audit their output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from skyledger.operators.joins import union_all
from skyledger.sources.database import Database


def profile_columns(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return exact row, null and distinct counts per column. Each scan reads a single column."""
    unpivoted_df = union_all(
        df.select(lit(column), col(column).cast("string")).toDF("column_name", "value")
        for column in columns
    )
    # Add a zero count per column so that an empty table still yields one row for each column.
    names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF("column_name")
    counts_df = union_all(
        [
            unpivoted_df.groupBy(*unpivoted_df.columns).count(),
            names_df.withColumn("count", lit(0)),
        ]
    )
    profile_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("value"), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
    )
    return profile_df.select(lit(table_name).alias("table_name"), "*")


def compute_table_stats(db: Database) -> DataFrame:
    """Return each table's ``row_count`` and ``highest_id`` (null if empty or without an id column)."""
    return union_all(
        db[table.name].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.max(table.id) if table.id else lit(None).cast("bigint")).alias(
                "highest_id"
            ),
        )
        for table in db.model
    )
