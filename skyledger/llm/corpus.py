"""Shared Spark helpers for reading, tokenizing, sampling and filtering documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    xxhash64,
)

from skyledger.llm.tables import join_groups_by_size, stored
from skyledger.session import prepare

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def row_key() -> Column:
    """Build a join key from the id and text hash, which is safe for null or duplicate ids."""
    key_fields = col("doc_id").cast("long").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return struct(*key_fields).alias("row_key")


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise re-evaluate the expression at every reference.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` rows by hashing their values."""
    row_hash = xxhash64(*df.columns)
    num_buckets = 1 << 40
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    return (
        df.filter(pmod(row_hash, lit(num_buckets)) < fraction * num_buckets)
        .orderBy(row_hash)
        .limit(size)
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``decisions`` marks as ``kept``, with all their columns.

    ``decisions`` must have one row, with its ``row_key``, per row of ``docs``. Among rows with the
    same id and text, at most one is kept: the one whose JSON representation sorts first.
    """
    key_stats = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), count("*").alias("group_size")
    )
    keys_to_filter = stored(key_stats.filter("group_size > 1 OR NOT one_stays"))
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    kept_rows = join_groups_by_size(
        keyed_docs, keys_to_filter, "row_key", "anti"
    ).select("row")
    if not (duplicate_keys := keys_to_filter.filter("one_stays")).isEmpty():
        duplicate_rows = join_groups_by_size(
            keyed_docs, duplicate_keys, "row_key", "semi"
        )
        deduplicated = duplicate_rows.groupBy("row_key").agg(
            min_by("row", to_json("row")).alias("row")
        )
        kept_rows = kept_rows.union(deduplicated.select("row"))
    return kept_rows.select("row.*")
