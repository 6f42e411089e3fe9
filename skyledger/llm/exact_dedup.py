"""Exact deduplication using counting quotient filters and byte-for-byte verification.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
the filters are then merged by shard. A text whose fingerprint occurs once is unique. Only the
remaining candidates are shuffled and compared in full, after map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import Batches
from skyledger.llm.corpus import filter_kept_rows, row_key, texts
from skyledger.llm.quotient_filter import CountingQuotientFilter
from skyledger.llm.tables import join_groups_by_size, join_skewed_groups, stored
from skyledger.sources.shipping import ship_library

# Limits the rows a task counts per chunk and the expected number of rows in a merged filter.
ROWS_PER_FILTER = 1_000_000


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Group identical texts and mark one row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    each input row. Texts are compared byte for byte, with null treated as empty. Each group keeps
    exactly one row with the largest id, reported as ``keep_id``. Null ids sort lowest.

    ``fingerprint_bits`` must be at most 62. Lower values cause more full-text comparisons but do
    not change the result.
    """
    fingerprint = shiftrightunsigned(xxhash64("text"), 64 - fingerprint_bits)
    hashed_docs = texts(docs).withColumn("fingerprint", fingerprint)
    duplicate_fingerprints = stored(
        _find_duplicate_fingerprints(
            hashed_docs.select("fingerprint"), fingerprint_bits
        )
    )
    candidate_fingerprints = duplicate_fingerprints.withColumn("suspect", lit(True))
    flagged_docs = stored(
        join_groups_by_size(hashed_docs, candidate_fingerprints, "fingerprint").select(
            row_key(),
            struct("doc_id", monotonically_increasing_id().alias("number")).alias(
                "rank"
            ),
            sha2("text", 256).alias("text_sha256"),
            isnotnull("suspect").alias("suspect"),
            when(col("suspect"), col("text")).alias("text"),
        )
    )
    grouped_by_text = flagged_docs.filter("suspect").groupBy("text_sha256", "text")
    groups = grouped_by_text.agg(
        F.max("rank").alias("winner"), count("*").alias("group_size")
    )
    verified_docs = join_skewed_groups(
        flagged_docs.filter("suspect").drop("text"),
        stored(groups.drop("text")),
        "text_sha256",
    )
    unique_docs = (
        flagged_docs.filter("NOT suspect")
        .drop("text")
        .selectExpr("*", "rank winner", "1L group_size")
    )
    return verified_docs.unionByName(unique_docs).selectExpr(
        "rank.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "rank = winner AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    spark = fingerprints.sparkSession
    ship_library(spark)
    num_shards = max(
        fingerprints.count() // ROWS_PER_FILTER,
        4 * spark.sparkContext.defaultParallelism,
    )
    filter_bits = max(bits - num_shards.bit_length(), 1)
    filters = fingerprints.mapInArrow(
        partial(_build_shard_filters, filter_bits), "shard long, filter binary"
    )

    def merge_shard_filters(shard: pa.Table) -> pa.Table:
        partial_filters = (
            CountingQuotientFilter.from_bytes(data.as_py()) for data in shard["filter"]
        )
        low_bits, counts = CountingQuotientFilter.merge(
            partial_filters, filter_bits
        ).entries()
        high_bits = shard["shard"][0].as_py() << filter_bits
        fingerprint_counts = pa.table(
            {"fingerprint": high_bits | low_bits, "group_size": counts}
        )
        return fingerprint_counts.filter(counts > 1)

    return filters.groupBy("shard").applyInArrow(
        merge_shard_filters, "fingerprint long, group_size long"
    )


def _build_shard_filters(bits: int, partition: Batches) -> Batches:
    for chunk in _iter_fingerprint_chunks(partition):
        fingerprints, counts = np.unique(chunk, return_counts=True)
        shard_ids, shard_starts = np.unique(fingerprints >> bits, return_index=True)
        fingerprints &= (1 << bits) - 1
        filters = [
            CountingQuotientFilter.build(
                fingerprints[start:end], counts[start:end], bits
            ).to_bytes()
            for start, end in pairwise([*shard_starts, len(counts)])
        ]
        yield pa.record_batch({"shard": shard_ids, "filter": filters})


def _iter_fingerprint_chunks(partition: Batches) -> Iterator[np.ndarray]:
    buffer = []
    for batch in partition:
        buffer.append(batch["fingerprint"].to_numpy())
        if sum(map(len, buffer)) >= ROWS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
