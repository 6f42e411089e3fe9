"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Documents are first grouped by fingerprint. Two fingerprints within Hamming distance ``radius``
agree on at least one of ``radius + 1`` disjoint bit masks, so each is assigned to one bucket per
mask (Manku, Jain and Das Sarma, WWW 2007). Oversized buckets are split recursively on their
remaining bits, so no match is missed and no searched bucket exceeds ``max_bucket``. Each task
searches its buckets with ``bit_planes`` and emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from skyledger.llm import batches
from skyledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    concat_ranges,
    split_words,
    xxh64,
)
from skyledger.llm.bit_planes import BITS, unpack_bits, find_near_pairs
from skyledger.llm.corpus import filter_kept_rows, row_key, texts
from skyledger.llm.tables import join_skewed_groups, stored
from skyledger.operators.components import connected_components, union_find
from skyledger.operators.joins import union_all

MAX_BUCKET_SIZE = 1024
_HASHES_PER_CHUNK = 1 << 15


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``row_key`` and SimHash ``fingerprint``, as a signed 64-bit integer.

    Only ASCII letters are lowercased. Shingles are space-joined words, weighted by frequency; a
    text shorter than ``shingle_words`` is a single shingle. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes (seed 42), so a text without words has fingerprint zero.
    """
    keyed_docs = texts(docs).select(row_key(), "text")
    schema = f"{keyed_docs.select('row_key').schema.toDDL()}, fingerprint long"
    return batches.map_text_batches(
        keyed_docs, partial(_compute_fingerprints, shingle_words), schema
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest id in the connected component (null only if all its ids are null), and exactly one
    row with that id is kept. Null and empty texts have fingerprint zero and match like any other.
    """
    doc_id = col("row_key.doc_id")
    rank = struct(doc_id.isNull(), doc_id, monotonically_increasing_id()).alias("rank")
    rows = stored(fingerprint_documents(docs, shingle_words).select("*", rank))
    aggregates = F.min("rank").alias("winner"), count("*").alias("group_size")
    fingerprint_groups = stored(rows.groupBy("fingerprint").agg(*aggregates))

    components = connected_components(
        build_similarity_edges(fingerprint_groups, radius, max_bucket)
    )
    components = components.selectExpr("node AS fingerprint", "component")
    components = stored(fingerprint_groups.join(components, "fingerprint"))
    aggregates = F.min("winner").alias("overall"), count("*").alias("group_size")
    components = join_skewed_groups(
        components.select("fingerprint", "component"),
        stored(components.groupBy("component").agg(*aggregates)),
        "component",
    )
    representatives = fingerprint_groups.join(
        components.select("fingerprint", "overall"), "fingerprint", "left"
    )
    representatives = representatives.selectExpr(
        "fingerprint", "group_size", "coalesce(overall, winner) winner"
    )
    return join_skewed_groups(rows, stored(representatives), "fingerprint").selectExpr(
        "rank.doc_id",
        "fingerprint",
        "winner.doc_id component_id",
        "rank = winner kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all columns."""
    return filter_kept_rows(docs, find_near_duplicates(docs, shingle_words, radius))


def build_similarity_edges(
    distinct_fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same components as all pairs within ``radius``."""
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "the radius is 0 to 63, and a bucket holds at least 2 ** radius entries"
        )
    entries = distinct_fingerprints.select(
        "fingerprint", lit(_extend_masks(0, radius)).alias("masks")
    )
    searchable_dfs = []
    while True:
        entries = entries.select("fingerprint", explode("masks").alias("mask"))
        entries = entries.selectExpr(
            "*", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("group_size"))
        candidate_buckets = stored(bucket_sizes.filter("group_size > 1"))
        entries = stored(
            join_skewed_groups(entries, candidate_buckets, "bucket", "inner")
        )
        is_oversized = col("group_size") > max_bucket
        searchable_dfs.append(
            entries.filter(~is_oversized).select("bucket", "fingerprint")
        )
        if candidate_buckets.filter(is_oversized).isEmpty():
            break
        entries = batches.map_row_batches(
            entries.filter(is_oversized).select("fingerprint", "mask").distinct(),
            partial(_refine_buckets, radius),
            "fingerprint long, masks array<long>",
        )
    search_fn = partial(_build_spanning_forest, radius)
    return batches.map_group_batches(
        union_all(searchable_dfs), "bucket", search_fn, "a long, b long"
    )


def _compute_fingerprints(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    doc_indices = batches.sizes_to_parent_indices(n_shingles)
    shingle_parts = [
        words.take(pa.array(starts + k, mask=k >= n_words[doc_indices]))
        for k in range(shingle_words)
    ]
    separator = pa.scalar(" ", words.type)
    hashes = xxh64(
        pc.binary_join_element_wise(*shingle_parts, separator, null_handling="skip")
    )

    bit_counts = np.zeros((len(batch), BITS), np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        chunk = slice(start, start + _HASHES_PER_CHUNK)
        chunk_docs, sizes = np.unique(doc_indices[chunk], return_counts=True)
        bit_counts[chunk_docs] += np.add.reduceat(
            unpack_bits(hashes[chunk]), sizes_to_offsets(sizes)[:-1], dtype="u2"
        )
    majority_bits = np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little")
    return {"row_key": batch["row_key"], "fingerprint": majority_bits.view("<i8")}


@cache
def _extend_masks(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` disjoint sets of unset bits, as signed longs."""
    free_bits = [
        1 << bit if bit < BITS - 1 else -1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return sorted(
        {mask | sum(free_bits[block :: radius + 1]) for block in range(radius + 1)}
    )


def _refine_buckets(radius: int, batch: pa.RecordBatch) -> Columns:
    masks = [_extend_masks(mask, radius) for mask in batch["mask"].to_pylist()]
    return {"fingerprint": batch["fingerprint"], "masks": masks}


def _build_spanning_forest(radius: int, batch: pa.RecordBatch) -> Columns:
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    roots = np.arange(len(batch))
    for a, b in find_near_pairs(
        fingerprints, np.searchsorted(buckets, buckets, "right"), radius
    ):
        roots = union_find(roots, a, b)
    is_non_root = fingerprints != fingerprints[roots]
    return {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
