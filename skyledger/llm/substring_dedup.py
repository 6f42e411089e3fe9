"""Substring deduplication across documents, using prefix-partitioned suffix trees.

A suffix tree of the corpus can be partitioned into one subtree per prefix, and a prefix with too
many suffixes can be extended until its subtrees fit in memory (Mansour, Allam, Skiadopoulos and
Kalnis, "ERA", VLDB 2011). Deep internal nodes of the subtrees correspond to repeated passages.

Shuffling every suffix would multiply the corpus size by the window length, so the tree is sparse.
Each window selects a minimizer: of the suffixes that start near its beginning, the one whose prefix
has the smallest hash. Identical windows select the same minimizer, and adjacent windows usually
share one. Prefixes are counted first, then handled as follows:

- a prefix found in only one document cannot produce a duplicate, so its words are never shuffled;
- a prefix with at most ``max_leaves`` suffixes has its subtree built;
- an oversized prefix has its leaves deduplicated, and the rest are repartitioned by a longer prefix.

The longest prefix is the whole window, where leaf deduplication resolves all remaining duplicates.
Short hashes are used only for partitioning. Removal is decided by comparing the words themselves,
or their SHA-256 digests when deduplicating leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sha2, struct, unhex

from skyledger.llm import batches
from skyledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    join_words,
    concat_ranges,
    split_words,
)
from skyledger.llm.corpus import row_key, texts
from skyledger.llm.suffix_tree import find_repeated_windows
from skyledger.llm.tables import join_skewed_groups, stored
from skyledger.operators.joins import union_all

MAX_LEAVES = 2_000

# Each prefix extension divides the number of candidate suffixes per window by this factor.
_NARROWING_FACTOR = 6
_WORDS_PER_CHUNK = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and the cleaned ``text`` per row.

    A word is removed if it is part of ``window`` consecutive words that also occur in the original
    text of a document with a smaller id. ``removed`` lists the maximal spans of removed words by
    ``start`` and ``end`` (exclusive), and ``text`` is the remaining words joined by single spaces.
    Null text has no words. Every input row produces one output row. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    rows = texts(docs).select(row_key(), "text")
    excerpts = rows.filter("row_key.doc_id IS NOT NULL").withColumn("start", lit(0))
    choices, span_dfs = max(2 * window // 3, 1), []
    while True:
        leaves = _find_shared_suffixes(excerpts, window, choices)
        span_dfs.append(leaves.filter("text IS NULL").select("row_key", "start", "end"))
        leaves = leaves.filter("text IS NOT NULL")
        oversized = leaves.filter(col("group_size") > max_leaves)
        searchable = leaves.filter(col("group_size") <= max_leaves).drop(
            "group_size", "end"
        )
        search_fn = partial(_search_subtrees, window)
        span_dfs.append(
            batches.map_group_batches(
                searchable,
                "prefix",
                search_fn,
                f"{_ROW_KEY_SCHEMA}, start int, end int",
            )
        )
        if oversized.isEmpty():
            break
        duplicate_spans, excerpts = _deduplicate_leaves(oversized)
        span_dfs.append(duplicate_spans)
        if choices == 1:
            break
        choices = max(choices // _NARROWING_FACTOR, 1)
        excerpts = stored(excerpts)

    spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_row = stored(union_all(span_dfs).groupBy("row_key").agg(spans))
    return batches.map_text_batches(
        rows.join(spans_by_row, "row_key", "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<start: long, end: long>>, text string",
    )


def _find_shared_suffixes(excerpts: DataFrame, window: int, choices: int) -> DataFrame:
    """Return minimizers whose prefix is in multiple documents, as excerpts spanning their windows.

    An excerpt is a ``text`` that begins at word offset ``start`` of its document. Its text is null
    if the task that extracted it saw the same text under a smaller id. This map-side deduplication
    keeps heavily duplicated text out of the shuffle.
    """
    minimizers = batches.map_text_batches(
        excerpts,
        partial(_sample_suffixes, window, choices),
        f"prefix long, {_ROW_KEY_SCHEMA}, start int, first int, length int, lead int",
    )
    minimizers = stored(minimizers)
    doc_id = col("row_key.doc_id")
    aggregates = count("*").alias("group_size"), (F.min(doc_id) < F.max(doc_id)).alias(
        "shared"
    )
    shared_prefixes = stored(
        minimizers.groupBy("prefix").agg(*aggregates).filter("shared").drop("shared")
    )
    minimizer = struct("prefix", "group_size", "first", "length", "lead")
    shared_minimizers = join_skewed_groups(
        minimizers, shared_prefixes, "prefix", "inner"
    ).groupBy("row_key", "start")
    shared_minimizers = stored(
        shared_minimizers.agg(collect_set(minimizer).alias("picks"))
    )
    leaves = batches.map_text_batches(
        excerpts.join(shared_minimizers, ["row_key", "start"]),
        _materialize_excerpts,
        f"prefix long, group_size long, {_ROW_KEY_SCHEMA}, start int, end int, lead int, text string",
    )
    return stored(leaves)


def _deduplicate_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of leaves that exactly match one in an earlier document, and the rest.

    Only digests are shuffled, after map-side aggregation.
    """
    leaves = leaves.withColumn("digest", unhex(sha2("text", 256))).drop("group_size")
    aggregates = F.min("row_key.doc_id").alias("first_id"), count("*").alias(
        "group_size"
    )
    leaves = join_skewed_groups(
        leaves, stored(leaves.groupBy("digest").agg(*aggregates)), "digest"
    )
    duplicate_spans = leaves.filter("row_key.doc_id > first_id").select(
        "row_key", "start", "end"
    )
    first_occurrences = leaves.filter("row_key.doc_id = first_id").select(
        "row_key", "start", "text"
    )
    return duplicate_spans, first_occurrences.distinct()


def _sample_suffixes(window: int, choices: int, batch: pa.RecordBatch) -> Columns:
    words, offsets = split_words(batch["text"])
    encoded_words = words.dictionary_encode()
    word_hashes = batches.xxh64(encoded_words.dictionary)[
        encoded_words.indices.to_numpy()
    ]
    prefix_hashes = _sliding_reduce(
        word_hashes,
        window - choices + 1,
        lambda a, b: (a ^ a >> 29) * _HASH_MULTIPLIER + b,
    )
    sort_keys = prefix_hashes * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )

    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    minimizers = (
        _sliding_reduce(sort_keys, choices, np.minimum)[window_starts]
        .astype(np.uint32)
        .astype(np.int64)
    )
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    excerpt_starts = window_starts[run_starts]
    anchors = minimizers[run_starts]
    row_indices = np.searchsorted(offsets, excerpt_starts, "right") - 1
    return {
        "prefix": prefix_hashes[anchors].view(np.int64),
        "row_key": batch["row_key"].take(row_indices),
        "start": batch["start"].take(row_indices),
        "first": excerpt_starts - offsets[row_indices],
        "length": np.diff(run_starts, append=len(window_starts)) + window - 1,
        "lead": anchors - excerpt_starts,
    }


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The final halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _materialize_excerpts(batch: pa.RecordBatch) -> Iterator[Columns]:
    words, offsets = split_words(batch["text"])
    all_minimizers = batch["picks"].flatten()
    parent_indices = pc.list_parent_indices(batch["picks"]).to_numpy()
    for chunk in batches.chunk_by_size(
        all_minimizers.field("length").to_numpy(), _WORDS_PER_CHUNK
    ):
        minimizers, row_indices = all_minimizers[chunk], parent_indices[chunk]
        relative_starts = minimizers.field("first").to_numpy()
        lengths = minimizers.field("length").to_numpy()
        starts = batch["start"].to_numpy()[row_indices] + relative_starts
        text = join_words(
            words.take(concat_ranges(offsets[row_indices] + relative_starts, lengths)),
            sizes_to_offsets(lengths),
        )
        text_ids = text.dictionary_encode().indices.to_numpy()
        doc_ids = batch["row_key"].field("doc_id").to_numpy()[row_indices]
        min_doc_ids = np.full(len(text), doc_ids.max())
        np.minimum.at(min_doc_ids, text_ids, doc_ids)
        yield {
            **{
                name: minimizers.field(name)
                for name in ("prefix", "group_size", "lead")
            },
            "row_key": batch["row_key"].take(row_indices),
            "start": starts,
            "end": starts + lengths,
            "text": pc.if_else(doc_ids == min_doc_ids[text_ids], text, None),
        }


def _search_subtrees(window: int, leaves: pa.RecordBatch) -> Columns:
    words, offsets = split_words(leaves["text"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    doc_ids = leaves["row_key"].field("doc_id").to_numpy()
    is_repeated = find_repeated_windows(
        word_ids, offsets, leaves["lead"].to_numpy(), doc_ids, window
    )
    leaf_indices, boundaries = np.nonzero(
        np.diff(is_repeated, prepend=False, append=False)
    )
    boundaries = boundaries + leaves["start"].to_numpy()[leaf_indices]
    return {
        "row_key": leaves["row_key"].take(leaf_indices[::2]),
        "start": boundaries[::2],
        "end": boundaries[1::2] + window - 1,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, offsets = split_words(batch["text"])
    spans = batch["spans"].flatten()
    row_indices = pc.list_parent_indices(batch["spans"]).to_numpy()
    start_counts, end_counts = (
        np.bincount(
            offsets[row_indices] + spans.field(name).to_numpy(),
            minlength=len(words) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    is_doc_start = np.zeros(len(is_removed), bool)
    is_doc_start[offsets] = True
    is_prev_removed = np.roll(is_removed, 1)
    starts = np.flatnonzero(is_removed & (is_doc_start | ~is_prev_removed))
    ends = np.flatnonzero(is_prev_removed & (is_doc_start | ~is_removed))
    doc_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    removed_spans = batches.to_struct_array(
        start=starts - doc_starts, end=ends - doc_starts
    )
    kept_offsets = sizes_to_offsets(~is_removed)[offsets]
    return {
        "doc_id": batch["row_key"].field("doc_id"),
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets - kept_offsets),
        "removed": batches.lists(removed_spans, np.searchsorted(starts, offsets)),
        "text": join_words(words.filter(~is_removed[:-1]), kept_offsets),
    }
