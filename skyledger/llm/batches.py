"""Executor-side utilities for size-bounded Arrow batches and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from skyledger.session import apply_default_settings
from skyledger.sources.shipping import ship_library

# Intermediate arrays use tens of bytes per input byte, so process the input in small slices.
SLICE_BYTES = 1 << 20

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

Columns = Mapping[str, pa.Array | np.ndarray | list]
# A transform whose output can be much larger than its input yields it in chunks.
BatchTransform = Callable[[pa.RecordBatch], Columns | Iterator[Columns]]
Batches = Iterator[pa.RecordBatch]


def map_text_batches(
    df: DataFrame, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of rows, replacing invalid UTF-8 in ``text`` with U+FFFD."""
    return map_row_batches(
        df.withColumn("text", make_valid_utf8("text")), transform, schema
    )


def map_row_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to size-bounded batches of rows, without a shuffle."""
    return _map_in_arrow(df, _slice_batches, transform, schema)


def map_group_batches(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, sorted by the numeric ``key`` column.

    Many small groups are batched into one call. The caller must ensure that no group is large.
    """

    def rebatch_by_group(batches: Batches) -> Batches:
        pending = []
        for batch in _slice_batches(batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*pending, batch[:last_group_start]])
                pending = []
            elif pending and pending[0][key][0].as_py() != keys[0]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.concat_batches(pending)

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key),
        rebatch_by_group,
        transform,
        schema,
    )


def split_words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning a flat array of words and per-text offsets into it."""
    word_lists = pc.ascii_split_whitespace(text)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between each pair of consecutive offsets with single spaces."""
    return pc.binary_join(lists(words, offsets), pa.scalar(" ", words.type))


def xxh64(strings: pa.Array, seed: int = 42) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each string's bytes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, byte_strings, repeat(seed)), np.uint64, len(byte_strings)
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a flat byte array and per-string offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array with the given segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterable[slice]:
    """Return consecutive slices that each sum to at most ``target_size`` plus their last size."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in chunk_by_size(row_sizes, SLICE_BYTES)
        )


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Batches], Batches],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    apply_default_settings(df.sparkSession, _ARROW_BATCH_CONF)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            output = transform(batch)
            for columns in [output] if isinstance(output, Mapping) else output:
                yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        # Release memory, since the Python worker outlives the task and may idle alongside others.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)
