"""Byte-level BPE encoding and decoding that produces the same ids as tiktoken and tokenizers.

``pretokenizer`` splits a batch of texts into pieces. Each distinct piece is looked up in a cache
that lives as long as the Python worker, and cache misses are merged with vectorised operations. No
shuffle is needed, and a task's memory usage depends only on its longest text.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm import batches
from skyledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    from_byte_buffer,
    lists,
    sizes_to_parent_indices,
    to_byte_buffer,
)
from skyledger.llm.corpus import texts
from skyledger.llm.pretokenizer import split_pieces
from skyledger.llm.vocabulary import Vocabulary, broadcast_vocabulary

MAX_CACHED_PIECES = 250_000
# Vectorised merging takes one iteration per merge, so longer pieces use a heap instead.
LONG_PIECE_BYTES = 64

# Merges are packed as ``rank << 32 | id``, so the smallest value has the highest priority.
_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = (1 << 32) - 1


def encode(docs: DataFrame, vocabulary_path: str, offsets: bool = True) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, token ``ids`` and optional start ``offsets``.

    ``vocabulary_path`` points to a ``.tiktoken`` or ``tokenizer.json`` file. Offsets are in UTF-8
    bytes, since a token may end mid-character. Special tokens are treated as ordinary text. Each
    input row produces one output row, regardless of its id; null or empty text has no tokens.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = codec_for(vocabulary_broadcast.value)
        ids, row_offsets = codec.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "ids": lists(ids, row_offsets)}
        if offsets:
            columns["offsets"] = lists(codec.offsets(ids, row_offsets), row_offsets)
        return columns

    schema = "doc_id long, ids array<int>" + (", offsets array<int>" if offsets else "")
    return batches.map_text_batches(texts(docs), encode_batch, schema)


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The result is null if ``ids`` is null or contains a null or unknown id. Other columns pass
    through unchanged.
    """
    vocabulary_broadcast = broadcast_vocabulary(
        encoded_df.sparkSession, vocabulary_path
    )
    encoded_df = encoded_df.drop("decoded")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        decoded = codec_for(vocabulary_broadcast.value).decode(batch["ids"])
        return dict(
            zip(batch.column_names, batch.columns, strict=True), decoded=decoded
        )

    return batches.map_row_batches(
        encoded_df, decode_batch, f"{encoded_df.schema.toDDL()}, decoded binary"
    )


@lru_cache(maxsize=1)
def codec_for(vocabulary_text: str) -> BpeCodec:
    """Return the codec, memoised per worker so that its piece cache is reused across tasks."""
    return BpeCodec(Vocabulary.parse(vocabulary_text))


class BpeCodec:
    """BPE codec for Arrow arrays. Each piece's token ids are packed as bytes, four per id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._special_ids = vocabulary.special_ids
        self._byte_ids = np.array(
            [vocabulary.ids[bytes([byte])] for byte in range(256)]
        )
        self._merges = {
            a << 32 | b: r << 32 | i for (a, b), (r, i) in vocabulary.merges.items()
        }
        self._pair_index = pd.Index(list(self._merges), dtype=np.int64)
        self._merge_array = np.array([*self._merges.values(), _NO_MERGE])

        tokens = {token_id: token for token, token_id in vocabulary.ids.items()}
        whole_pieces = tokens.items() if vocabulary.whole_pieces else ()
        self._cache = {
            token: token_id.to_bytes(4, "little") for token_id, token in whole_pieces
        }
        self._lasting = len(self._cache) + MAX_CACHED_PIECES // 2
        tokens |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._tokens = pa.array(
            [tokens.get(i) for i in range(max(tokens) + 1)], pa.binary()
        )
        self._token_sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    def encode(
        self, texts: pa.Array, allow_special: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets into it.

        With ``allow_special``, special token strings in the text are encoded as special tokens.
        """
        if allow_special and self._special_ids:
            special_pattern = "|".join(
                map(re.escape, sorted(self._special_ids, key=len, reverse=True))
            )
            if pc.any(pc.match_substring_regex(texts, special_pattern)).as_py():
                return self._encode_around(texts, re.compile(f"({special_pattern})"))
        pieces, piece_offsets = split_pieces(texts)
        distinct = pieces.dictionary_encode()
        data, byte_offsets = to_byte_buffer(
            self._piece_ids(distinct.dictionary).take(distinct.indices)
        )
        return data.view("<i4"), byte_offsets[piece_offsets] // 4

    def offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = sizes_to_offsets(self._token_sizes[ids])
        return (
            starts[:-1] - np.repeat(starts[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        tokens = self._tokens.take(
            pa.array(ids, mask=is_unknown if is_unknown.any() else None)
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        data, offsets = to_byte_buffer(tokens)
        decoded = from_byte_buffer(data, offsets[sizes_to_offsets(sizes)])
        if not tokens.null_count and not id_lists.null_count:
            return decoded
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            sizes_to_parent_indices(sizes)[
                tokens.is_null().to_numpy(zero_copy_only=False)
            ]
        ] = True
        return pc.if_else(is_invalid, None, decoded)

    def _encode_around(
        self, texts: pa.Array, special_pattern: re.Pattern
    ) -> tuple[np.ndarray, np.ndarray]:
        segments = pa.array([special_pattern.split(text) for text in texts.to_pylist()])
        special_idx = pc.index_in(segments.values, pa.array(list(self._special_ids)))
        special_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in self._special_ids.values()]
        )
        ids, segment_offsets = self.encode(segments.values)
        ordinary_ids = from_byte_buffer(ids.view(np.uint8), 4 * segment_offsets)
        data, byte_offsets = to_byte_buffer(
            pc.coalesce(special_ids.take(special_idx), ordinary_ids)
        )
        return data.view("<i4"), byte_offsets[segments.offsets.to_numpy()] // 4

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._cache.get, keys), object, len(keys))
        is_miss = ~packed_ids.astype(bool)
        is_long = pc.binary_length(pieces).to_numpy() > LONG_PIECE_BYTES
        for index in np.flatnonzero(is_miss & is_long):
            packed_ids[index] = self._merge_long(keys[index])
        if (is_short_miss := is_miss & ~is_long).any():
            packed_ids[is_short_miss] = self._merge_short(
                pieces.filter(is_short_miss)
            ).to_numpy(zero_copy_only=False)
            # Frequent pieces tend to appear early, so evict the newer half when the cache is full.
            if len(self._cache) > self._lasting + MAX_CACHED_PIECES // 2:
                self._cache = dict(islice(self._cache.items(), self._lasting))
            self._cache.update(
                zip(keys[is_short_miss], packed_ids[is_short_miss], strict=True)
            )
        return pa.array(packed_ids, pa.binary())

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Run vectorised BPE, merging each piece's leftmost lowest-rank pair per iteration."""
        data, offsets = to_byte_buffer(pieces)
        ids = self._byte_ids[data]
        piece = sizes_to_parent_indices(np.diff(offsets))
        active = np.arange(len(ids))
        merges = self._merges_after(active, active, ids, piece)
        while len(active):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            best_merge = np.repeat(
                np.minimum.reduceat(merges, starts), np.diff(starts, append=len(active))
            )
            keep_mask = best_merge != _NO_MERGE
            merge_idx = np.flatnonzero(keep_mask & (merges == best_merge))
            merge_idx = merge_idx[np.diff(piece[merge_idx], prepend=-1) != 0]
            ids[active[merge_idx]], ids[active[merge_idx + 1]] = (
                merges[merge_idx] & _ID_MASK,
                -1,
            )
            keep_mask[merge_idx + 1] = False
            stale = np.zeros(len(active), bool)
            stale[merge_idx] = stale[merge_idx - 1] = True
            active = active[keep_mask]
            piece = piece[keep_mask]
            merges = merges[keep_mask]
            stale = np.flatnonzero(stale[keep_mask])
            merges[stale] = self._merges_after(stale, active, ids, piece)
        is_token = ids >= 0
        return from_byte_buffer(
            ids[is_token].astype("<i4").view(np.uint8),
            4 * sizes_to_offsets(is_token)[offsets],
        )

    def _merges_after(
        self, at: np.ndarray, active: np.ndarray, ids: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        """Look up the merge of each token in ``active[at]`` with the next token in its piece."""
        next_pos = np.minimum(at + 1, len(active) - 1)
        pairs = ids[active[at]] << 32 | ids[active[next_pos]]
        pairs[(next_pos == at) | (piece[next_pos] != piece[at])] = -1
        return self._merge_array[self._pair_index.get_indexer(pairs)]

    def _merge_long(self, piece: bytes) -> bytes:
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_merge(at: int) -> int | None:
            return self._merges.get(ids[at] << 32 | ids[next_pos[at]])

        heap = [
            (merge, pos)
            for pos in range(len(piece))
            if (merge := get_merge(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge(pos) != merge:
                continue
            ids[pos], ids[next_pos[pos]] = merge & _ID_MASK, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if affected_pos >= 0 and (merge := get_merge(affected_pos)) is not None:
                    heapq.heappush(heap, (merge, affected_pos))
        return np.array(
            [token_id for token_id in ids if token_id >= 0], "<i4"
        ).tobytes()
