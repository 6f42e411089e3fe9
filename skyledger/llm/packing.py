"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence is a bin with three capacities: tokens, documents and attention cost (the sum of its
squared piece lengths). Pieces are placed longest first. Each goes to the tightest-fitting sequence
with enough capacity in all three dimensions, scored by a weighted dot product or by the residual
norm (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).

Texts are tokenized without a shuffle. The pieces are then hash-partitioned into shards of bounded
size, which are packed independently. Pieces from underfilled sequences are pooled and repacked in
a second pass.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    lists,
    map_text_batches,
    sizes_to_parent_indices,
    concat_ranges,
)
from skyledger.llm.bpe import codec_for
from skyledger.llm.corpus import texts
from skyledger.llm.tables import stored
from skyledger.llm.vocabulary import broadcast_vocabulary
from skyledger.sources.shipping import ship_library

PIECES_PER_SHARD = 10_000
MIN_FILL_RATIO = 0.95


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacities and the scoring heuristic for best-fit packing.

    ``attention`` defaults to the cost of a single full-length piece. ``weights`` apply to the three
    dimensions after normalizing by capacity. Tokens have the highest weight because unused token
    capacity is the waste being minimized.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    measure: Literal["dot", "norm"] = "dot"

    def __post_init__(self) -> None:
        if self.measure not in ("dot", "norm") or min(self.capacities) < 1:
            raise ValueError("measure is 'dot' or 'norm', and capacities are positive")

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign pieces to sequences, given their ``lengths`` in descending order.

        Returns each piece's bin id (the index of the first piece in its sequence) and token offset.
        """
        capacity = np.array(self.capacities, float)[:, None]
        weights = np.array(self.weights) / capacity[:, 0] ** 2
        demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2])
        residual = np.empty_like(demands)
        open_bin_ids = np.empty(len(lengths), int)
        num_open = 0
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for piece_index, demand in enumerate(demands.T):
            has_capacity = residual[:, :num_open] >= demand[:, None]
            if len(
                candidates := np.flatnonzero(
                    has_capacity[0] & has_capacity[1] & has_capacity[2]
                )
            ):
                remaining = residual.take(candidates, axis=1) - demand[:, None]
                slack = (
                    (weights * demand) @ remaining
                    if self.measure == "dot"
                    else weights @ remaining**2
                )
                best_bin = candidates[slack.argmin()]
            else:
                best_bin, num_open = num_open, num_open + 1
                residual[:, best_bin], open_bin_ids[best_bin] = (
                    capacity[:, 0],
                    piece_index,
                )
            bin_ids[piece_index], offsets[piece_index] = (
                open_bin_ids[best_bin],
                self.tokens - residual[0, best_bin],
            )
            residual[:, best_bin] -= demand
            if (residual[:, best_bin] < demands[:, -1]).any():
                num_open -= 1
                residual[:, best_bin], open_bin_ids[best_bin] = (
                    residual[:, num_open],
                    open_bin_ids[num_open],
                )
        return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    config: BestFitConfig = BestFitConfig(),
    end_id: int = 0,
    specials: bool = True,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    one token. Only documents too long for a sequence are split, and all their pieces but the first
    are full length. Each row has ``doc_id``, the ``piece`` index, its ``start`` in the document,
    ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and, if ``with_ids`` is set, ``ids``.
    If ``specials`` is set, special token strings in the text are encoded as special tokens. Every
    input row is packed, including duplicates and rows with null ids.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)
    max_length = config.longest_piece

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, bounds = codec_for(vocab_broadcast.value).encode(batch["text"], specials)
        ids, doc_lengths = np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_index = sizes_to_parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        end = doc_lengths[doc_index] - max_length * (
            piece_counts[doc_index] - 1 - piece_index
        )
        length = np.minimum(end, max_length)
        bounds = sizes_to_offsets(length)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": end - length,
            "length": length,
            "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(bounds.tolist())],
            "ids": lists(ids, bounds),
        }

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = map_text_batches(
        texts(docs),
        tokenize_and_split,
        schema + (", ids array<int>" if with_ids else ""),
    )
    return pack_pieces(pieces, config)


def pack_pieces(
    pieces: DataFrame, config: BestFitConfig = BestFitConfig()
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    Each ``length`` must be between 1 and ``config.longest_piece``. Sequence ids are not consecutive,
    and the assignment of pieces to sequences depends on the input partitioning.
    """
    ship_library(pieces.sparkSession)
    is_valid_length = col("length").between(1, config.longest_piece)
    length = when(is_valid_length, col("length")).otherwise(
        raise_error("a piece fits no sequence")
    )
    # Row ids distinguish duplicate rows. Materialize them so they are stable across task retries.
    indexed_pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            length.cast("long").alias("length"),
            monotonically_increasing_id().alias("number"),
        )
    )
    full_pieces = indexed_pieces.filter(col("length") == config.tokens)
    first_pass = stored(
        _pack_shards(
            indexed_pieces.filter(col("length") < config.tokens), config, seed=1
        )
    )
    meets_min_fill = col("filled") >= MIN_FILL_RATIO * config.tokens
    second_pass = _pack_shards(
        first_pass.filter(~meets_min_fill).select(indexed_pieces.columns),
        config,
        seed=2,
    )
    packed = (
        first_pass.filter(meets_min_fill)
        .union(second_pass)
        .select("row.*", "sequence_id", "offset")
    )
    return packed.union(full_pieces.select("row.*", "number", lit(0).cast("long")))


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with token ``ids`` and piece ``offsets``.

    The input must have been packed with ``with_ids=True``.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = packed.groupBy("sequence_id").agg(pieces)
    return grouped.selectExpr(
        "sequence_id", "flatten(pieces.ids) ids", "pieces.offset offsets"
    )


def _pack_shards(
    indexed_pieces: DataFrame, config: BestFitConfig, seed: int
) -> DataFrame:
    num_shards = max(1, math.ceil(indexed_pieces.count() / PIECES_PER_SHARD))
    sharded = indexed_pieces.withColumn(
        "shard", pmod(xxhash64("number", lit(seed)), lit(num_shards))
    )
    schema = f"{sharded.schema.toDDL()}, sequence_id long, offset long, filled long"

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        lengths = shard["length"].to_numpy()
        bin_ids, offsets = config.place(lengths)
        sequence_lengths = np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids]
        shard = shard.append_column("sequence_id", shard["number"].take(bin_ids))
        return shard.append_column("offset", [offsets]).append_column(
            "filled", [sequence_lengths]
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)
