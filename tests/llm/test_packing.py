"""Tests for document splitting and best-fit packing under token, document and attention limits."""

import math
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from skyledger.llm import packing, queries
from skyledger.llm.packing import (
    BestFitConfig,
    pack_documents,
    pack_pieces,
    build_training_sequences,
)
from skyledger.llm.vocabulary import get_tokenizer_path
from tests.support.compare import assert_same_rows, collect_rows

VOCABULARY = get_tokenizer_path(queries.PACKING_VOCABULARY)


@cache
def library():
    return Tokenizer.from_file(VOCABULARY)


def encode_token_ids(text):
    return [*library().encode(text or "", add_special_tokens=False).ids, 0]


def lengths_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]].append(piece["length"])
    return list(sequences.values())


def assert_packed(pieces, rows):
    expected = []
    for row in rows:
        ids = np.array(encode_token_ids(row["text"]), "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            location = {"doc_id": row["doc_id"], "piece": piece_index, "start": start}
            crc32 = zlib.crc32(ids[start:end])
            expected.append(location | {"length": end - start, "ids_crc32": crc32})
    assert_same_rows(
        pieces, expected, ["doc_id", "piece", "start", "length", "ids_crc32"]
    )
    sizes = [sum(lengths) for lengths in lengths_by_sequence(pieces)]
    assert (
        max(sizes, default=0) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
    )


def test_packs_all_tokens_into_near_minimal_sequence_count(spark, corpus):
    assert_packed(
        collect_rows(queries.best_fit_packing(spark, corpus.folder)), corpus.rows
    )


@pytest.mark.parametrize("measure", ["dot", "norm"])
def test_assigns_each_piece_to_best_fit_sequence_within_capacities(measure):
    config = BestFitConfig(
        tokens=64, documents=4, attention=1024, weights=(1, 0.5, 2), measure=measure
    )
    lengths = np.sort(
        np.random.default_rng(0).integers(1, config.longest_piece + 1, 300)
    )[::-1]
    bin_ids, _ = config.place(lengths)
    residuals = {}
    for length, bin_id in zip(lengths, bin_ids, strict=True):
        demand = np.array([length, 1, length**2]) / config.capacities
        candidates = {
            k: residual - demand
            for k, residual in residuals.items()
            if (residual >= demand).all()
        }
        slack = {
            k: config.weights * r @ (demand if measure == "dot" else r)
            for k, r in candidates.items()
        }
        assert (
            slack[bin_id] == min(slack.values()) if slack else bin_id not in residuals
        )
        residuals[bin_id] = residuals.get(bin_id, np.ones(3)) - demand


def test_repacks_partially_filled_sequences_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 200)
    pieces_df = spark.createDataFrame(
        pa.table({"length": [10] * 4000, "offset": [7] * 4000})
    )
    sequences = lengths_by_sequence(
        collect_rows(pack_pieces(pieces_df, BestFitConfig(tokens=100)))
    )
    assert sequences == [[10] * 10] * 400


def test_sequences_concatenate_piece_token_ids(documents):
    texts = ["a short one", "a much longer document comes first", None]
    (row,) = collect_rows(
        build_training_sequences(pack_documents(documents(texts), VOCABULARY))
    )
    assert row["ids"] == encode_token_ids(texts[1]) + encode_token_ids(texts[0]) + [0]
    assert row["offsets"] == [0, 7, 11]
