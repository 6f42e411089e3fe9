"""Tests for BPE pre-tokenisation, encoding and decoding, with regex and tiktoken as references."""

from base64 import b64decode
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe, queries
from skyledger.llm.batches import lists
from skyledger.llm.pretokenizer import split_pieces
from skyledger.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = get_tokenizer_path(queries.MULTILINGUAL_VOCABULARY)

_TEXT_FRAGMENTS = [
    *"  ''\n\tstdmSlé字1²!\u00a0\u3000\x1c😀\u0301",
    "re",
    "ve",
    "ll",
    "ab" * 40,
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
)


@cache
def library():
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=500)
@given(edge_case_texts)
def test_split_pieces_matches_regex(texts):
    pieces, bounds = split_pieces(pa.array(texts, pa.string()))
    actual = lists(pieces.cast(pa.string()), bounds).to_pylist()
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(deadline=None, max_examples=200)
@given(edge_case_texts | st.lists(st.text()))
def test_encoding_matches_tiktoken_and_round_trips(texts):
    codec = bpe.codec_for(Path(RANKS).read_text())
    ids = lists(*codec.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_documents_round_trip_without_truncation(spark, corpus):
    def build_expected_row(row):
        ids = library().encode_ordinary(row["text"] or "")
        return row | {
            "n_tokens": len(ids),
            "ids_sha256": plain.sha256(",".join(map(str, ids))),
            "decoded_sha256": plain.sha256(row["text"]),
        }

    assert_same_rows(
        queries.bpe_round_trip(spark, corpus.folder),
        map(build_expected_row, corpus.rows),
    )


def test_offsets_match_token_byte_boundaries(documents):
    texts = ["Grüße, 世界 😀!", "", "it's  done"]
    for row in collect_rows(bpe.encode(documents(texts).coalesce(1), RANKS)):
        data, starts = texts[row["doc_id"]].encode(), row["offsets"]
        tokens = [data[a:b] for a, b in zip(starts, [*starts[1:], None], strict=False)]
        assert tokens == library().decode_tokens_bytes(row["ids"])


def test_unknown_ids_decode_to_null(spark):
    rows = [(0, None), (1, []), (2, [64, None]), (3, [-1]), (4, [10**6]), (5, [64, 65])]
    encoded_df = spark.createDataFrame(rows, "key int, ids array<int>").coalesce(1)
    decoded = collect_as_map(
        bpe.decode(encoded_df.selectExpr("*", "1 decoded"), RANKS), "key", "decoded"
    )
    assert decoded == {0: None, 1: b"", 2: None, 3: None, 4: None, 5: b"ab"}


def test_full_cache_does_not_change_token_ids(sample_corpus, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED_PIECES", 100)
    codec = bpe.BpeCodec(Vocabulary.parse(Path(RANKS).read_text()))
    for row in sample_corpus.rows[:30]:
        ids, _ = codec.encode(pa.array([row["text"]]))
        assert ids.tolist() == library().encode_ordinary(row["text"])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())
