"""Load byte-level BPE vocabularies from ``.tiktoken`` rank files or ``tokenizer.json`` files."""

from __future__ import annotations

import json
import os
from base64 import b64decode
from dataclasses import dataclass, field

from pyspark import Broadcast
from pyspark.sql import SparkSession

from skyledger.sources.files import Folder

MAX_FILE_CHARACTERS = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary.

    ``merges`` maps a pair of adjacent token ids to the merge rank and the merged token id. If
    ``whole_pieces`` is set, a piece already in the vocabulary is encoded directly, skipping merges.
    """

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    whole_pieces: bool
    special_ids: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: str) -> Vocabulary:
        is_json = content.startswith("{")
        vocabulary = (
            _parse_tokenizer_json(json.loads(content))
            if is_json
            else _parse_tiktoken_ranks(content)
        )
        if any(bytes([byte]) not in vocabulary.ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        return vocabulary


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a vocabulary file. A path without a scheme is treated as local."""
    folder, _, name = (
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).rpartition("/")
    content = Folder(spark, folder).read_text(name).lstrip()
    if len(content) > MAX_FILE_CHARACTERS:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(content)


def _parse_tiktoken_ranks(content: str) -> Vocabulary:
    fields = content.split()
    ids = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))
    merges = {
        (ids[token[:split_idx]], ids[token[split_idx:]]): (rank, rank)
        for token, rank in ids.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ids and token[split_idx:] in ids
    }
    return Vocabulary(ids, merges, whole_pieces=True)


def _parse_tokenizer_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only plain byte-level BPE with the usual split pattern is supported"
        )

    # tokenizer.json encodes printable bytes as themselves and the rest as code points from 256 up.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable_bytes)), 256))
    vocab = model["vocab"]
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
    }
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(ids, merges, model.get("ignore_merges", False), special_ids)
