"""Tests for substring deduplication against a brute-force sliding-window reference."""

from random import Random

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.suffix_tree import SuffixTree
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_as_map


def test_removes_windows_seen_in_earlier_documents(spark, corpus):
    words_per_doc = plain.without_repeated_passages(corpus.rows, 50)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": len(plain.words(row["text"])),
            "n_removed": len(plain.words(row["text"])) - len(retained_words),
            "kept_sha256": plain.sha256(" ".join(retained_words)),
        }
        for row, retained_words in zip(corpus.rows, words_per_doc, strict=True)
    ]
    assert_same_rows(queries.substring_dedup(spark, corpus.folder), expected)


@pytest.mark.parametrize(("window", "max_leaves"), [(1, 5), (9, 1000), (20, 6)])
def test_extending_skewed_prefixes_preserves_result(documents, window, max_leaves):
    rng = Random(window)
    base_words = rng.choices("abc", k=80) + ["a"] * 30 + ["a", "b"] * 15
    texts = [
        " ".join(
            rng.choice("abcd") if rng.random() < 0.04 else word
            for word in base_words[start:]
        )
        for start in rng.choices(range(len(base_words)), k=80)
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    expected = map(" ".join, plain.without_repeated_passages(rows, window))
    deduped_df = remove_repeated_passages(documents(texts), window, max_leaves)
    assert collect_as_map(deduped_df, "doc_id", "text") == dict(enumerate(expected))


def test_removed_spans_are_maximal_and_stop_at_document_boundaries(documents):
    texts = ["a b c d e", "x a b c d e", "a b c y c d e", "a b"]
    deduped_df = remove_repeated_passages(documents(texts).coalesce(1), window=3)
    spans = collect_as_map(deduped_df, "doc_id", "removed")
    assert [[tuple(span.values()) for span in spans[n]] for n in range(4)] == [
        [],
        [(1, 6)],
        [(0, 3), (4, 7)],
        [],
    ]


def test_suffixes_share_nodes_up_to_common_prefix_length():
    suffixes = np.random.default_rng(0).choice([1, 256, 70_000], (200, 5))
    tree = SuffixTree(suffixes)
    for depth in range(6):
        nodes = tree.nodes_at(depth)
        prefixes = suffixes[:, :depth]
        assert (
            (nodes[:, None] == nodes) == (prefixes[:, None] == prefixes).all(axis=2)
        ).all()
