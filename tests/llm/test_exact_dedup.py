"""Tests for exact deduplication and the counting quotient filter it uses."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.corpus import read_table
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.quotient_filter import CountingQuotientFilter
from tests.llm import plain
from tests.support.compare import assert_same_rows


def expected_rows(rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        group_fields = {
            "keep_id": ids[0],
            "group_size": len(ids),
            "text_sha256": plain.sha256(text),
        }
        yield from (
            group_fields | {"doc_id": i, "kept": rank == 0}
            for rank, i in enumerate(ids)
        )


def test_keeps_highest_doc_id_among_duplicates(spark, corpus):
    assert_same_rows(
        queries.exact_dedup(spark, corpus.folder), expected_rows(corpus.rows)
    )


@pytest.mark.parametrize("bits", [1, 9])
def test_resolves_fingerprint_collisions_without_broadcast(
    spark, sample_corpus, too_large_to_broadcast, bits
):
    result_df = find_exact_duplicates(
        read_table(spark, sample_corpus.folder).repartition(5), bits
    )
    assert_same_rows(result_df.drop("row_key"), expected_rows(sample_corpus.rows))


@given(
    st.lists(st.lists(st.integers(0, 2**12 - 1)), min_size=1),
    st.sampled_from([1, 4, 12]),
)
def test_merging_filters_of_any_size_preserves_counts(partitions, bits):
    partitions = [np.array(partition, np.int64) % 2**bits for partition in partitions]
    filters = [
        CountingQuotientFilter.build(*np.unique(p, return_counts=True), bits)
        for p in partitions
    ]
    deserialized = [
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    ]
    entries = zip(
        *CountingQuotientFilter.merge(deserialized, bits).entries(), strict=True
    )
    assert list(entries) == sorted(Counter(np.concatenate(partitions)).items())


def test_count_of_one_billion_uses_two_slots():
    cqf = CountingQuotientFilter.build(np.array([5]), np.array([10**9]), bits=40)
    assert np.count_nonzero(cqf.slots) == 2 and cqf.entries()[1] == [10**9]
