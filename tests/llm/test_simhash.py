"""Tests for SimHash fingerprints, bit-sliced Hamming search and near-duplicate clustering."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.bit_planes import find_near_pairs
from skyledger.llm.simhash import build_similarity_edges
from skyledger.operators.components import connected_components
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_as_map


def make_clustered_fingerprints(count, centres, most_flips):
    rng = Random(count)
    centres = [rng.getrandbits(64) for _ in range(centres)]
    flips = (rng.sample(range(64), rng.randint(0, most_flips)) for _ in range(count))
    values = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips}
    return np.array(list(values), np.uint64).view(np.int64)


def test_clusters_match_brute_force_comparison(spark, corpus):
    rows = [(plain.simhash(row["text"]), row["doc_id"]) for row in corpus.rows]
    groups = plain.hamming_groups({fingerprint for fingerprint, _ in rows}, 3)
    expected, min_doc_ids = [], {}
    for fingerprint, doc_id in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        group_id = min(groups[fingerprint])
        row = {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "kept": group_id not in min_doc_ids,
        }
        expected.append(
            row | {"component_id": min_doc_ids.setdefault(group_id, doc_id)}
        )
    assert_same_rows(queries.simhash_dedup(spark, corpus.folder), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    values = np.tile(make_clustered_fingerprints(200, centres=3, most_flips=6), 2)
    ends = np.select(
        [np.arange(len(values)) < n for n in (1, 64, 70)], [1, 64, 70], len(values)
    )
    actual = {
        pair
        for a, b in find_near_pairs(values, ends, radius)
        for pair in zip(a, b, strict=True)
    }
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    candidate_pairs = (
        (i, j) for i in range(len(values)) for j in range(i + 1, ends[i])
    )
    assert (
        actual
        == {pair for pair in candidate_pairs if distances[pair] <= radius}
        != set()
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    values = make_clustered_fingerprints(1500, centres=2, most_flips=5)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    components_df = connected_components(
        build_similarity_edges(fingerprints_df, radius=3, max_bucket=60)
    )
    groups = plain.hamming_groups(values.tolist(), 3)
    expected = {value: min(group) for value, group in groups.items() if len(group) > 1}
    assert collect_as_map(components_df, "node", "component") == expected
