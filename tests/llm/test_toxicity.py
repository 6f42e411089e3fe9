"""Tests for maximal-scoring segments, their significance, and held-out toxicity scoring."""

import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.corpus import read_table
from skyledger.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tests.llm import plain
from tests.llm.conftest import Corpus
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def find_best_splits(scores, low, high):
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    left = find_best_splits(scores, low, best[0])
    return [*left, best, *find_best_splits(scores, best[1], high)]


@given(st.lists(st.integers(-4, 4), max_size=30))
def test_maximal_segments_match_recursive_definition(scores):
    assert find_maximal_segments(np.array(scores)) == find_best_splits(
        scores, 0, len(scores)
    )


def test_extreme_value_distribution_predicts_false_positive_rate():
    word_scores = np.random.default_rng(0).normal(-1, 1, (2000, 100))
    segment_scores = [
        [score for *_, score in find_maximal_segments(row)] for row in word_scores
    ]
    distribution = ExtremeValueDistribution.fit(
        word_scores.size, sum(map(len, segment_scores)), sum(map(sum, segment_scores))
    )
    surprisal = distribution.surprise(
        np.array([max(scores) for scores in segment_scores]), np.array(100)
    )
    assert (surprisal > -np.log(0.05)).mean() == pytest.approx(0.05, abs=0.035)


def test_scores_every_row(spark, corpus):
    scored = collect_rows(queries.toxicity_scores(spark, corpus.folder))
    expected = [row | {"held_out": is_held_out(row["doc_id"])} for row in corpus.rows]
    assert_same_rows(scored, expected, ["doc_id", "held_out"])
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored
    )


def test_held_out_recall_and_specificity_meet_thresholds(spark, large_sample):
    scored_df = queries.toxicity_scores(spark, large_sample.folder).filter("held_out")
    labelled_df = scored_df.join(
        read_table(spark, large_sample.folder, "labels"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in labelled_df.groupBy("toxic", "predicted").count().collect()
    }
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.99 * (counts[0, 0] + counts.get((0, 1), 0))


def test_locates_toxic_passages_without_leaking_held_out_labels(spark, tmp_path):
    # The insults are synthetic. "Blarg" is labelled toxic only in held-out documents.
    rng, docs, labels = Random(0), [], []
    for doc_id in range(400):
        insult = "blarg" if is_held_out(doc_id) else "snörkle, Grubwit"
        is_toxic = doc_id % 4 == 0
        docs.append((doc_id, f"{plain.generate_text(rng, 50)} {insult * is_toxic}"))
        labels.append((doc_id, int(is_toxic)))
    long_text = (
        f"😀 Grubwit snörkle! {plain.generate_text(rng, 50_000)} grubwits and SNÖRKLE"
    )
    corpus = Corpus.write(
        tmp_path, [*docs, (1000, long_text), (1001, "blarg, oh blarg")], labels
    )
    scored = collect_rows(queries.toxicity_scores(spark, corpus.folder))
    passages = [
        long_text[p["start"] : p["end"]]
        for p in collect_as_map(scored, "doc_id", "passages")[1000]
    ]
    assert passages == ["Grubwit snörkle", "grubwits and SNÖRKLE"]
    assert [
        collect_as_map(scored, "doc_id", "predicted")[doc_id] for doc_id in (1000, 1001)
    ] == [1, 0]
