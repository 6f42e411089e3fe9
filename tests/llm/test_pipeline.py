"""Tests for the five corpus pipeline stages, each validated against its own input."""

import pytest

import corpus_pipeline
from skyledger import Database
from skyledger.llm.corpus import read_table
from skyledger.llm.secrets import PLACEHOLDER
from tests.llm import plain
from tests.llm.test_packing import assert_packed
from tests.support.compare import assert_same_rows, collect_rows


def sort_by_id_desc(rows):
    return sorted(rows, key=lambda row: (row["doc_id"] is None, -(row["doc_id"] or 0)))


def check_quality_rules(before, after):
    passing = [
        row
        for row in before
        if not plain.compute_quality_metrics(row["text"])["base_failed"]
    ]
    assert all(row in passing for row in after) and len(after) >= 0.85 * len(passing)


def check_exact_dedup(before, after):
    expected = {row["text"] or "": row for row in reversed(sort_by_id_desc(before))}
    assert_same_rows(after, expected.values(), ["doc_id", "text", "kept", "a.b"])


def check_near_dedup(before, after):
    before = sorted(
        before, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    )[::-1]
    fingerprints = [plain.simhash(row["text"]) for row in before]
    groups = plain.hamming_groups(fingerprints, 3)
    expected = {
        min(groups[fp]): row for fp, row in zip(fingerprints, before, strict=True)
    }
    assert_same_rows(after, expected.values(), ["doc_id", "text", "fingerprint"])


def check_secret_scan(before, after):
    assert_same_rows(after, before, ["doc_id", "spans", "clean"])
    redacted = [row for row in after if PLACEHOLDER in (row["text"] or "")]
    assert all(row["n_chars"] == len(row["text"]) for row in redacted)
    assert not any(plain.base_secrets(row["text"]) for row in redacted)
    clean = [row for row in before if not plain.base_secrets(row["text"])]
    assert len(clean) + len(redacted) == len(after) and all(
        row in after for row in clean
    )


CHECKS = {
    "quality_rules": check_quality_rules,
    "exact_dedup": check_exact_dedup,
    "near_dedup": check_near_dedup,
    "secret_scan": check_secret_scan,
    "packing": lambda before, after: assert_packed(after, before),
}


def with_colliding_columns(rows):
    return [
        dict.fromkeys(["kept", "a.b", "fingerprint", "spans", "clean"]) | row
        for row in rows
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, awkward_corpus, name, stage):
    docs_df = read_table(spark, awkward_corpus.folder)
    result_df = stage(spark, docs_df, awkward_corpus.folder)
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    CHECKS[name](awkward_corpus.rows, collect_rows(result_df))


@pytest.mark.parametrize("name", ["exact_dedup", "secret_scan"])
def test_dedup_and_redaction_work_without_broadcast(
    spark, awkward_corpus, too_large_to_broadcast, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = awkward_corpus.folder
    CHECKS[name](
        awkward_corpus.rows,
        collect_rows(stage(spark, read_table(spark, folder), folder)),
    )


def test_each_stage_consumes_previous_stage_output(
    spark, sample_corpus, tmp_path, monkeypatch
):
    corpus_pipeline.run(spark, sample_corpus.folder, str(tmp_path))
    before = with_colliding_columns(sample_corpus.rows)
    for name, check in CHECKS.items():
        after = with_colliding_columns(
            collect_rows(Database(spark, store=tmp_path)[name])
        )
        check(before, after)
        before = after

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in CHECKS])
    assert corpus_pipeline.run(
        spark, sample_corpus.folder, str(tmp_path)
    ).count() == len(before)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.folder).isEmpty()
