"""Tests for secret scanning, redaction and the scan ledger. All credentials here are fake."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from skyledger.llm import queries
from skyledger.llm.secrets import BASE_RULES, read_ledger, redact_secrets, scan_secrets
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_as_map, collect_rows


def group_spans_by(findings_df, key="doc_id"):
    spans_by_key = collect_as_map(findings_df, key, "spans")
    return {
        k: [(s["kind"], s["start"], s["end"]) for s in spans]
        for k, spans in spans_by_key.items()
    }


def test_base_findings_match_reference_for_every_row(spark, corpus):
    def build_expected_row(row):
        spans = plain.base_secrets(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{rule.kind}": [s[0] for s in spans].count(rule.kind)
            for rule in BASE_RULES
        }
        return (
            row
            | counts
            | {"base_sha256": plain.sha256(serialized), "spans": serialized}
        )

    assert_same_rows(
        queries.secret_scan(spark, corpus.folder), map(build_expected_row, corpus.rows)
    )


def test_adjacent_overlapping_and_partial_matches_agree_with_reference(documents):
    rng = Random(0)
    parts = [
        "token",
        "API_key",
        "paſswd",
        " ",
        "=",
        ":",
        "'",
        "AKIA",
        "0" * 8,
        "abcdef",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(500)]
    texts += ["token: token : abcdefg", "secret=abcdef " * 20_000, "f" * 300_000]
    actual = group_spans_by(scan_secrets(documents(texts), rules=BASE_RULES))
    assert actual == dict(enumerate(map(plain.base_secrets, texts)))


def test_detects_known_credential_formats(documents):
    examples = {
        "github": "ghp_" + "Zz" * 18,
        "slack": "xoxb-" + "Z" * 12,
        "stripe": "sk_live_" + "Z" * 24,
        "google": "AIza" + "Z" * 35,
        "jwt": "eyJZZ.eyJZZ.ZZ",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZ==\n-----END RSA PRIVATE KEY-----",
    }
    texts = [f"see {secret} here" for secret in examples.values()] + [
        "db://me:pw@example.org"
    ]
    expected = [[(kind, 4, 4 + len(secret))] for kind, secret in examples.items()]
    expected.append([("url_login", 5, 10)])
    assert group_spans_by(scan_secrets(documents(texts))) == dict(enumerate(expected))


@pytest.mark.parametrize("large", [False, True])
def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("too_large_to_broadcast")

    def run_scan(history, rules):
        versions_df = spark.createDataFrame(history, "version string, text string")
        findings = group_spans_by(
            scan_secrets(versions_df, ledger_path, rules, keys=["version"]), "version"
        )
        return (
            findings,
            read_ledger(spark, ledger_path).agg(F.sum(size("scanned"))).first()[0],
        )

    ledger_path = str(tmp_path / "ledger")
    leak_spans = [("assign", 0, 13)]
    history = [
        ("a@1", "token=abcdefg"),
        ("a@2", "removed"),
        ("copy@2", "token=abcdefg"),
    ]
    assert run_scan(history, BASE_RULES) == (
        {"a@1": leak_spans, "a@2": [], "copy@2": leak_spans},
        6,
    )

    history += [("a@3", "token=abcdefg"), ("b@3", "token=abcdefghij")]
    findings, n_pairs = run_scan(history, BASE_RULES)
    assert (findings["a@3"], findings["b@3"], n_pairs) == (
        leak_spans,
        [("assign", 0, 16)],
        9,
    )

    findings, n_pairs = run_scan(
        history, [replace(BASE_RULES[0], min_length=10), *BASE_RULES[1:]]
    )
    assert ([version for version, spans in findings.items() if spans], n_pairs) == (
        ["b@3"],
        12,
    )


def test_redaction_replaces_each_merged_span_once_and_updates_n_chars(documents):
    cases = {
        f"😀 token={'a1' * 15} and\nAKIA{'B' * 16}{'c' * 24}.": "😀 [REDACTED] and\n[REDACTED].",
        "a" * 24: "[REDACTED]",
        "z" * 232 + "a" * 24: "z" * 232 + "[REDACTED]",
        f"{'é😀' * 150} secret=abcdef " * 2000: f"{'é😀' * 150} [REDACTED] " * 2000,
        "token=short": "token=short",
        None: None,
    }
    docs_df = documents(list(cases)).withColumn("n_chars", length("text"))
    assert sorted(
        collect_rows(redact_secrets(docs_df)), key=lambda row: row["doc_id"]
    ) == [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text)}
        for doc_id, text in enumerate(cases.values())
    ]
