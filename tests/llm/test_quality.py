"""Tests for quality metrics and rule ordering in the filter cascade."""

from random import Random

from pyspark.sql.functions import avg, col, lit

from skyledger.llm import quality, queries
from skyledger.llm.corpus import read_table
from skyledger.llm.quality import (
    QualityRule,
    RuleEstimate,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows, column, collect_as_map, collect_rows


def test_metrics_match_reference_on_full_text(spark, corpus):
    actual = collect_rows(queries.quality_cascade(spark, corpus.folder))
    expected = [row | plain.compute_quality_metrics(row["text"]) for row in corpus.rows]
    assert_same_rows(actual, expected, ["doc_id", *plain.compute_quality_metrics("")])
    assert not [row for row in actual if row["base_failed"] and row["kept"]]


def test_drops_low_quality_and_keeps_clean_documents(spark, large_sample):
    evaluated_df = queries.quality_cascade(spark, large_sample.folder).filter(
        "NOT base_failed"
    )
    labelled_df = evaluated_df.join(
        read_table(spark, large_sample.folder, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


def test_each_rule_rejects_its_target_defect(documents):
    words = plain.generate_text(Random(0), 60).split()
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "many_symbols": " | ".join(words),
        "mostly_digits": " ".join(str(10**6 + n) for n in range(60)),
        "mostly_capitals": " ".join(words).upper(),
        "overlong_words": " ".join(word * 4 for word in words),
        "repeated_lines": "\nadvertisement\n".join(words),
    }
    evaluated_df = evaluate_quality(documents(list(text_by_rule.values())))
    assert collect_as_map(evaluated_df, "doc_id", "rejected_by") == dict(
        enumerate(text_by_rule)
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, (), lit) for name in ("costly", "cheap", "its_twin", "rare")
    ]
    outcome_counts = {
        (1, 0, 0, 0): 50,
        (0, 1, 1, 0): 30,
        (0, 0, 0, 1): 5,
        (0, 0, 0, 0): 15,
    }
    cascade = order_rules(rules, [100, 1, 2, 1], outcome_counts)
    assert [(step.rule.name, step.rejected_share) for step in cascade] == [
        ("cheap", 0.3),
        ("rare", 0.05),
        ("costly", 0.5),
        ("its_twin", 0),
    ]


def test_rules_with_no_sample_rejections_are_ordered_last(spark, sample):
    cascade = plan_cascade(read_table(spark, sample.folder))
    has_rejections = [step.rejected_share > 0 for step in cascade]
    assert has_rejections == sorted(has_rejections, reverse=True) and 2 < sum(
        has_rejections
    ) < len(cascade)


def test_cascade_short_circuits_after_rejection(documents, monkeypatch):
    division_rule = QualityRule(
        "fragile", ("n_words",), lambda n_words: 100 / n_words > 50
    )
    cascade = [
        RuleEstimate(rule, 1, 0) for rule in (quality.BASE_RULES[0], division_rule)
    ]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: cascade)
    docs_df = documents(["", plain.generate_text(Random(0), 50)]).repartition(1)
    assert column(quality.drop_low_quality(docs_df), "doc_id") == [1]
