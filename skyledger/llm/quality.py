"""Quality rules, applied as a cascade that short-circuits at the first rule to reject a document.

Each rule is profiled on a sample, and the rules are ordered by how many of the remaining documents
they reject per second. The order only affects performance, never which documents are kept. All
rules are row-level Spark SQL expressions, so the corpus is scanned once with no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.llm.corpus import (
    sample_by_hash,
    bind_once,
    texts,
    text_or_empty,
    extract_words,
)
from skyledger.llm.tables import stored

SAMPLE_SIZE = 500
_MIN_COST_SECONDS = 0.001


def _make_regex_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: regexp_count(text, lit(pattern))


def _count_word_chars(_: Column, words: Column) -> Column:
    return length(concat_ws("", words))


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    return bind_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_distinct_line_chars(text: Column, _: Column) -> Column:
    return length(concat_ws("\n", array_distinct(split(text, "\n"))))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _count_repeated_words(_: Column, words: Column) -> Column:
    """Count the word positions covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Each matching pair contributes six positions, which are
    then deduplicated.
    """

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("at"))

    def count_covered_positions(trigrams: Column) -> Column:
        def get_pair_positions(k: Column) -> Column:
            return array(
                *(trigrams[k - lag]["at"] + i for lag in (0, 1) for i in range(3))
            )

        indices = sequence(lit(1), size(trigrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda k: trigrams[k]["words"] == trigrams[k - 1]["words"]
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_pair_positions)))
        )

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return when(
        size(words) > 3, bind_once(trigrams, count_covered_positions)
    ).otherwise(0)


# Document metrics available to rules, as functions of the text and words columns.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: size(words),
    "n_chars": lambda text, _: length(text),
    "word_chars": _count_word_chars,
    "n_symbols": _make_regex_counter("[#*$%&|<>]"),
    "n_digits": _make_regex_counter("[0-9]"),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_dup_lines": _count_duplicate_lines,
    "distinct_line_chars": _count_distinct_line_chars,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate: ``rejects`` takes the values of ``measures`` (keys of ``METRICS``)."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


def _max_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> QualityRule:
    return QualityRule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count > max_percent * total,
    )


BASE_RULES = (
    QualityRule("too_short", ("n_words",), lambda words: words < 50),
    _max_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 50),
)
STANDARD_RULES = (
    *BASE_RULES,
    _max_ratio_rule("many_symbols", "n_symbols", "n_words", 10),
    _max_ratio_rule("mostly_digits", "n_digits", "word_chars", 50),
    _max_ratio_rule("mostly_capitals", "n_capitals", "word_chars", 50),
    QualityRule(
        "overlong_words",
        ("word_chars", "n_words"),
        lambda chars, words: chars > 20 * words,
    ),
    QualityRule(
        "repeated_lines",
        ("distinct_line_chars", "n_chars"),
        lambda distinct, total: 2 * distinct < total,
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample, and the sample fraction it rejects after earlier rules."""

    rule: QualityRule
    seconds: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleEstimate]:
    """Profile the rules on at most ``sample_size`` documents and return them in execution order."""
    sample = sample_by_hash(texts(docs), sample_size)
    sample = stored(sample.select("text", extract_words("text").alias("words")))
    predicates = [_evaluate_rule(rule, col("text"), col("words"), {}) for rule in rules]
    outcome_counts = {
        tuple(row[:-1]): row[-1]
        for row in sample.groupBy(*predicates).count().collect()
    }
    scan_seconds = _time_expression(sample, octet_length("text") + size("words"))
    costs = [
        max(_time_expression(sample, predicate) - scan_seconds, _MIN_COST_SECONDS)
        for predicate in predicates
    ]
    return order_rules(rules, costs, outcome_counts)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Order rules greedily by additional rejections per unit cost, breaking ties by lowest cost.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to its count in the sample.
    """
    total = max(sum(outcome_counts.values()), 1)
    remaining = list(range(len(rules)))
    cascade = []
    while remaining:
        rejected = {
            k: sum(n for flags, n in outcome_counts.items() if flags[k])
            for k in remaining
        }
        best = max(remaining, key=lambda k: (rejected[k] / costs[k], -costs[k]))
        cascade.append(RuleEstimate(rules[best], costs[best], rejected[best] / total))
        outcome_counts = {
            flags: n for flags, n in outcome_counts.items() if not flags[best]
        }
        remaining.remove(best)
    return cascade


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``kept`` and ``rejected_by`` per row.

    Reported metrics are computed for every row, others only if the cascade reaches them. If a row
    fails several rules, ``rejected_by`` names the first in this run's order. Rows are evaluated
    independently, regardless of id. Null or empty text has no words, so it counts as too short.
    """
    cascade = plan_cascade(docs, rules)
    text = col("text")

    def evaluate_document(words: Column) -> Column:
        def build_result(values: Column) -> Column:
            precomputed = {
                name: values[position] for position, name in enumerate(report)
            }
            rejected_by = _first_rejecting_rule(
                cascade, text, words, precomputed
            ).alias("rejected_by")
            return struct(
                *(value.alias(name) for name, value in precomputed.items()), rejected_by
            )

        return bind_once(
            array(*(_compute_metric(name, text, words) for name in report)),
            build_result,
        )

    # Emit the results through a generator (inline) so downstream filters don't recompute them.
    results = texts(docs).select(
        "doc_id", inline(transform(array(extract_words(text)), evaluate_document))
    )
    return results.select(
        "doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving all columns."""
    cascade = plan_cascade(docs, rules)
    text = text_or_empty()
    rejected_by = bind_once(
        extract_words(text),
        lambda words: _first_rejecting_rule(cascade, text, words, {}),
    )
    return docs.filter(rejected_by.isNull())


def _first_rejecting_rule(
    cascade: Sequence[RuleEstimate],
    text: Column,
    words: Column,
    precomputed: Mapping[str, Column],
) -> Column:
    rejections = (
        when(_evaluate_rule(step.rule, text, words, precomputed), step.rule.name)
        for step in cascade
    )
    return coalesce(*rejections, lit(None).cast("string"))


def _evaluate_rule(
    rule: QualityRule, text: Column, words: Column, precomputed: Mapping[str, Column]
) -> Column:
    values = (
        precomputed[m] if m in precomputed else _compute_metric(m, text, words)
        for m in rule.measures
    )
    return rule.rejects(*values)


def _compute_metric(name: str, text: Column, words: Column) -> Column:
    return METRICS[name](text, words).cast("long")


def _time_expression(sample: DataFrame, value: Column) -> float:
    writer = sample.select(value.alias("value")).write.format("noop").mode("append")
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time
