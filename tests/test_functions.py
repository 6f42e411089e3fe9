"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, to_timestamp

from skyledger.functions import exact_json
from skyledger.functions.choices import cyclic_element_at, first_match
from skyledger.functions.conversions import try_cast_strict
from skyledger.functions.documents import filter_json_contains, with_json_string_map
from skyledger.functions.draws import uniform_amount
from skyledger.functions.instants import elapsed_micros, micros_to_seconds
from skyledger.functions.numbers import exact_mean
from skyledger.functions.text import ascii_lower, format_code
from skyledger.model.bookings import CREW_DOCUMENT_FIELDS
from skyledger.plans.crew import (
    QUALIFIED_CREW_PATTERN,
    build_crew_documents,
    search_crew_documents,
)
from tests.support.awkward import DOCUMENTS, EDGE_CASE_STRINGS
from tests.support.compare import assert_same_rows, column, collect_as_map, collect_rows
from tests.support.row_by_row import parse_payload, parse_or_none


def make_text_df(spark, texts):
    return spark.range(1).select(explode(lit(list(texts))).alias("text"))


def evaluate(spark, expr_fn, texts):
    return column(
        make_text_df(spark, texts).select(expr_fn(col("text")).alias("value")), "value"
    )


def matching(spark, texts, pattern):
    return column(
        filter_json_contains(make_text_df(spark, texts), "text", pattern), "text"
    )


def members(spark, texts):
    parsed = column(
        with_json_string_map(make_text_df(spark, texts), "text", "members"), "members"
    )
    return [None if pairs is None else dict(pairs) for pairs in parsed]


def contains(value, pattern):
    if isinstance(pattern, dict):
        matches = (
            key in value and contains(value[key], child)
            for key, child in pattern.items()
        )
        return isinstance(value, dict) and all(matches)
    if isinstance(pattern, list):
        return isinstance(value, list) and all(
            any(contains(v, p) for v in value) for p in pattern
        )
    return isinstance(value, bool) == isinstance(pattern, bool) and value == pattern


def text_contains(text, pattern):
    try:
        return contains(json.loads(text), pattern)
    except (TypeError, ValueError):
        return False


@pytest.mark.parametrize(
    "sql_type",
    ["int", "bigint", "decimal(5,2)", "decimal(10,2)", "boolean", "date", "timestamp"],
)
def test_strict_cast_is_independent_of_session_time_zone(spark, settings, sql_type):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    texts = [text for edge_cases in EDGE_CASE_STRINGS.values() for text in edge_cases]
    texts += [
        None,
        "2025-07-02 08:00:00",
        "0000-01-01",
        "1582-10-10",
        "1." + "4" * 60,
        "9" * 60,
    ]
    converted = evaluate(spark, lambda text: try_cast_strict(text, sql_type), texts)
    assert converted == [parse_or_none(text, sql_type) for text in texts]


@pytest.mark.parametrize(
    "pattern",
    [
        {},
        [],
        {"t": ["1"]},
        {"t": [1]},
        {"t": [[], True]},
        {"t": None},
        {"a.b['c']": {"": [{"x": [1.5, 100]}]}},
        {"n": 12345678901234567891},
        QUALIFIED_CREW_PATTERN,
    ],
    ids=json.dumps,
)
def test_json_contains_does_not_coerce_types(spark, pattern):
    texts = [
        *DOCUMENTS,
        None,
        "{}",
        "[]",
        "null",
        "{}{}",
        "{}, {}",
        "{'t': null}",
        '{"t": null}',
    ]
    texts += [
        f'{{"t": {t}}}'
        for t in ('["2", "1"]', "[1.00]", '"1"', "[true, [0]]", '"null"')
    ]
    texts += ["""{"a.b['c']": {"": [{"x": [1.5]}, {"x": [1e2, 1.50]}]}}"""]
    texts += ["""{"a.b['c']": {"": [{"x": [1.5]}, {"x": [100]}]}}"""]
    texts += ["""{"a.b['c']": {"": [{"x": [15e-1, 100.0]}]}}"""]
    texts += ['{"n": 12345678901234567891}', '{"n": 12345678901234567892}']
    expected = [text for text in texts if text_contains(text, pattern)]
    assert matching(spark, texts, pattern) == expected != []
    flat_pattern = exact_json.flatten(pattern)
    assert [
        text for text in texts if text and exact_json.contains(text, flat_pattern)
    ] == expected


@pytest.mark.parametrize("depth", [60, 200, 5000])
@pytest.mark.parametrize(("opening", "closing"), [("[", "]"), ('{"a":', "}")])
def test_json_contains_supports_deeply_nested_patterns(spark, depth, opening, closing):
    pattern = 1
    for _ in range(depth):
        pattern = [pattern] if opening == "[" else {"a": pattern}
    texts = [
        opening * depth + leaf + closing * depth for leaf in ("1.0", "2", '"1"', "1,")
    ]
    assert matching(spark, texts, pattern) == texts[:1]


def test_json_contains_supports_deep_documents_and_long_numbers(spark):
    valid = [
        f'{{"x": {x}, "n": 2}}'
        for x in ("9" * 1001, "9" * 9000, "[" * 1000 + "]" * 1000)
    ]
    non_matches = [
        valid[2][:-1],
        valid[2].replace("[]", "[,]"),
        f'{{"n": 2.{"0" * 50}1}}',
    ]
    assert matching(spark, valid + non_matches, {"n": 2}) == valid


def test_json_contains_matches_escaped_strings(spark):
    matches = ['["a/b"]', '["a\\/b"]', '["\\u0061/b"]', '[1e999, "a/b"]']
    non_matches = ['["a/bc"]', '["a\\\\/b"]', '[{"a/b": 1}]', '["a/b"', '["c"]']
    df = spark.createDataFrame(
        [[text] for text in matches + non_matches], "text string"
    )
    assert {
        row.text for row in filter_json_contains(df, "text", ["a/b"]).collect()
    } == set(matches)


def test_json_string_map_keeps_nulls_and_last_value_of_duplicate_key(spark):
    texts = ['{"a": "1", "b": 2.0, "a": null, "c": [true]}', "{}", "[{}]", '{"a": 1} x']
    assert members(spark, texts) == [
        {"a": None, "b": "2.0", "c": "[true]"},
        {},
        None,
        None,
    ]


def test_json_string_map_preserves_raw_text_of_non_string_values(spark):
    values = ["12345678.90", "1e2", "-0", "9" * 1001, '[ 1.50, {"k" : "\\u00e9"} ]']
    values.append("[" * 2000 + "]" * 2000)
    assert members(spark, [f'{{"v": {text} }}' for text in values]) == [
        {"v": text} for text in values
    ]


def test_spark_and_python_parsers_agree_on_fuzzed_json(spark):
    rng, texts = Random(0), []
    documents = (
        '{"a": "x\\"y", "b" : null,"a":"\\u00e9"}',
        '{"a":[1.50,{"b":-2e1}],"c":true}',
    )
    for document in documents * 400:
        offset = rng.randrange(len(document))
        char = rng.choice('{}[]",: 0\t')
        texts.append(document[:offset] + char + document[offset + rng.randrange(3) :])
    expected = [parse_payload(text) for text in texts]
    assert (
        members(spark, texts)
        == expected
        == [exact_json.members_as_sent(t) for t in texts]
    )


def test_search_crew_documents(spark, extracts):
    expected = [
        row
        for row in extracts["crew"]
        if text_contains(row["crew_data"], QUALIFIED_CREW_PATTERN)
    ]
    assert_same_rows(search_crew_documents(spark, extracts.folder), expected)


def test_crew_documents_round_trip(spark, db, extracts):
    documents = collect_as_map(build_crew_documents(spark, db), "crew_id", "crew_data")
    assert {crew_id: json.loads(text) for crew_id, text in documents.items()} == {
        row["crew_id"]: {name: row[name] for name in CREW_DOCUMENT_FIELDS}
        for row in extracts["crew"]
    }
    expected = [
        row | {"crew_data": documents[row["crew_id"]]} for row in extracts["crew"]
    ]
    assert_same_rows(db["crew"], expected)


def test_exact_mean_avoids_double_rounding(spark):
    fares_df = spark.range(20_001).selectExpr(
        "CAST(if(id = 0, 100, 0) AS decimal(10,2)) AS fare"
    )
    assert fares_df.agg(exact_mean("fare", 10, 2)).first()[0] == 0
    midpoint_df = spark.range(2).selectExpr("CAST(id * -0.01 AS decimal(10,2)) AS fare")
    assert midpoint_df.agg(exact_mean("fare", 10, 2)).first()[0] == Decimal("-0.01")


def test_elapsed_time_across_dst_transition(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    start, end = (
        to_timestamp(lit(f"2025-03-30 {t}")) for t in ("01:00:00", "05:00:00.9")
    )
    durations = [
        micros_to_seconds(elapsed_micros(*pair))
        for pair in ((start, end), (end, start))
    ]
    assert tuple(spark.range(1).select(*durations).first()) == (3 * 3600, -3 * 3600)


def test_format_code_pads_without_truncating(spark):
    codes = evaluate(
        spark, lambda number: format_code("FL", number, 3), [7, 12345, None]
    )
    assert codes == ["FL007", "FL12345", None]


def test_ascii_lower_leaves_non_ascii_unchanged(spark):
    assert evaluate(spark, ascii_lower, ["TIC\u212aET É"]) == ["tic\u212aet É"]


def test_cyclic_element_at_and_first_match(spark):
    assert evaluate(spark, lambda n: cyclic_element_at("abc", n), [0, 4, -1, None]) == [
        "a",
        "b",
        "c",
        None,
    ]
    sizes = evaluate(
        spark, lambda n: first_match([(n > 9, "big"), (n > 0, "some")]), [10, 1, None]
    )
    assert sizes == ["big", "some", None]


def test_uniform_amount_bounds_are_inclusive(spark):
    df = spark.range(500).select(
        uniform_amount("id", 0, "test", 1.10, 1.13).alias("amount")
    )
    amounts = {str(row["amount"]) for row in collect_rows(df)}
    assert amounts == {"1.10", "1.11", "1.12", "1.13"}
