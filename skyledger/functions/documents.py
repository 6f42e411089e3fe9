"""Helpers for parsing, filtering and building JSON documents.

Parsing is strict and never raises: input that isn't exactly one JSON value returns null. If an
object has duplicate keys, the last value wins.

Spark's native parser handles nearly every row. It rejects deeply nested values and very long
numbers, and normalises number formatting, so potentially affected rows fall back to ``exact_json``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal
from functools import partial, reduce
from itertools import islice
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_values,
    octet_length,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.functions import exact_json
from skyledger.sources.shipping import ship_library

# Match only the outermost pattern nodes natively; a larger expression is too slow to analyse.
MAX_NATIVE_PATTERN_NODES = 16
# Shorter input cannot hit any of Spark's parser limits.
_MIN_REJECTED_LENGTH = 1000
# Spark stores a number as a double if it has an exponent or more than 38 digits.
_LOSSY_NUMBER_PATTERN = r"[0-9][eE]|[0-9.]{39}"


def try_parse_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    # Spark ignores trailing content after the first value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, then check that the sentinel is the second and last element.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return _bind_once(
        _variant_to_array(F.try_parse_json(wrapped)),
        lambda pair: when(
            (size(pair) == 2) & (get(pair, 1).try_cast("bigint") == sentinel),
            get(pair, 0),
        ),
    )


def with_json_string_map(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse the JSON object in ``input_col`` into a string map column; null for non-objects.

    JSON nulls become null map values. Numbers, booleans and nested values keep their original
    source text.
    """
    ship_library(df.sparkSession)

    def cast_if_all_strings(fields: Column) -> Column:
        all_strings = forall(map_values(fields), _is_string_or_null)
        return when(all_strings, fields.cast("map<string,string>"))

    # Use a generator so Spark doesn't inline the parse into every downstream filter and projection.
    native_map = _bind_once(
        _variant_to_map(try_parse_json(col(input_col))), cast_if_all_strings
    )
    df = df.withColumn(output_col, explode_outer(array(native_map)))
    fallback_udf = _make_fallback_udf(
        exact_json.members_as_sent, pa.map_(pa.string(), pa.string())
    )
    parsed_map = coalesce(
        output_col, fallback_udf(when(isnull(output_col), col(input_col)))
    )
    return df.withColumn(output_col, explode_outer(array(parsed_map)))


def filter_json_contains(df: DataFrame, column: str, pattern: object) -> DataFrame:
    """Keep rows whose JSON in ``column`` contains ``pattern``, a JSON-like value of any depth.

    An object contains a dict if it has every key and each value contains the dict's value. An array
    contains a list if each item is contained in some element. Scalars must match in type and value:
    2 matches 2.0 but not "2", and None matches an explicit null but not a missing key.
    """
    ship_library(df.sparkSession)
    text = col(column)
    parts = exact_json.flatten(pattern)

    def match_natively(document: Column) -> Column:
        return when(
            document.isNotNull(), _variant_contains(document, parts, 0).eqNullSafe(True)
        )

    native_match = explode(transform(array(try_parse_json(text)), match_natively))
    df = df.where(_may_contain_strings(text, parts)).withColumn(
        "_seems_to", native_match
    )
    candidates_df = df.where(
        coalesce("_seems_to", octet_length(text) >= _MIN_REJECTED_LENGTH)
    )
    is_conclusive = isnotnull("_seems_to") & lit(len(parts) <= MAX_NATIVE_PATTERN_NODES)
    if any(isinstance(part, Decimal) for part in parts):
        is_conclusive &= ~text.rlike(_LOSSY_NUMBER_PATTERN)
    fallback_udf = _make_fallback_udf(
        partial(exact_json.contains, parts=parts), pa.bool_()
    )
    is_match = coalesce(fallback_udf(when(~is_conclusive, text)), lit(True))
    return candidates_df.where(is_match).drop("_seems_to")


def build_json_object(*cols: Column | str) -> Column:
    """Serialise columns to a JSON object with one field per column, including null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})


def _make_fallback_udf(
    func: Callable[[str], object], return_type: pa.DataType
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF that propagates nulls."""

    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else func(text) for text in texts.to_pylist()],
            return_type,
        )

    return arrow_udf(apply_batch, from_arrow_type(return_type))


def _may_contain_strings(text: Column, parts: list) -> Column:
    """Prefilter before parsing: JSON without escapes must contain the pattern strings verbatim."""
    strings = [
        part for part in parts[:MAX_NATIVE_PATTERN_NODES] if isinstance(part, str)
    ]
    return reduce(and_, map(text.contains, strings), lit(True)) | text.contains("\\")


def _variant_contains(value: Column, parts: list, index: int) -> Column:
    if index >= MAX_NATIVE_PATTERN_NODES:
        return lit(True)
    part = parts[index]

    def contains_fields(fields: Column) -> Column:
        conditions = (
            _variant_contains(fields[key], parts, child_index)
            for key, child_index in part.items()
        )
        return reduce(
            and_, islice(conditions, MAX_NATIVE_PATTERN_NODES), fields.isNotNull()
        )

    def contains_items(elements: Column) -> Column:
        def contains_item(child_index: int) -> Column:
            return exists(
                elements, lambda element: _variant_contains(element, parts, child_index)
            )

        return reduce(
            and_,
            map(contains_item, part[:MAX_NATIVE_PATTERN_NODES]),
            elements.isNotNull(),
        )

    if isinstance(part, dict):
        return _bind_once(_variant_to_map(value), contains_fields)
    if isinstance(part, list):
        return _bind_once(_variant_to_array(value), contains_items)
    if isinstance(part, str):
        return (schema_of_variant(value) == "STRING") & (
            value.try_cast("string") == part
        )
    if isinstance(part, Decimal):
        return _equals_number(value, part)
    return to_json(value) == json.dumps(part)


def _equals_number(value: Column, number: Decimal) -> Column:
    # Variants serialise exact numbers without trailing zeros, so equal numbers produce equal JSON.
    # Only numbers with an exponent or more than 38 digits are stored as doubles.
    exact_match = to_json(value) == to_json(F.try_parse_json(lit(f"{number:f}")))
    is_double = schema_of_variant(value) == "DOUBLE"
    return when(is_double, value.try_cast("double") == float(number)).otherwise(
        exact_match
    )


def _is_string_or_null(value: Column) -> Column:
    return schema_of_variant(value).isin("STRING", "VOID")


def _variant_to_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string,variant>")


def _variant_to_array(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)
