"""Strict casting of external string data to declared column types.

Spark's casts are lenient: they accept ``1e3`` as a decimal, ``yes`` as a boolean and ``2025`` as a
date. This module validates each string against one of the patterns below before casting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, substring, trim, when

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(\.[0-9]+)?"
_BOOLEAN = r"(?i:true|false|t|f)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET = r"(Z|[+-](0[0-9]|1[0-5])(:[0-5][0-9])?)?"

_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _DECIMAL,
    "boolean": _BOOLEAN,
    "date": f"{_DATE}({_TIME}{_UTC_OFFSET})?",
    "timestamp": f"{_DATE}{_TIME}{_UTC_OFFSET}",
}


def try_cast_strict(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null if it is malformed or out of range.

    Strings are returned unchanged; for other types, surrounding spaces are trimmed. Decimals are
    rounded half away from zero. Timestamps without an offset are interpreted as UTC. Casting a
    timestamp string to a date takes its date part, with no time zone conversion.
    """
    if sql_type == "string":
        return text
    pattern = _TYPE_PATTERNS.get(sql_type.partition("(")[0])
    if pattern is None:
        raise ValueError(f"text can't be converted to {sql_type}")
    value = trimmed = trim(text)
    if sql_type == "date":
        value = substring(trimmed, 1, len("yyyy-MM-dd"))
    elif sql_type == "timestamp":
        is_naive = length(trimmed) == len("yyyy-MM-dd HH:mm:ss")
        value = when(is_naive, concat(trimmed, lit("Z"))).otherwise(trimmed)
    return when(trimmed.rlike(rf"\A{pattern}\z"), value.try_cast(sql_type))
