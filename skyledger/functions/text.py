"""String expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    translate,
    when,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. ``lower`` would also map homoglyphs such as U+212A to ASCII."""
    # Fast path: on ASCII-only input, ``lower`` matches ``translate`` and is much faster.
    fast_path = when(octet_length(text) == char_length(text), lower(text))
    return fast_path.otherwise(translate(text, ascii_uppercase, ascii_lowercase))


def format_code(
    prefix: str, number: Column, width: int = 1, suffix: str = ""
) -> Column:
    """Format a zero-padded code like ``FL00042``. Never truncates, so codes cannot collide."""
    text = number.cast("string")
    padded = lpad(text, greatest(length(text), lit(width)), lit("0"))
    return concat(lit(prefix), padded, lit(suffix))
