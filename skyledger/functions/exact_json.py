"""Fallback parser for the few JSON documents that Spark's parser rejects or would reformat.

Parsing is iterative and never rounds, so nesting depth and number length are unlimited.
"""

from __future__ import annotations

import json
import re
from collections.abc import Generator, Mapping
from decimal import Context, Decimal

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def members_as_sent(text: str) -> dict[str, str | None] | None:
    """Parse a JSON object into a dict, or return None if ``text`` is not a valid object.

    Strings and nulls are decoded; all other values keep their original source text.
    """
    try:
        document = _parse_json(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    fields, pos = {}, _skip_whitespace(text, 0)
    while document and text[pos] != "}":
        key, start = _parse_key(text, pos + 1)
        value, end = _parse_value(text, start)
        fields[key] = (
            value if value is None or isinstance(value, str) else text[start:end]
        )
        pos = _skip_whitespace(text, end)
    return fields


def flatten(pattern: object) -> list:
    """Flatten a pattern into a breadth-first list of nodes that reference children by index."""
    parts = [pattern]
    for index, part in enumerate(parts):
        if isinstance(part, Mapping):
            parts[index] = {key: len(parts) + i for i, key in enumerate(part)}
            parts.extend(part.values())
        elif isinstance(part, (list, tuple)):
            parts[index] = list(range(len(parts), len(parts) + len(part)))
            parts.extend(part)
        elif type(part) in (int, float, Decimal):
            parts[index] = Decimal(str(part) if isinstance(part, float) else part)
        elif part is not None and not isinstance(part, (str, bool)):
            raise TypeError(f"a pattern can't hold a {type(part).__name__}")
    return parts


def contains(text: str, parts: list) -> bool:
    """Return whether ``text`` is valid JSON that contains the flattened pattern."""

    def match_node(
        value: object, index: int
    ) -> Generator[tuple[object, int], bool, bool]:
        """Match one node, yielding (value, child index) pairs to evaluate instead of recursing."""
        part = parts[index]
        if type(value) is not type(part) or type(part) not in _CLOSING_BRACKETS:
            return type(value) is type(part) and value == part
        for key in part:
            if isinstance(part, dict):
                candidates = [value[key]] if key in value else []
                child_index = part[key]
            else:
                candidates, child_index = value, key
            for candidate in candidates:
                if (yield candidate, child_index):
                    break
            else:
                return False
        return True

    try:
        stack, result = [match_node(_parse_json(text), 0)], None
    except ValueError:
        return False
    while stack:
        try:
            stack.append(match_node(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _parse_json(text: str) -> object:
    value, end = _parse_value(text, _skip_whitespace(text, 0))
    if _skip_whitespace(text, end) < len(text):
        raise ValueError("something follows the value")
    return value


def _parse_value(text: str, pos: int) -> tuple[object, int]:
    stack = [[]]
    while True:
        if isinstance(parent := stack[-1], dict):
            key, pos = _parse_key(text, pos)
            value, pos = _parse_value_start(text, pos)
            parent[key] = value
        else:
            value, pos = _parse_value_start(text, pos)
            parent.append(value)
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
            if not text.startswith(_CLOSING_BRACKETS[type(value)], pos):
                continue
        while len(stack) > 1 and text.startswith(
            _CLOSING_BRACKETS[type(stack[-1])], _skip_whitespace(text, pos)
        ):
            pos = _skip_whitespace(text, pos) + 1
            stack.pop()
        if len(stack) == 1:
            return stack[0][0], pos
        pos = _consume_delimiter(",", text, pos)


def _parse_value_start(text: str, pos: int) -> tuple[object, int]:
    """Parse a scalar or open an empty container. Unpaired surrogates are replaced with ``?``."""
    if text.startswith(("[", "{"), pos):
        return [] if text[pos] == "[" else {}, _skip_whitespace(text, pos + 1)
    value, end = _SCALAR_DECODER.raw_decode(text, pos)
    return (
        value.encode(errors="replace").decode() if isinstance(value, str) else value
    ), end


def _parse_key(text: str, pos: int) -> tuple[str, int]:
    key, pos = _parse_value_start(text, _skip_whitespace(text, pos))
    if not isinstance(key, str):
        raise ValueError("a member's name is a string")
    return key, _consume_delimiter(":", text, pos)


def _consume_delimiter(delimiter: str, text: str, pos: int) -> int:
    if not text.startswith(delimiter, pos := _skip_whitespace(text, pos)):
        raise ValueError(f"{delimiter} expected")
    return _skip_whitespace(text, pos + 1)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _parse_number(digits: str) -> Decimal:
    return Decimal(digits, Context(traps=[]))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


_SCALAR_DECODER = json.JSONDecoder(
    parse_int=_parse_number, parse_float=_parse_number, parse_constant=_reject_constant
)
