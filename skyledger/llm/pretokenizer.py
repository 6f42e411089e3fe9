r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Texts are split into pieces that BPE encodes independently, matching the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Encoding the lookahead in each code point's class reduces the pattern to a finite automaton, where
each code point defines a state transition function. Function composition is associative, so the
state at every position can be computed with a prefix scan over whole arrays (Mytkowicz, Musuvathi
and Schulte, "Data-parallel finite-state machines", ASPLOS 2014).
"""

from __future__ import annotations

from enum import Enum, auto
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import from_byte_buffer, to_byte_buffer

# Base code point classes, followed by the classes derived from them by lookahead.
OTHER, LETTER, NUMBER, BLANK = range(4)
LEADING_SPACE, LAST_BLANK, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)
# Added to the class of a text's first code point.
TEXT_START = 8

# Contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The code points with Unicode's White_Space property, as inclusive ranges.
_WHITESPACE_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


class CodePoints(NamedTuple):
    """The classified code points of a batch of concatenated texts."""

    data: np.ndarray  # concatenated UTF-8 bytes
    offsets: np.ndarray  # byte offset of each code point, plus the end offset
    classes: np.ndarray  # OTHER, LETTER, NUMBER or BLANK for each code point
    bounds: np.ndarray  # code point offset of each text, plus the end offset


def classify_code_points(texts: pa.Array) -> CodePoints:
    """Classify every code point, decoding only the non-ASCII bytes."""
    data, byte_bounds = to_byte_buffer(texts)
    offsets = _code_point_offsets(data)
    lead_bytes = data.take(offsets[:-1])
    classes = _lookup_bytes(_build_class_table()[:256], lead_bytes).copy()
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[lead_bytes >= 0x80] = _build_class_table()[non_ascii]
    return CodePoints(data, offsets, classes, np.searchsorted(offsets, byte_bounds))


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning their byte slices and each text's offsets into them."""
    code_points = classify_code_points(texts)
    automaton = _build_automaton()
    symbols = _apply_lookahead(code_points)
    prefixes = _prefix_scan(
        _lookup_bytes(automaton.functions, symbols), automaton.composition
    )
    previous_states = np.roll(_lookup_bytes(automaton.outcomes, prefixes), 1)
    piece_starts = np.flatnonzero(
        _lookup_bytes(automaton.cuts, previous_states << 4 | symbols).view(bool)
    )
    offsets = np.append(code_points.offsets[piece_starts], len(code_points.data))
    return from_byte_buffer(code_points.data, offsets), np.searchsorted(
        piece_starts, code_points.bounds
    )


class _State(Enum):
    BETWEEN_PIECES = auto()
    AFTER_LEADING_SPACE = auto()
    IN_LETTERS = auto()
    IN_NUMBERS = auto()
    IN_OTHERS = auto()
    IN_BLANKS = auto()
    ONE_TO_GO = auto()
    TWO_TO_GO = auto()


_START_STATE_BY_SYMBOL = {
    OTHER: _State.IN_OTHERS,
    LETTER: _State.IN_LETTERS,
    NUMBER: _State.IN_NUMBERS,
    BLANK: _State.IN_BLANKS,
    LEADING_SPACE: _State.AFTER_LEADING_SPACE,
    LAST_BLANK: _State.BETWEEN_PIECES,
    SHORT_CONTRACTION: _State.ONE_TO_GO,
    LONG_CONTRACTION: _State.TWO_TO_GO,
}


def _transition(state: _State, symbol: int) -> tuple[_State, bool]:
    """Return the next state and whether a new piece starts at this code point."""
    if symbol >= TEXT_START:
        return _START_STATE_BY_SYMBOL[symbol - TEXT_START], True
    if state is _State.TWO_TO_GO and symbol == LETTER:
        return _State.ONE_TO_GO, False
    if state is _State.ONE_TO_GO and symbol == LETTER:
        return _State.BETWEEN_PIECES, False
    if symbol not in (LEADING_SPACE, LAST_BLANK):
        run_state = _START_STATE_BY_SYMBOL[
            OTHER if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION) else symbol
        ]
        if state in (run_state, _State.AFTER_LEADING_SPACE):
            return run_state, False
    return _START_STATE_BY_SYMBOL[symbol], True


class _Automaton(NamedTuple):
    functions: np.ndarray  # symbol -> transition function id
    composition: np.ndarray  # ``later << 8 | earlier`` -> id of the composed function
    outcomes: np.ndarray  # function id -> state reached from the initial state
    cuts: np.ndarray  # ``state << 4 | symbol`` -> whether a new piece starts


@cache
def _build_automaton() -> _Automaton:
    states = list(_State)
    symbols = range(2 * TEXT_START)
    symbol_functions = [
        tuple(states.index(_transition(s, symbol)[0]) for s in states)
        for symbol in symbols
    ]
    functions = list(dict.fromkeys(symbol_functions))
    for earlier in functions:
        extended = dict.fromkeys(
            tuple(later[s] for s in earlier) for later in symbol_functions
        )
        functions.extend(
            [function for function in extended if function not in functions]
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    composition = np.zeros((256, 256), np.uint8)
    for later in functions:
        composed = [
            function_ids[tuple(later[s] for s in earlier)] for earlier in functions
        ]
        composition[function_ids[later], : len(functions)] = composed
    return _Automaton(
        np.array([function_ids[function] for function in symbol_functions], np.uint8),
        composition.ravel(),
        np.array([function[0] for function in functions], np.uint8),
        np.array(
            [_transition(state, symbol)[1] for state in states for symbol in symbols],
            np.uint8,
        ),
    )


def _prefix_scan(functions: np.ndarray, composition: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan under function composition in linear work.

    Composes adjacent pairs, scans them recursively, then fills in the even positions.
    """
    if len(functions) < 2:
        return functions
    pairs = functions[: len(functions) & ~1].view("<u2")
    odd = _prefix_scan(composition.take(pairs), composition)
    even = functions[2::2].astype(np.uint16)
    prefixes = functions.copy()
    prefixes[1::2] = odd
    prefixes[2::2] = composition.take(even << 8 | odd[: len(even)])
    return prefixes


def _apply_lookahead(code_points: CodePoints) -> np.ndarray:
    data, offsets, classes, bounds = code_points
    symbols = classes.copy()
    is_text_start = np.zeros(len(classes) + 1, bool)
    is_text_start[bounds] = True

    is_whitespace = classes == BLANK
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    symbols[run_ends] = np.where(
        data[offsets[run_ends]] == ord(" "), LEADING_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    text_ends = offsets[bounds][np.searchsorted(offsets[bounds], apostrophes, "right")]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < text_ends]
        for distance, byte in enumerate(suffix, 1):
            matches = matches[data[matches + distance] == byte]
        symbol = SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
        symbols[np.searchsorted(offsets, matches)] = symbol

    symbols[is_text_start[:-1]] += TEXT_START
    return symbols


@cache
def _build_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = from_byte_buffer(data, _code_point_offsets(data)).cast(pa.string())
    table = np.full(0x110000, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    for first, last in _WHITESPACE_RANGES:
        table[first : last + 1] = BLANK
    return table


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _lookup_bytes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return ``table[keys]`` for byte arrays, avoiding the key upcast of NumPy indexing."""
    return np.frombuffer(
        keys.tobytes().translate(table.tobytes().ljust(256, b"\0")), np.uint8
    )
