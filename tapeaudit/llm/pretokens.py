"""Where byte-level BPE splits a text before merging, found with arrays instead of a regex.

The split is the one that public byte-level vocabularies are trained with: contractions
('s 't 're 've 'm 'll 'd), letters, numbers and other signs, each with one space before
them, and white space, whose last character is left to what follows.

Every code point has a class, and every character acts as a function from the state before
it to the state after it. Composing functions is associative, so a scan that doubles its
reach each time finds all states at once. Nearly every function is constant, which ends the
scan there; only quotes and what follows them depend on what came before.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER = range(4)
#: After a character: in white space, letters, numbers or other signs; behind a quote that
#: began its token; within a contraction of two letters; at the end of a contraction.
WHITE, WORD, DIGITS, SIGNS, QUOTE, HALF, SHORT = range(7)
ONE_LETTER, TWO_LETTERS = "stmd", ("re", "ve", "ll")


@cache
def classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else NUMBER
    white = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[white] = SPACE
    return table


#: One row per function, one column per state before the character.
PLAIN = np.array([[state] * 7 for state in (WHITE, WORD, DIGITS, SIGNS)], np.uint8)
QUOTE_SIGN = np.array([QUOTE, QUOTE, QUOTE, SIGNS, SIGNS, QUOTE, QUOTE], np.uint8)
LAST_LETTER = np.array([WORD, WORD, WORD, WORD, SHORT, WORD, WORD], np.uint8)
FIRST_OF_TWO = np.array([WORD, WORD, WORD, WORD, HALF, WORD, WORD], np.uint8)
SECOND_OF_TWO = np.array([WORD, WORD, WORD, WORD, WORD, SHORT, WORD], np.uint8)


def token_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted positions where a token begins, in texts that lie one after another.

    ``points`` are code points, ``starts`` the positions where a (non-empty) text begins.
    """
    if not len(points):
        return np.empty(0, np.int64)
    kind = classes()[points]
    first = np.zeros(len(points), bool)
    first[starts] = True
    state = _states(points, kind, first)

    before = np.concatenate([[WHITE], state[:-1]])
    kind_before = np.concatenate([[SPACE], kind[:-1]])
    begins = first | (kind != kind_before) | (before == SHORT)
    begins &= ~((before == QUOTE) & ((state == SHORT) | (state == HALF))) | first
    # White space leaves its last character to what follows: a plain space joins it, any
    # other is a token of its own.
    meets = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:]) + 1
    begins[meets - 1] = True
    begins[meets[points[meets - 1] == 0x20]] = False
    return np.flatnonzero(begins)


def _states(points: np.ndarray, kind: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The state after each character."""
    state = kind.copy()  # the states of plain characters are numbered like the classes
    quotes = np.flatnonzero(points == 0x27)
    if not len(quotes):
        return state
    near = np.unique(np.concatenate([quotes, quotes + 1, quotes + 2]))
    near = near[near < len(points)]
    steps = PLAIN[kind[near]]
    own, following = points[near], points[np.minimum(near + 1, len(points) - 1)]
    previous = points[near - 1]
    after_quote, after_two = previous == 0x27, np.zeros(len(near), bool)
    opens_pair = np.zeros(len(near), bool)
    last = np.minimum(near + 1, len(points) - 1)
    for a, b in TWO_LETTERS:
        opens_pair |= (own == ord(a)) & (following == ord(b)) & (near + 1 < len(points)) & ~first[last]
        after_two |= (own == ord(b)) & (previous == ord(a))
    steps[after_two] = SECOND_OF_TWO
    steps[after_quote & np.isin(own, [ord(c) for c in ONE_LETTER])] = LAST_LETTER
    steps[after_quote & opens_pair] = FIRST_OF_TWO
    steps[own == 0x27] = QUOTE_SIGN
    # A quote that takes the space before it is a sign like others.
    steps[(own == 0x27) & (previous == 0x20) & ~first[near]] = SIGNS
    # What stands before the first character of a text, or before a stretch near quotes, is known.
    known = first[near] | (np.diff(near, prepend=-2) > 1)
    entry = np.where(first[near], WHITE, kind[near - 1])
    steps[known] = np.take_along_axis(steps[known], entry[known, None].astype(np.int64), axis=1)

    reach = 1
    while len(open_ := np.flatnonzero((steps != steps[:, :1]).any(axis=1))):
        steps[open_] = np.take_along_axis(steps[open_], steps[open_ - reach].astype(np.int64), axis=1)
        reach *= 2
    state[near] = steps[:, 0]
    return state
