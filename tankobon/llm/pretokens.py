r"""Pre-token boundaries of byte-level BPE vocabularies, found without a regular expression.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small automaton reads the classes of the characters (with what the pattern
looks ahead to folded into the class) and knows at each character whether a
new pre-token begins.  Every class is a function from state to state, and
functions compose associatively, so the states at all characters come from one
prefix scan over numpy arrays instead of a loop over characters.  The few
functions that compositions can yield are numbered, which makes composing a
table lookup.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

#: States: in a letter, number, other or white-space pre-token; after a space that the next
#: pre-token takes in; after a complete pre-token; one or two letters short of a contraction.
LETTERS, NUMBERS, OTHERS, SPACES, TAKEN, DONE, ONE_SHORT, TWO_SHORT = range(8)

#: Classes: letter, number, other; apostrophe of a contraction with one or two letters; white
#: space before more of it or the end of the text; the last white space before a character, as
#: a space proper or another one.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER, LAST_SPACE, LAST_OTHER = range(8)

#: Characters with the White_Space property.
WHITE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token begins with this character."""
    if kind == LETTER:
        if state in (ONE_SHORT, TWO_SHORT):
            return (DONE if state == ONE_SHORT else ONE_SHORT), False
        return LETTERS, state not in (LETTERS, TAKEN)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, TAKEN)
    if kind == OTHER or kind in (SHORT, LONG) and state in (OTHERS, TAKEN):
        return OTHERS, state not in (OTHERS, TAKEN)
    if kind in (SHORT, LONG):
        return (ONE_SHORT if kind == SHORT else TWO_SHORT), True
    if kind == INNER:
        return SPACES, state != SPACES
    return (TAKEN if kind == LAST_SPACE else DONE), True


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each symbol, composition, state after each function, and beginnings.

    Symbols 0 to 7 are the classes; 8 more are the same as first characters of
    a text, whose functions ignore the state.
    """
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(8)]
    functions += [(_step(DONE, k)[0],) * 8 for k in range(8)]
    numbers: dict[tuple[int, ...], int] = {}
    for f in functions:
        numbers.setdefault(f, len(numbers))
    found = list(numbers)
    for f in found:  # grows while it is read
        for g in functions:
            both = tuple(g[s] for s in f)
            if both not in numbers:
                numbers[both] = len(numbers)
                found.append(both)
    n = len(found)
    compose = np.array([[numbers[tuple(g[s] for s in f)] for g in found] for f in found], np.uint8)
    begins = np.array([[_step(s, k % 8)[1] or k >= 8 for k in range(16)] for s in range(8)])
    assert n <= 256
    return (np.array([numbers[f] for f in functions], np.uint8), compose.ravel(),
            np.array([f[DONE] for f in found], np.uint8), begins.ravel())


@cache
def _classes() -> np.ndarray:
    """Class of every code point; white space as LAST_OTHER, refined by what follows it."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x34000):  # no letters or numbers are assigned beyond
        major = unicodedata.category(chr(c))[0]
        if major == "L":
            kinds[c] = LETTER
        elif major == "N":
            kinds[c] = NUMBER
    kinds[WHITE] = LAST_OTHER
    return kinds


def _scan(f: np.ndarray, compose: np.ndarray, n: int) -> np.ndarray:
    """All prefix compositions: pairs first, then the places between them."""
    if len(f) == 1:
        return f
    even, odd = f[::2], f[1::2]
    upto = _scan(compose[even[:len(odd)].astype(np.uint16) * n + odd], compose, n)
    out = np.empty_like(f)
    out[0] = f[0]
    out[1::2] = upto
    out[2::2] = compose[upto[:len(even) - 1].astype(np.uint16) * n + even[1:]]
    return out


def boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pre-tokens begin, for texts joined in one UTF-8 array.

    ``offsets`` tells where each text begins (one more at the end); no
    pre-token reaches over two texts.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = (data & 0xC0) != 0x80
    plain = bool(lead.all())
    points = data if plain else np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    where = None if plain else np.flatnonzero(lead)
    filled = offsets[:-1][np.diff(offsets) > 0]
    first = filled if plain else np.searchsorted(where, filled)
    n = len(points)
    kinds = _classes()[points]
    last = np.zeros(n, bool)
    last[np.append(first[1:], n) - 1] = True

    white = np.flatnonzero(kinds == LAST_OTHER)
    following = np.minimum(white + 1, n - 1)
    inner = last[white] | (kinds[following] == LAST_OTHER)
    kinds[white[points[white] == 32]] = LAST_SPACE
    kinds[white[inner]] = INNER

    marks = np.flatnonzero(points == 39)
    marks = marks[~last[marks]]
    one = points[marks + 1]
    kinds[marks[np.isin(one, list(b"stmd"))]] = SHORT
    marks, one = marks[~last[marks + 1]], one[~last[marks + 1]]
    two = points[marks + 2]
    pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[marks[pair]] = LONG

    kinds[first] += 8
    function, compose, after, begins = _tables()
    states = after[_scan(function[kinds], compose, len(after))]
    begin = np.ones(n, bool)
    begin[1:] = begins[states[:-1] * np.uint8(16) + kinds[1:]]
    return np.flatnonzero(begin) if plain else where[begin]
