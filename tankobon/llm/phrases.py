"""Document fingerprints by locally consistent parsing.

A text is parsed into a hierarchy of phrases: bytes form phrases of a few
bytes, these form longer phrases, and so on.  Where a phrase ends depends only
on its close surroundings, found by deterministic coin tossing: every name
tosses a coin by the lowest bit in which it differs from the name before it;
after a few rounds the coins are small numbers, neighbours still differ, and
local maxima begin new phrases.  So equal substrings are cut alike, except near
their ends, wherever they stand, and have equal phrase names.

The fingerprint keeps, for each of ``SLOTS`` classes of names, the smallest
name of the phrases of one level.  The share of equal slots estimates the share
of common phrases.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers

LEVELS = 2
SLOTS = 64

_NEXT = np.uint64(0x9E3779B97F4A7C15)
_BYTE_NAMES = buffers.mix(np.arange(1, 257, dtype=np.uint64))


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit that differs from the name before, plus that bit.

    Neighbours that differ get coins that differ.  The first name of a text is
    compared with its own complement.
    """
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    differ = names ^ before
    lowest = differ & (~differ + names.dtype.type(1))
    place = np.bitwise_count(lowest - names.dtype.type(1))
    return (place << 1) | ((names & lowest) != 0).view(np.uint8)


def _join(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the phrases that begin at ``starts``, each a hash of its names in order."""
    joined, at, rest = names[starts], np.arange(len(starts)), starts + 1
    ends = np.append(starts[1:], len(names))
    while len(at):
        going = rest < ends[at]
        at, rest = at[going], rest[going]
        joined[at] = joined[at] * _NEXT + names[rest]
        rest = rest + 1
    return buffers.mix(joined)


def parse(names: np.ndarray, offsets: np.ndarray,
          symbols: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The next level of the hierarchy: phrase names and where each text begins in them.

    Runs of one repeated name become one name first, since coins need
    neighbours that differ.  ``symbols`` are shorter stand-ins for the names
    (the bytes of the text) to toss coins with.
    """
    symbols = names if symbols is None else symbols
    if not len(names):
        return names, offsets
    filled = np.diff(offsets) > 0
    fresh = np.ones(len(names), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=fresh[1:])
    fresh[offsets[:-1][filled]] = True
    runs = np.flatnonzero(fresh)
    if len(runs) < len(names):
        lengths = np.diff(np.append(runs, len(names))).astype(np.uint64)
        offsets = np.searchsorted(runs, offsets)
        names, symbols = names[runs], symbols[runs]
        long = lengths > 1
        names[long] = buffers.mix(names[long] + lengths[long])
    first = offsets[:-1][filled]
    coins = symbols
    for _ in range(3 if symbols.itemsize > 1 else 2):
        coins = _toss(coins, first)
    peak = np.zeros(len(coins), bool)
    peak[1:] = coins[1:] > coins[:-1]
    peak[:-1] &= coins[:-1] >= coins[1:]
    peak[first] = True
    starts = np.flatnonzero(peak)
    return _join(names, starts), np.searchsorted(starts, offsets)


def sketches(data: np.ndarray, offsets: np.ndarray, levels: int = LEVELS) -> list[str]:
    """The fingerprint of each text: its slots, 8 hexadecimal digits each."""
    names, symbols = _BYTE_NAMES[data], data
    for _ in range(levels):
        names, offsets = parse(names, offsets, symbols)
        symbols = None
    slots = np.full((len(offsets) - 1) * SLOTS, 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    values = np.minimum(names >> np.uint64(32), np.uint64(0xFFFFFFFE)).astype(np.uint32)
    np.minimum.at(slots, owner * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64), values)
    return [row.astype(">u4").tobytes().hex() for row in slots.reshape(-1, SLOTS)]


def fingerprint(docs: DataFrame, name: str = "fingerprint", keep_text: bool = True) -> DataFrame:
    """The table with the fingerprint of ``text`` in column ``name``, which it may replace.

    Equal texts have equal fingerprints.  A null text counts as empty, whose
    fingerprint has no name in any slot.
    """
    return buffers.with_text_columns(docs, f"`{name}` string",
                                     lambda rows, data, offsets: [sketches(data, offsets)], keep_text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases of two fingerprints, 0 to 1; 1 for equal ones."""
    empty = F.unhex(F.lit("ffffffff"))

    def share(pair: Column) -> Column:
        def slot(name: str, k: Column) -> Column:
            return F.substring(pair[name], k * 4 + 1, F.lit(4))

        slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
        either = F.filter(slots, lambda k: (slot("a", k) != empty) | (slot("b", k) != empty))
        return F.size(F.filter(either, lambda k: slot("a", k) == slot("b", k))) / F.size(either)

    # An array of one element names the bytes, so that they are read once.
    pair = F.array(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")))
    return F.when(a == b, F.lit(1.0)).otherwise(F.transform(pair, share)[0])
