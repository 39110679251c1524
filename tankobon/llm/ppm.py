"""Byte models by partial matching: context trees with escapes, under frozen counts.

The model predicts each byte from the bytes before it.  It looks for the byte
in the longest context seen in training; if the byte never followed that
context, it pays an escape and tries the next shorter one, leaving out the
bytes that the longer one would have predicted (symbol exclusion).  Escapes
are as likely as the number of distinct followers suggests.

Counts are frozen after training, so the price of a byte depends on its last
``order`` bytes alone.  The tree is therefore compiled into a table of prices,
one row per context, and whole batches are priced by array lookups.

Every byte is a symbol of its own, so texts of any script are told apart by
their letters; only ASCII capitals count as small letters.  Symbol 0 stands
before and after every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.session import ship_package

BITS = 8
SYMBOLS = 1 << BITS
#: The symbol of each byte value.  UTF-8 never uses the value 255, so it stands
#: for the zero byte and leaves 0 for the edges of a text.
SYMBOL = buffers.LOWER.copy()
SYMBOL[0] = 255
#: Distinct grams that a task adds up before it passes them on.
MOST_HELD = 1 << 20


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte with its context, and where each text begins in them (one more at the end).

    Every text has one number more than it has bytes: its end.
    """
    begins = offsets + np.arange(1, len(offsets) + 1) * order
    padded = np.zeros(len(data) + order * len(offsets), np.int32 if BITS * (order + 1) < 31 else np.int64)
    coded = SYMBOL[data]
    for a, b, at in zip(offsets[:-1].tolist(), offsets[1:].tolist(), begins[:-1].tolist()):
        padded[at:at + b - a] = coded[a:b]
    codes = padded[order:].copy()
    for back in range(1, order + 1):
        codes += padded[order - back:len(padded) - back] << (BITS * back)
    upto = offsets + np.arange(len(offsets))
    step = np.ones(upto[-1], np.int64)
    step[:1] = 0
    step[upto[1:-1]] = order
    return codes[np.cumsum(step)], upto


def add_counts(keys: np.ndarray, n: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and their counts, after each element of ``more`` has been counted too."""
    found, times = np.unique(more, return_counts=True)
    both, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
    return both, np.bincount(where, np.concatenate([n, times]), len(both)).astype(np.int64)


def count_grams(docs: DataFrame, order: int, label: str) -> DataFrame:
    """``label``, ``gram`` and ``n``: how often each byte follows each context, per label.

    Every task adds up its own counts first, and holds only grams that occur.
    """
    ship_package(docs.sparkSession)
    width = BITS * (order + 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        keys, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            names = pa.array(list(numbers), pa.string()).take(pa.array(keys >> width))
            return pa.RecordBatch.from_arrays([names, pa.array(keys & ((1 << width) - 1)), pa.array(n)],
                                              ["label", "gram", "n"])

        for rows, data, offsets in buffers.pieces(batches, "text", 8 * buffers.PIECE_BYTES):
            codes, upto = grams(data, offsets, order)
            of_row = np.array([numbers.setdefault(name, len(numbers)) for name in rows.column("label").to_pylist()], np.int64)
            keys, n = add_counts(keys, n, codes | np.repeat(of_row << width, np.diff(upto)))
            if len(keys) > MOST_HELD:
                yield counted()
                keys, n = keys[:0], n[:0]
        yield counted()

    return (docs.select("text", F.col(label).cast("string").alias("label"))
            .mapInArrow(scan, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Prices:
    """Natural logarithms of the probability of every symbol after every context."""

    order: int
    rows: np.ndarray   # row of each context of full length
    table: np.ndarray  # rows times symbols

    def of(self, codes: np.ndarray) -> np.ndarray:
        return self.table[self.rows[codes >> BITS], codes & (SYMBOLS - 1)]

    def totals(self, codes: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Log probability of each text."""
        return np.add.reduceat(self.of(codes), upto[:-1], dtype=np.float64) if len(upto) > 1 else np.zeros(0)


def compile_prices(gram: np.ndarray, n: np.ndarray, order: int) -> Prices:
    """The price table of a context tree, from the counts of its full-length grams.

    Contexts never seen share the row of the longest part of them that was
    seen, so the table grows with the seen contexts only.
    """
    levels: list[tuple[np.ndarray, np.ndarray]] = []  # row of each context of one length, and the counts
    tables: list[np.ndarray] = []
    rows = np.zeros(1, np.int64)
    for length in range(order + 1):
        size = SYMBOLS ** length
        keys, where = np.unique(gram % (size * SYMBOLS), return_inverse=True)
        contexts = np.unique(keys >> BITS) if length else np.zeros(1, np.int64)
        row = np.full(size, len(contexts))
        row[contexts] = np.arange(len(contexts))
        own = np.zeros((len(contexts) + 1, SYMBOLS))
        own[row[keys >> BITS], keys & (SYMBOLS - 1)] = np.bincount(where, weights=n, minlength=len(keys))
        levels.append((row, own))

        chance = np.zeros((len(contexts), SYMBOLS))
        escape = np.ones((len(contexts), 1))
        unseen = np.ones((len(contexts), SYMBOLS), bool)
        for shorter, (held, counts) in reversed(list(enumerate(levels))):
            left = counts[held[contexts % SYMBOLS ** shorter]] * unseen
            distinct = (left > 0).sum(axis=1, keepdims=True)
            total = np.maximum(left.sum(axis=1, keepdims=True) + distinct, 1)
            chance += escape * left / total
            escape = np.where(distinct > 0, escape * distinct / total, escape)
            unseen &= left == 0
        chance += unseen * escape / np.maximum(unseen.sum(axis=1, keepdims=True), 1)

        inherited = rows[np.arange(size) % len(rows)]
        rows = np.where(row < len(contexts), row + sum(map(len, tables)), inherited)
        tables.append(np.log(chance).astype(np.float32))
    return Prices(order, rows.astype(np.int32), np.vstack(tables))
