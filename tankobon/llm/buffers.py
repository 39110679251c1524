"""Texts of Arrow batches as flat byte arrays, and hashes of their words.

The operators of this package that run Python inside tasks work on whole
batches with numpy: the texts of some rows form one byte array, and offsets
tell where each begins.  Batches are cut into pieces of a few megabytes of
text, so memory does not grow with the batch; a longer text is a piece of its
own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from tankobon.session import ship_package

PIECE_BYTES = 1 << 19

#: ASCII capitals to small letters, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_random = np.random.Generator(np.random.PCG64(20240229))
_CODE = _random.integers(0, 2**64, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat_bytes = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat_bytes[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows with at most ``limit`` bytes of text (or one row), with their flat text."""
    for batch in batches:
        data, offsets = flat(batch.column(text))
        row = 0
        while row < len(batch):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield (batch.slice(row, stop - row), data[offsets[row]:offsets[stop]],
                   offsets[row:stop + 1] - offsets[row])
            row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one more at the end)."""
    inside = ~SPACE[data]
    filled = np.flatnonzero(np.diff(offsets))
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][filled] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for spans that differ only in ASCII case.

    A polynomial prefix sum over the whole array gives every span's hash by
    one subtraction, whatever its length.
    """
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (one more at the end)."""
    starts, ends, words = word_spans(data, offsets)
    return span_hashes(data, starts, ends), words


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, as tables, from batches in which equal keys follow each other."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(len(batch) - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[a] for c in columns)
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(batch.slice(a, b - a))
    if kept:
        yield pa.Table.from_batches(kept)


def quoted(names: list[str]) -> list[str]:
    """Column names for ``select``, in which a dot is part of the name."""
    return [f"`{c.replace('`', '``')}`" for c in names]


def map_batches(docs: DataFrame, scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType) -> DataFrame:
    """``mapInArrow`` for tables with any column names; by itself it fails on names with a dot or a backtick."""
    names = docs.columns
    if not any("." in c or "`" in c for c in names):
        return docs.mapInArrow(scan, schema)

    def scan_named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scan(pa.RecordBatch.from_arrays(b.columns, names) for b in batches)

    return docs.toDF(*[f"c{i}" for i in range(len(names))]).mapInArrow(scan_named, schema)


def with_text_columns(docs: DataFrame, new: str,
                      compute: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list],
                      keep_text: bool = True) -> DataFrame:
    """The table with columns computed from ``text``.

    ``new`` declares them (``"score double, label string"``).  ``compute``
    gets some rows with their flat text and offsets and returns an array per
    new column.  Columns of the same names (in any case) are replaced;
    ``keep_text=False`` leaves the text out of the result.
    """
    ship_package(docs.sparkSession)
    added = _parse_datatype_string(new)
    replaced = {f.name.lower() for f in added}
    source = docs.select(*quoted([c for c in docs.columns if c.lower() not in replaced]))
    names = [c for c in source.columns if keep_text or c != "text"]
    types = [to_arrow_type(f.dataType) for f in added]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text"):
            found = [pa.array(v, t) for v, t in zip(compute(rows, data, offsets), types)]
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in names], *found],
                                             [*names, *[f.name for f in added]])

    return map_batches(source, scan, StructType([source.schema[c] for c in names] + list(added)))
