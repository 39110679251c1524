"""Byte models by partial matching over long contexts.

As in ``ppm``, a byte is predicted from the longest context seen in training,
with escapes to shorter ones.  Three things differ, since long contexts are
many and mostly seen rarely:

* A symbol counts in a shorter context once for every longer context that it
  followed, not each time; what longer contexts predict is left out of the
  shorter ones' counts.
* Discounts, estimated from how many grams are seen once, twice or three
  times, set aside the chance of an escape, and the shorter contexts'
  prediction is blended in rather than used only after an escape.
* Grams grow with the corpus, so all their counts stay distributed tables.
  Tasks get the prices of at most ``GRAMS`` frequent ones in a hash table; the
  others are priced by joins, under the same counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers, ppm
from tankobon.session import land, ship_package

GRAMS = 1 << 21
SHORT = 1
#: Tables of counts with at most so many rows are broadcast to their joins.
SMALL_TABLE = 1 << 18
ESCAPE = 1 << 60
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """``gram`` and ``n`` of all grams of ``order`` + 1 symbols.

    An empty text counts as seen, so that the beginning of a text is always a
    known context.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, data, offsets in buffers.pieces(batches, "text", 8 * buffers.PIECE_BYTES):
            grams, n = ppm.add_counts(grams, n, ppm.grams(data, offsets, order)[0])
            if len(grams) > ppm.MOST_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])
                grams, n = grams[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    counted = docs.select("text").mapInArrow(scan, "gram long, n long")
    empty = docs.sparkSession.range(1).select(F.lit(0).cast("long").alias("gram"), F.lit(1).cast("long").alias("n"))
    seen = F.sum(F.when(F.col("real"), F.col("n")))
    return land(counted.withColumn("real", F.lit(True)).union(empty.withColumn("real", F.lit(False)))
                .groupBy("gram").agg(F.coalesce(seen, F.lit(1)).alias("n")), "gram-counts")


def frequent_grams(counts: DataFrame, most: int = GRAMS) -> DataFrame:
    """The most frequent grams, at most ``most``; the least count follows from how many grams have each size."""
    size = F.floor(8 * F.log2("n"))
    grams, least = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # 504 rows at most
        grams += row["count"]
        if grams > most:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least).select("gram")


class GramPrices:
    """Prices any grams by joins with the counts of all contexts.

    Grams of up to ``SHORT`` + 1 symbols are few whatever the corpus, so their
    prices are one small table; each longer context adds two joins.  Counts are
    broadcast to them if their rows, once counted, are few; else the joins are
    sort-merge joins, since well compressed counts pass for small tables and
    would fill the driver's memory.
    """

    def __init__(self, counts: DataFrame, order: int):
        self.order, self.short, self.levels = order, min(order, SHORT), {}
        for length in range(order, self.short, -1):
            seen = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
            _, one, two, more = _discounts([seen.get(k, 0) for k in (1, 2, 3, 4)]).tolist()
            given = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
            own = counts.select(F.col("gram").alias("__gram"), (F.col("n") - given).alias("__own"))
            contexts = land(counts.groupBy(F.shiftright("gram", ppm.BITS).alias("__context"))
                            .agg(F.sum("n").alias("__total"), F.sum(given).alias("__given")), "contexts")
            join = "broadcast" if counts.count() <= SMALL_TABLE else "merge"
            self.levels[length] = own.hint(join), contexts.hint(join)
            counts = land(counts.groupBy(_last(length - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts")
        found = counts.toArrow()  # at most SYMBOLS ** (SHORT + 1) rows
        prices = compile_prices(found["gram"].to_numpy(), found["n"].to_numpy(), self.short)
        codes = np.arange(ppm.SYMBOLS ** (self.short + 1))
        self.start = land(counts.sparkSession.createDataFrame(
            pa.table({"__gram": codes, "__chance": np.exp(prices.of(codes))})), "short-prices")

    def of(self, grams: DataFrame) -> DataFrame:
        """``gram`` and ``log``, the log probability of its last symbol, of every row."""
        priced = grams.join(F.broadcast(self.start), _last(self.short) == F.col("__gram")).drop("__gram")
        for length in range(self.short + 1, self.order + 1):
            own, contexts = self.levels[length]
            chance = (F.coalesce(F.col("__own") / F.col("__total"), F.lit(0.0))
                      + F.coalesce(F.col("__given") / F.col("__total"), F.lit(1.0)) * F.col("__chance"))
            priced = (priced.join(own, _last(length) == F.col("__gram"), "left")
                      .join(contexts, F.shiftright(_last(length), ppm.BITS) == F.col("__context"), "left")
                      .select("gram", chance.alias("__chance")))
        return priced.select("gram", F.log("__chance").alias("log"))


def _last(length: int) -> Column:
    """The last ``length`` + 1 symbols of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << ppm.BITS * (length + 1)) - 1).cast("long"))


class KnownPrices:
    """Prices of some grams in a hash table."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = _table(grams, logs)

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each gram, 0 for those not held, and which are held."""
        slots = _find(self.keys, codes.astype(np.int64))
        return self.logs[slots], slots < len(self.keys) - 1


@dataclass(frozen=True)
class LongPrices:
    """Log probabilities of grams, and of escapes from contexts, in a hash table."""

    order: int
    alone: np.ndarray    # log probability of each symbol without context
    keys: np.ndarray
    logs: np.ndarray

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each gram."""
        logs, left = np.zeros(len(codes)), np.arange(len(codes))
        for length in range(self.order, 0, -1):
            slots = _find(self.keys, _key(codes[left], length))
            found = slots < len(self.keys) - 1
            logs[left[found]] += self.logs[slots[found]]
            left = left[~found]
            logs[left] += self.logs[_find(self.keys, _key(codes[left] >> ppm.BITS, length - 1, ESCAPE))]
        logs[left] += self.alone[codes[left] & (ppm.SYMBOLS - 1)]
        return logs


def _key(codes: np.ndarray, length: int, mark: int = 0) -> np.ndarray:
    """The last ``length`` + 1 symbols, marked with that length and as a gram or a context to escape from."""
    return (codes & ((1 << ppm.BITS * (length + 1)) - 1)) | (length << 56) | mark


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.view(np.uint64) * _SPREAD) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _find(held_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slot of each key, or the last slot, which stays empty, for keys not held."""
    size = len(held_keys) - 1
    slots = _slot(keys, size)
    held = held_keys[slots]
    open_ = np.flatnonzero((held != keys) & (held >= 0))
    slots[held < 0] = size
    while len(open_):
        slots[open_] = (slots[open_] + 1) & (size - 1)
        held = held_keys[slots[open_]]
        slots[open_[held < 0]] = size
        open_ = open_[(held != keys[open_]) & (held >= 0)]
    return slots


def _discounts(seen: list[int]) -> np.ndarray:
    """What grams seen 0, 1, 2, and 3 or more times give up for escapes, from how many are seen 1 to 4 times."""
    once, twice, thrice, more = seen
    if not (once and twice and thrice):
        return np.array([0, 0.5, 0.5, 0.5])
    share = once / (once + 2 * twice)
    given = np.array([0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * more / thrice])
    return np.clip(given, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def compile_prices(gram: np.ndarray, n: np.ndarray, order: int) -> LongPrices:
    """The price table, from the counts of distinct full-length grams.

    An empty text counts as seen, so that the beginning of a text is always a
    known context.
    """
    if not (gram == 0).any():
        gram, n = np.append(gram, 0), np.append(n, 1)
    places = np.argsort(gram)
    levels = [(gram[places], n[places], np.zeros(0, np.int64))]
    for length in range(order - 1, -1, -1):
        shorter, where, times = np.unique(levels[-1][0] & ((1 << ppm.BITS * (length + 1)) - 1),
                                          return_inverse=True, return_counts=True)
        levels.append((shorter, times, where))
    chance = alone = np.full(ppm.SYMBOLS, 1 / ppm.SYMBOLS)
    keys, logs = [], []
    for length in range(order + 1):
        grams, times, _ = levels[order - length]
        given = np.minimum(_discounts([int((times == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(times, 3)], times)
        contexts = grams >> ppm.BITS
        starts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        total = np.add.reduceat(times, starts).astype(float)
        escape = np.add.reduceat(given, starts) / total
        below = chance[levels[order - length + 1][2]] if length else alone[grams]
        sizes = np.diff(np.append(starts, len(grams)))
        chance = (times - given) / np.repeat(total, sizes) + np.repeat(escape, sizes) * below
        if length:
            keys += [_key(grams, length), _key(contexts[starts], length - 1, ESCAPE)]
            logs += [np.log(chance), np.log(escape)]
        else:
            alone = alone * escape[0]
            alone[grams] = chance
    return LongPrices(order, np.log(alone), *_table(np.concatenate(keys), np.concatenate(logs)))


def _table(key: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values by slot, a taken slot passing the key on to the next; one empty slot at the end."""
    size = 1 << max(4, int(len(key) * 1.3).bit_length())
    keys, values = np.full(size + 1, -1, np.int64), np.zeros(size + 1, np.float32)
    slots = _slot(key, size)
    while len(key):
        free = np.flatnonzero(keys[slots] < 0)
        taken, first = np.unique(slots[free], return_index=True)
        keys[taken], values[taken] = key[free[first]], value[free[first]]
        rest = np.ones(len(key), bool)
        rest[free[first]] = False
        key, value, slots = key[rest], value[rest], (slots[rest] + 1) & (size - 1)
    return keys, values
