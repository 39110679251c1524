"""Near-duplicate documents by an inverted join of MinHash coordinates.

A document's set is its distinct word shingles.  The set's signature has
``COORDINATES`` minima under different hash functions; two sets agree in a
coordinate with a probability equal to their similarity.  The steps:

1. One pass over the texts gives signatures and a key per set.  Documents
   with equal sets form a class, and only classes go on.
2. Classes are posted under every (coordinate, value) pair.  Values held by
   one class alone cannot match and fall out.  Similar sets agree in at least
   ``min_matches`` coordinates, so a class with fewer shared values is
   skipped, and the others post only their rarest values: enough that two
   matching classes must meet in one of them (prefix filter).
3. Classes that meet are compared by their number of equal coordinates.  A
   list keeps a chain of its matching members, never all pairs.  A list too
   long to compare is kept together as it is, which may only make a group of
   candidates larger.
4. Groups of candidates get their texts, and links are confirmed on the full
   shingle sets.  Groups too large for one task are compared in blocks.

The smallest doc_id that a document reaches over confirmed links names its
component.  A pair at exactly the threshold is missed with a probability of
about ``MISS``; a confirmed link is always right.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.operators.graph import connected_components
from tankobon.session import land, ship_package

SHINGLE = 5
SIMILARITY = 85  # percent
COORDINATES = 32
MISS = 1e-5
LONG_LIST = 4096
BLOCK = 2048
BLOCK_SHINGLES = 1 << 20

_random = np.random.Generator(np.random.PCG64(71))
_STEP = _random.integers(0, 2**64, 1024, dtype=np.uint64) | np.uint64(1)
_TURN = _random.integers(0, 2**64, 1024, dtype=np.uint64) | np.uint64(1)


def min_matches(coordinates: int, percent: int, miss: float = MISS) -> int:
    """Least number of equal coordinates that sets of this similarity have but for ``miss``."""
    p, below = percent / 100, 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * p**k * (1 - p) ** (coordinates - k)
        if below > miss:
            return k
    return coordinates


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text with fewer words than ``width`` has its whole word sequence as the
    one shingle; without words the set is empty.
    """
    words, first = buffers.word_hashes(data, offsets)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined += words[k:k + len(joined)] * _STEP[k]
    joined = buffers.mix(joined)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found = np.sort(joined[a:b - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif b > a:
            whole = (words[a:b] * _STEP[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield buffers.mix(np.array([whole], np.uint64))
        else:
            yield joined[:0]


def signature(found: np.ndarray, coordinates: int) -> np.ndarray:
    """The minima of a set under ``coordinates`` hash functions, as 32-bit values."""
    least = np.full(coordinates, 2**64 - 1, np.uint64)
    for a in range(0, len(found), 4096):
        np.minimum(least, np.multiply.outer(_TURN[:coordinates], found[a:a + 4096]).min(axis=1), out=least)
    return (buffers.mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, width: int = SHINGLE, coordinates: int = COORDINATES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``coords`` per document."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in buffers.pieces(batches, "text"):
            sizes, keys, coords = [], [], []
            for found in shingle_sets(data, offsets, width):
                sizes.append(len(found))
                keys.append(None if not len(found) else
                            found.sum(dtype=np.uint64).tobytes()
                            + np.bitwise_xor.reduce(found * _STEP[9]).tobytes())
                coords.append(signature(found, coordinates))
            lists = pa.ListArray.from_arrays(np.arange(0, len(rows) * coordinates + 1, coordinates, dtype=np.int32),
                                             np.concatenate(coords))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_key", "coords"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, "doc_id long, n_shingles long, set_key binary, coords array<int>"))


def _coords(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class _Groups:
    """Members joined step by step; ``label`` holds the smallest member of each one's group."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, members: np.ndarray) -> None:
        labels = np.unique(self.label[members])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels[1:])] = labels[0]


def _stars(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Every member that is not the first of its group, with that first one."""
    rest = label != np.arange(len(label))
    return pa.RecordBatch.from_arrays([pa.array(ids[rest]), pa.array(ids[label[rest]])], ["a", "b"])


def candidate_groups(classes: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """``rep`` and ``group`` of classes that may be similar, from ``rep`` and ``coords``."""
    posted = classes.select("rep", F.posexplode("coords").alias("place", "value"))
    shared = posted.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    prefixes = (posted.join(shared, ["place", "value"])
                .groupBy("rep").agg(F.sort_array(F.collect_list(F.struct("n", "place", "value"))).alias("held"))
                .where(F.size("held") >= matches)
                .select("rep", F.slice("held", F.lit(1), F.size("held") - matches + 1).alias("held")))
    lists = prefixes.join(classes.select("rep", "coords"), "rep").select("rep", "coords", F.explode("held").alias("h"))
    long = lists.where(F.col("h.n") > LONG_LIST)
    kept = long.join(long.groupBy("h").agg(F.min("rep").alias("b")), "h").select(F.col("rep").alias("a"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in buffers.sorted_groups(batches, ["place", "value"]):
            if len(members) > 1:
                ids, coords = members["rep"].to_numpy(), _coords(members["coords"])
                groups = _Groups(len(ids))
                for k in range(len(ids) - 1):
                    other = np.flatnonzero(groups.label[k + 1:] != groups.label[k]) + k + 1
                    near = other[(coords[other] == coords[k]).sum(axis=1) >= matches]
                    if len(near):
                        groups.join(np.append(near, k))
                yield _stars(ids, groups.label)

    short = (lists.where(F.col("h.n") <= LONG_LIST).select("rep", "coords", "h.place", "h.value")
             .repartition("place", "value").sortWithinPartitions("place", "value", "rep")
             .mapInArrow(compare, "a long, b long"))
    return connected_components(short.union(kept), "a", "b").select(F.col("node").alias("rep"),
                                                                     F.col("component").alias("group"))


def confirmed_links(members: DataFrame, width: int, percent: int, matches: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a group whose full sets are similar.

    Reads rep, group, coords, n_shingles and text.  Returns, per group or pair
    of blocks, each member with the smallest one that it reaches there.
    """
    size = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.when(F.col("n") > LONG_LIST, F.ceil(F.col("n") / BLOCK)).otherwise(F.lit(1)),
                        F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = (members.join(size.select("group", blocks.alias("blocks")), "group")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("rep", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "coords", "text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buffers.sorted_groups(batches, ["group", "i", "j"]):
            if len(rows) < 2:
                continue
            ids, coords = rows["rep"].to_numpy(), _coords(rows["coords"])
            sets = [s for batch in rows.select(["text"]).to_batches()
                    for _, data, offsets in buffers.pieces(iter([batch]), "text")
                    for s in shingle_sets(data, offsets, width)]
            sizes = np.array([len(s) for s in sets])
            names, places = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            held = np.zeros(len(names), bool)
            groups = _Groups(len(ids))
            for k in range(len(ids) - 1):
                other = np.flatnonzero(groups.label[k + 1:] != groups.label[k]) + k + 1
                other = other[(100 * np.minimum(sizes[other], sizes[k]) >= percent * np.maximum(sizes[other], sizes[k]))]
                other = other[(coords[other] == coords[k]).sum(axis=1) >= matches]
                if not len(other):
                    continue
                mine = places[starts[k]:starts[k + 1]]
                held[mine] = True
                common = np.array([np.count_nonzero(held[places[starts[m]:starts[m + 1]]]) for m in other.tolist()])
                held[mine] = False
                near = other[100 * common >= percent * (sizes[other] + sizes[k] - common)]
                if len(near):
                    groups.join(np.append(near, k))
            yield _stars(ids, groups.label)

    return (dealt.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "rep")
            .mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = SIMILARITY,
                    coordinates: int = COORDINATES) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Reads ``doc_id`` and ``text``.  Words are lower-cased (A-Z) runs without
    ASCII white space.  Documents are linked when the shared shingles are at
    least ``percent`` percent of all their shingles; a document without words
    is linked with nothing.  ``component_id`` is the smallest doc_id reachable,
    itself included, and the document that bears it is kept.  Rows that repeat
    a doc_id are returned as often as given; if their texts differ, links are
    sought for one of them and hold for all.  A row with a null doc_id is
    linked with nothing and kept.  An empty table gives an empty result.
    """
    matches = min_matches(coordinates, percent)
    signed = land(signatures(docs, width, coordinates), "signatures")
    classes = land(signed.where("set_key is not null and doc_id is not null")
                   .groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.max("n_shingles").alias("n_shingles"),
                                           F.min("coords").alias("coords")), "shingle-sets")
    single = classes.groupBy("rep").agg(F.min("coords").alias("coords"), F.max("n_shingles").alias("n_shingles"))
    groups = land(candidate_groups(single, coordinates, matches), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").where("text is not null")
    members = groups.join(single, "rep").join(texts, "rep")
    links = confirmed_links(members, width, percent, matches)
    linked = connected_components(links, "a", "b")
    found = (classes.join(linked, classes["rep"] == linked["node"], "left")
             .select(F.col("set_key").alias("__key"), F.coalesce("component", "rep").alias("__component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("__component", "doc_id"))
    return (signed.join(found, signed["set_key"] == found["__key"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = SIMILARITY) -> DataFrame:
    """The documents without those that are near copies of one with a smaller doc_id."""
    dropped = near_duplicates(docs, width, percent).where("not kept").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__copy"), "left_anti")
