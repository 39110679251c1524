"""Similar documents by a join on word n-grams that is partitioned vertically.

A document's set is its distinct word n-grams.  N-grams have one global order,
that of their hashes, and the order is cut into fragments.  A fragment's task
sees the part of every set that falls into it and nothing else, so it stays
small however common an n-gram is.  Documents are also dealt by size, since
similar sets have similar sizes.

1. Sets are posted in blocks of some thousand.  Every fragment tells each block
   which n-grams of its sets other sets hold too, and how rare they are.  That
   is one row per block, so rows do not multiply by sets and fragments.
2. Every block sums up its sets.  Two sets can only be similar if most n-grams
   of either are held by others, so most documents leave here.  Two similar sets
   hold a common n-gram among the rarest ones of each whole set (prefix filter),
   and documents that share such an n-gram form a group of candidates.
3. Within a group, the overlaps of pairs are counted fragment by fragment and
   summed.  A pair leaves as soon as the fragments to come cannot make it
   similar.  Pairs that others have already joined are not compared, so a
   group of copies does not cost its square.

Results are exact but for equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers
from tankobon.llm.near_duplicates import shingle_sets
from tankobon.operators.graph import connected_components
from tankobon.session import land, ship_package

WIDTH = 4
SIMILARITY = 85  # percent
#: N-grams that a task holds at a time.
FRAGMENT = 1 << 21
#: N-grams that a task gathers before it posts them.
POSTED = 1 << 20
#: Sets in one class of sizes are up to so many times as large as others.
SIZE_STEP = 4
BLOCK = 2048
BLOCK_GRAMS = 1 << 20
#: Fragments of the sets of a group.
CUTS = 8
#: At most so many rows of two numbers are broadcast.
BROADCAST_ROWS = 1 << 20

_FOLD = np.uint64(0x9FB21C651E98DF25)
_GRAM_BYTES = 6  # of a hash; the rest of it is the fragment's


def size_class(size: Column | int, percent: int = 100) -> Column:
    """Number of the size class that holds ``size``, or the largest size similar to it."""
    return F.floor(F.log(float(SIZE_STEP), size * (100 / percent)) + 1e-9).cast("int")


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``size``, ``set_key`` (equal for equal sets, null for empty ones) and its half ``set_id``."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in buffers.pieces(batches, "text"):
            sizes, keys = [], []
            for found in shingle_sets(data, offsets, width):
                sizes.append(len(found))
                keys.append(_set_key(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([_set_id(k) for k in keys], pa.int64())], ["doc_id", "size", "set_key", "set_id"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, "doc_id long, size long, set_key binary, set_id long"))


def _set_key(found: np.ndarray) -> bytes:
    return found.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(found * _FOLD).tobytes()


def _set_id(key: bytes | None) -> int | None:
    return None if key is None else int.from_bytes(key[:8], "little", signed=True)


def fragments(docs: DataFrame, width: int, percent: int, cuts: dict[int, int]) -> DataFrame:
    """The parts of all distinct sets by fragment (``band`` and ``cut``).

    A row holds what the sets of a ``block`` have in one fragment: ``ids`` of the
    sets, their ``wholes`` (sizes of the whole sets), their ``sizes`` there, and
    their packed ``grams``.  ``cuts`` gives the
    number of fragments per size class.  A set is also posted in the next class
    if that holds sets similar to it.  A task posts equal sets once.
    """
    ship_package(docs.sparkSession)
    ends = {k: np.linspace(0, 2.0**64, n + 1)[1:-1].astype(np.uint64) for k, n in cuts.items()}

    def posted(sets: list[np.ndarray], ids: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(s) for s in sets])
        first, last = _band(sizes), _band(sizes * 100 / percent)
        for band, bounds in ends.items():
            own = np.flatnonzero((first == band) | (last == band))
            if not len(own):
                continue
            gram = np.concatenate([sets[k] for k in own])
            owner = np.repeat(own, sizes[own])
            cut = np.searchsorted(bounds, gram, "right")
            order = np.argsort(cut, kind="stable")
            gram, owner, cut = gram[order], owner[order], cut[order]
            part = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (cut[1:] != cut[:-1])))
            row = np.flatnonzero(np.append(True, cut[part][1:] != cut[part][:-1]))
            lists = pa.array(np.append(row, len(part)).astype(np.int32))
            packed = gram.view(np.uint8).reshape(-1, 8)[:, :_GRAM_BYTES].tobytes()
            at = (np.append(part[row], len(gram)) * _GRAM_BYTES).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), band, np.int32)), pa.array(cut[part[row]].astype(np.int32)),
                 pa.array(np.full(len(row), block)), pa.ListArray.from_arrays(lists, pa.array(ids[owner[part]])),
                 pa.ListArray.from_arrays(lists, pa.array(sizes[owner[part]].astype(np.int32))),
                 pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(part, len(gram))).astype(np.int32))),
                 pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(packed)])],
                ["band", "cut", "block", "ids", "wholes", "sizes", "grams"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        sets, ids, held = [], [], 0
        block = TaskContext.get().partitionId() << 32
        for _, data, offsets in buffers.pieces(batches, "text"):
            for found in shingle_sets(data, offsets, width):
                key = _set_key(found) if len(found) else None
                if key is not None and key not in seen:
                    seen.add(key)
                    sets.append(found)
                    ids.append(_set_id(key))
                    held += len(found)
            if held > POSTED:
                yield from posted(sets, np.array(ids), block)
                sets, ids, held, block = [], [], 0, block + 1
        if sets:
            yield from posted(sets, np.array(ids), block)

    return docs.select("text").mapInArrow(
        scan, "band int, cut int, block long, ids array<long>, wholes array<int>, sizes array<int>, grams binary")


def _band(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(size) / np.log(SIZE_STEP) + 1e-9).astype(int)


def _flat(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    return [rows[c].combine_chunks().flatten().to_numpy() for c in columns]


def shared_grams(parts: DataFrame) -> DataFrame:
    """Per fragment and block, the ``grams`` of its sets that other sets of the size class (``band``) hold as well.

    A row for a row of ``parts``: ``ids`` and ``wholes`` of the sets with such
    n-grams, how many each has (``sizes``), and the n-grams.  Of equal sets in
    several blocks only the one in the first block is told.  An n-gram is named
    by its place in one order of the whole class: by how many sets hold it, in
    steps of half a power of two, then by fragment and hash.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buffers.sorted_groups(batches, ["band", "cut"]):
            ids, wholes, size = _flat(rows, "ids", "wholes", "sizes")
            row = np.repeat(np.arange(len(rows)), rows["ids"].combine_chunks().value_lengths().to_numpy())
            packed = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint8).reshape(-1, _GRAM_BYTES)
            wide = np.zeros((len(packed), 8), np.uint8)
            wide[:, :_GRAM_BYTES] = packed
            gram, owner = wide.view(np.uint64).ravel(), np.repeat(np.arange(len(ids)), size)
            once = np.zeros(len(ids), bool)  # several tasks may have posted a set
            once[np.unique(ids, return_index=True)[1]] = True
            gram, owner = gram[once[owner]], owner[once[owner]]
            _, name, held = np.unique(gram, return_inverse=True, return_counts=True)
            rarity = np.floor(2 * np.log2(held)).astype(np.int64)
            place = (rarity << 56) + (rows["cut"][0].as_py() << 32) + np.arange(len(held))
            shared = held[name] > 1
            name, owner = name[shared], owner[shared]
            told, sizes = np.unique(owner, return_counts=True)
            lists = pa.array(np.searchsorted(row[told], np.arange(len(rows) + 1)).astype(np.int32))
            grams = pa.array(np.searchsorted(row[owner], np.arange(len(rows) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows["band"].combine_chunks(), rows["block"].combine_chunks(),
                 *[pa.ListArray.from_arrays(lists, pa.array(v)) for v in (ids[told], wholes[told], sizes.astype(np.int32))],
                 pa.ListArray.from_arrays(grams, pa.array(place[name]))], ["band", "block", "ids", "wholes", "sizes", "grams"])

    return (parts.repartition("band", "cut").sortWithinPartitions("band", "cut", "block")
            .mapInArrow(count, "band int, block long, ids array<long>, wholes array<int>, sizes array<int>, grams array<long>"))


def rarest_grams(told: DataFrame, percent: int) -> DataFrame:
    """Per size class and set that may be similar to others, the rarest ``grams`` that it shares, from ``shared_grams``.

    Any set similar to it has at least one of them.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buffers.sorted_groups(batches, ["band", "block"]):
            ids, wholes, sizes, grams = _flat(rows, "ids", "wholes", "sizes", "grams")
            sets, first, part = np.unique(ids, return_index=True, return_inverse=True)
            owner = np.repeat(part, sizes)
            grams = grams[np.lexsort((grams, owner))]
            shared = np.bincount(owner, minlength=len(sets))
            least = -(-percent * wholes[first].astype(np.int64) // 100)  # n-grams that a similar set has too
            kept = np.maximum(shared - least + 1, 0)
            rank = np.arange(len(grams)) - np.repeat(np.cumsum(shared) - shared, shared)
            grams = grams[rank < np.repeat(kept, shared)]
            able = kept > 0
            lists = pa.array(np.append(0, np.cumsum(kept[able])).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(able.sum(), rows["band"][0].as_py(), np.int32)), pa.array(sets[able]),
                 pa.ListArray.from_arrays(lists, pa.array(grams))], ["band", "set_id", "grams"])

    return (told.repartition("band", "block").sortWithinPartitions("band", "block")
            .mapInArrow(gather, "band int, set_id long, grams array<long>"))


def candidate_groups(sets: DataFrame, rarest: DataFrame) -> DataFrame:
    """``rep``, ``size`` and ``group`` of sets that may be similar, from those columns, ``set_id`` and their rarest n-grams."""
    posted = land(rarest.join(sets, "set_id").select("band", "rep", F.explode("grams").alias("gram")), "rarest-n-grams")
    heads = posted.groupBy("band", "gram").agg(F.min("rep").alias("head"))
    links = posted.join(heads, ["band", "gram"]).where("rep <> head").select("rep", "head").distinct()
    groups = connected_components(links, "rep", "head").select(F.col("node").alias("rep"), F.col("component").alias("group"))
    return groups.join(sets.groupBy("rep").agg(F.max("size").alias("size")), "rep")


def _partial_overlaps(sets: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per fragment, the n-grams of all sets as small numbers, and where each set begins in them."""
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cut = places * CUTS // max(len(names), 1)
    return [(places[cut == k], np.searchsorted(owner[cut == k], np.arange(len(sets) + 1))) for k in range(CUTS)]


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over similar pairs."""
    label = np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    parts = _partial_overlaps(sets)
    counts = np.stack([np.diff(at) for _, at in parts])
    to_come = size - np.cumsum(counts, axis=0)
    held = np.zeros(max((int(p.max(initial=0)) for p, _ in parts), default=0) + 1, bool)
    for k in range(len(sets) - 1):
        other = np.arange(len(sets)) > k
        other &= (label != label[k]) & (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k]))
        overlap = np.zeros(len(sets), np.int64)
        for (grams, at), rest in zip(parts, to_come):
            if not other.any():
                break
            mine = grams[at[k]:at[k + 1]]
            held[mine] = True
            upto = np.append(0, np.cumsum(held[grams]))
            held[mine] = False
            overlap += upto[at[1:]] - upto[at[:-1]]
            most = overlap + np.minimum(rest, rest[k])
            other &= 100 * most >= percent * (size + size[k] - most)
        if other.any():
            labels = np.unique(label[np.append(np.flatnonzero(other), k)])
            label[np.isin(label, labels)] = labels[0]
    return label


def similar_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a group whose sets are similar.

    Reads ``rep`` and ``text``, and ``rep``, ``size`` and ``group``.  Groups too
    large for a task are cut into blocks, and every pair of blocks is a task of
    its own.
    """
    whole = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("grams"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("grams") / BLOCK_GRAMS)).cast("int")
    members = land(groups.join(whole.select("group", blocks.alias("blocks")), "group").select("rep", "group", "blocks"),
                   "group-members")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    dealt = (texts.join(members, "rep")
             .withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("rep", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in buffers.sorted_groups(batches, ["group", "i", "j"]):
            if len(rows) > 1:
                ids = rows["rep"].to_numpy()
                label = joined([s for batch in rows.select(["text"]).to_batches()
                                for _, data, offsets in buffers.pieces(iter([batch]), "text")
                                for s in shingle_sets(data, offsets, width)], percent)
                rest = label != np.arange(len(label))
                yield pa.RecordBatch.from_arrays([pa.array(ids[rest]), pa.array(ids[label[rest]])], ["a", "b"])

    return (dealt.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "rep")
            .mapInArrow(compare, "a long, b long"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = SIMILARITY) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    Reads ``doc_id`` and ``text``.  Words are lower-cased (A-Z) runs without
    ASCII white space; a text of fewer than ``width`` words has its whole
    sequence as the one n-gram.  Two documents link when their common n-grams
    are at least ``percent`` percent of all that either holds.
    ``component_id`` is the smallest doc_id reachable, itself included.  A
    document without text or words is linked with nothing; a row without
    doc_id too, and its component is null.  Rows that repeat a doc_id are
    returned as often as given, and links of one of their texts hold for all.
    An empty table gives an empty result.
    """
    found = land(document_sets(docs, width), "document-sets")
    classes = land(found.where("set_key is not null and doc_id is not null").groupBy("set_key")
                   .agg(F.min("doc_id").alias("rep"), F.max("size").alias("size"), F.max("set_id").alias("set_id")),
                   "distinct-sets")
    # Copies count too: each task posts the sets that it meets.
    bands = (found.where("size > 0").select("size", F.explode(F.array_distinct(F.array(size_class(F.col("size")),
                                                                                           size_class(F.col("size"), percent)))).alias("band"))
             .groupBy("band").agg(F.sum("size").alias("grams")).collect())  # a row per size class
    cuts = {r["band"]: -(-r["grams"] // FRAGMENT) for r in bands}
    rarest = rarest_grams(shared_grams(fragments(docs, width, percent, cuts)), percent)
    groups = land(candidate_groups(classes, rarest), "candidates")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").where("text is not null")
    linked = connected_components(similar_links(texts, groups, width, percent), "a", "b")
    named = (classes.join(linked, classes["rep"] == linked["node"], "left")
             .select(F.col("set_key").alias("__key"), F.coalesce("component", "rep").alias("__component")))
    return (found.join(named, found["set_key"] == F.col("__key"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("__component", "doc_id")).alias("component_id")))
