"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Pre-token boundaries come from array scans (``pretokens``).  The byte slices
between them feed a cache from slice to token ids; only slices new to a worker
run the pair merging.  Token ids keep the order of the text and cover every
byte, so decoding gives back the exact bytes; ``token_ends`` locates each token
in them.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers, pretokens
from tankobon.session import ship_package

CACHED_SLICES = 200_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank per line (about a megabyte)."""
    with open(path, "rb") as lines:
        return lines.read()


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Ranks of tokens, and a cache from byte slices to their token ids (the bytes of 32-bit numbers).

    When the cache is full it becomes the older one, from which slices that
    are met again move back; the rest goes with the next change.
    """

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.cached: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, slices: list[bytes]) -> list[bytes]:
        """Token ids of each slice; slices new to the cache are merged once each."""
        if len(self.cached) > CACHED_SLICES:
            self.older, self.cached = self.cached, {}
        for piece in set(slices).difference(self.cached):
            self.cached[piece] = self.older.get(piece) or self.token_ids(piece)
        return list(map(self.cached.__getitem__, slices))

    def token_ids(self, piece: bytes) -> bytes:
        parts = [piece] if piece in self.ranks else self.merge(piece)
        return array("i", map(self.ranks.__getitem__, parts)).tobytes()

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until none has a rank.

        A heap holds the possible joins, so a slice of any length takes time in
        proportion to its length times the logarithm of it.
        """
        ranks, n = self.ranks, len(piece)
        ends = list(range(1, n + 1))     # of the part that begins at each place
        starts = list(range(-1, n - 1))  # of the part before it
        alive = [True] * n
        heap = [(r, a, a + 2) for a in range(n - 1) if (r := ranks.get(piece[a:a + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, a, b = heapq.heappop(heap)
            middle = ends[a]
            if not alive[a] or middle >= n or ends[middle] != b:
                continue
            alive[middle] = False
            ends[a] = b
            if b < n:
                starts[b] = a
                if (r := ranks.get(piece[a:ends[b]])) is not None:
                    heapq.heappush(heap, (r, a, ends[b]))
            if a and (r := ranks.get(piece[starts[a]:b])) is not None:
                heapq.heappush(heap, (r, starts[a], b))
        parts, a = [], 0
        while a < n:
            parts.append(piece[a:ends[a]])
            a = ends[a]
        return parts


_LOADED: dict[int, Vocabulary] = {}


def _vocabulary(ranks: bytes) -> Vocabulary:
    """The worker's copy, kept from task to task."""
    key = hash(ranks)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(ranks)
    return _LOADED[key]


def encode(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """The table with a column of token ids of ``text``, without special tokens.

    A null or empty text has no tokens.  Other columns stay; one named as the
    new column is replaced.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop(ids)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for rows, data, offsets in buffers.pieces(batches, "text"):
            begins = pretokens.boundaries(data, offsets)
            text = data.tobytes()
            places = begins.tolist()
            found = vocabulary.encode([text[a:b] for a, b in zip(places, places[1:] + [len(text)])])
            upto = np.zeros(len(found) + 1, np.int64)
            np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) >> 2, out=upto[1:])
            lists = pa.ListArray.from_arrays(upto[np.searchsorted(begins, offsets)].astype(np.int32),
                                             np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, ids])

    schema = kept.withColumn(ids, F.lit(None).cast("array<int>")).schema
    return buffers.map_batches(kept, scan, schema)


def decode(encoded: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """The table with the bytes that the token ids stand for; empty for null ids.

    An id outside the vocabulary raises an error.
    """
    ship_package(encoded.sparkSession)
    kept = encoded.drop(decoded)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(ranks).tokens
        for batch in batches:
            lists = batch.column(ids).fill_null([])
            flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
            texts = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, decoded])

    schema = kept.withColumn(decoded, F.lit(None).cast("binary")).schema
    return buffers.map_batches(kept, scan, schema)


def token_ends(ids: list[int], ranks: bytes) -> list[int]:
    """Byte position at which each token of one text ends."""
    tokens = _vocabulary(ranks).tokens
    return np.cumsum([len(tokens[t]) for t in ids], dtype=np.int64).tolist()
