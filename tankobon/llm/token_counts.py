"""Token counts per document without making token ids.

Texts are cut into pre-tokens.  Within a run of documents each distinct
pre-token is tokenised once, by the tokenizer's own library, and its number of
pieces is joined to the documents' pre-token frequencies and summed.  A worker
remembers the numbers of the pre-tokens it has met, so frequent ones are
counted once per worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankobon.llm import buffers, pretokens
from tankobon.session import ship_package

REMEMBERED = 400_000


class PieceCounts:
    """Numbers of pieces of pre-tokens under a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, int] = {}

    def __call__(self, distinct: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            found = self.library.encode_batch_fast([p.decode("utf-8") for p in new], add_special_tokens=False)
            self.known.update(zip(new, map(len, found)))
        return np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))


_LOADED: dict[int, PieceCounts] = {}


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, checked to be of the kind that this module counts."""
    with open(path, encoding="utf-8") as content:
        tokenizer = content.read()
    parts = json.loads(tokenizer)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split["use_regex"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in their surroundings")
    return tokenizer


def cut_added(texts: list[str | None], added: list[str]) -> tuple[list[str], list[int], np.ndarray]:
    """Texts cut at added tokens: the parts, the text of each part, and added tokens per text."""
    parts, owner, found = [], [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        rest = [text or ""]
        for token in added:
            if token in rest[0] or len(rest) > 1:
                cut = [p for r in rest for p in r.split(token)]
                found[k] += len(cut) - len(rest)
                rest = cut
        parts += rest
        owner += [k] * len(rest)
    return parts, owner, found


def count_tokens(docs: DataFrame, tokenizer: str, count: str = "n_tokens") -> DataFrame:
    """The table with the number of tokens of ``text``, and without that text.

    Counts what the tokenizer's library gives without begin, end, truncation
    or padding; the strings of its added tokens count as one token each.  A
    null or empty text has none.  ``count`` replaces a column of that name.
    """
    ship_package(docs.sparkSession)
    added = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
    kept = docs.drop(count)
    names = [c for c in kept.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = PieceCounts(tokenizer)
        pieces_of = _LOADED[key]
        for rows, data, offsets in buffers.pieces(batches, "text"):
            text = data.tobytes()
            owner, extra = None, 0
            if any(token.encode() in text for token in added):
                parts, owner, extra = cut_added(rows.column("text").to_pylist(), added)
                data, offsets = buffers.flat(pa.array(parts, pa.string()))
                text = data.tobytes()
            begins = pretokens.boundaries(data, offsets)
            places = begins.tolist()
            slices = [text[a:b] for a, b in zip(places, places[1:] + [len(text)])]
            number = {piece: k for k, piece in enumerate(dict.fromkeys(slices))}
            counts = pieces_of(list(number))[np.fromiter(map(number.__getitem__, slices), np.int64, len(slices))]
            upto = np.concatenate([[0], np.cumsum(counts)])
            sums = np.diff(upto[np.searchsorted(begins, offsets)])
            if owner is not None:
                sums = np.bincount(owner, weights=sums, minlength=len(rows)).astype(np.int64) + extra
            yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in names], pa.array(sums, pa.int64())],
                                             [*names, count])

    schema = kept.select(*buffers.quoted(names)).withColumn(count, F.lit(None).cast("long")).schema
    return buffers.map_batches(kept, scan, schema)
