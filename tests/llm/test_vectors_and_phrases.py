"""Nearest vectors against an exact search; phrases of shifted and edited texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tankobon.llm import buffers, neighbours, phrases


def test_neighbours_against_exact_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    random_ = np.random.default_rng(9)
    vectors = random_.standard_normal((900, 24)) * random_.uniform(0.5, 2, (900, 1))
    vectors[100:160] = vectors[100]  # copies tie, and the smaller ids come first
    odd = [(901, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [None] * 24), (980, []), (1000, [1.0, 2.0]),
           (1020, [float("inf")] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())],
                                  "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for q, rows in found.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:20]
        assert [r[0] for r in rows] == list(range(1, 21))
        assert np.allclose([s for *_, s in rows], scores[[i for _, i, _ in rows]])
        assert all((a[2], -a[1]) > (b[2], -b[1]) for a, b in zip(rows, rows[1:]))
        hits += len({i for _, i, _ in rows} & set(best))
    assert hits >= 0.95 * 20 * len(found)
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_take_no_places(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 8)).tolist()
    rows = [*enumerate(vectors), *[(7, vectors[0])] * 30, *[(8, vectors[8])] * 30]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 0).collect()
    assert len(found) == 20 and len({(r["vec_id"], r["score"]) for r in found}) == 20


def _names(text, levels=2):
    data, offsets = buffers.flat(pa.array([text]))
    names = phrases._BYTE_NAMES[data]
    for _ in range(levels):
        names, offsets = phrases.parse(names, offsets)
    return names.tolist()


def test_equal_substrings_have_equal_phrases_at_any_offset():
    random.seed(10)
    shared = "".join(random.choices("abcdefgh ", k=2000))
    alone = set(_names(shared))
    for shift in range(1, 12):
        inside = set(_names("x" * 3 + "q" * shift + shared + "tail"))
        assert len(alone & inside) >= 0.95 * len(alone)


def test_fingerprints(spark):
    random.seed(11)
    base = "".join(random.choices("abcdefgh ", k=3000))
    texts = [base, base, base[:2000] + base[:1000], base[::-1], None, "", "a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "é漢"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    marked = phrases.fingerprint(docs)
    marks = {r["doc_id"]: r["fingerprint"] for r in marked.collect()}
    assert marks[0] == marks[1] and marks[4] == marks[5] and len({marks[k] for k in (0, 2, 3, 5, 6, 7, 8)}) == 7
    pairs = spark.createDataFrame([(marks[0], marks[k]) for k in (1, 2, 3)] + [(marks[4], marks[5])], "a string, b string")
    same, edited, other, empty = [r[0] for r in pairs.select(phrases.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == empty == 1 and 0.4 < edited < 1 and other < 0.2
