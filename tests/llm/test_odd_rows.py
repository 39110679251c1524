"""Every operator on empty tables, and on nulls, empty and very long texts, repeated rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tankobon.llm import (bpe, language, mixing, near_duplicates, neighbours, ngram_join, perplexity, phrases, quality,
                          spelling, token_counts, warc, whitening)

# Extra columns named like results or helpers of the operators, in other types, and one with a dot.
EXTRA = {"Score": "string", "lang_pred": "int", "stats": "string", "n": "string", "size": "string", "rep": "int", "group": "string",
         "token_ids": "int", "fingerprint": "long", "repeats": "string", "n_tokens": "string", "word": "int", "component_id": "string",
         "set_id": "string", "x.y": "string"}
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` {t}" for c, t in EXTRA.items())
LONG = " ".join(f"word{i % 7919} and{i % 13}" for i in range(60_000))
# Made-up texts; the third and fourth row are the same row twice.
TEXTS = [(1, None, "en", "a"), (2, "", "en", None), (3, "Ein kurzer Satz über Häuser.", "de", "a"), (3, "Ein kurzer Satz über Häuser.", "de", "a"),
         (None, "a row without an id", "en", "b"), (5, LONG, "en", "b"), (6, " \t\n ", None, None), (7, "\u0000\U0001F600 é漢", None, "b"),
         (8, "a a a a a a a a", "en", "a"), (9, None, None, None)]


def _texts(spark, rows):
    return spark.createDataFrame([(*r, *[None] * len(EXTRA)) for r in rows], SCHEMA).withColumn("x.y", F.lit("kept"))


def _rated(docs):
    labelled = quality.describe(docs).withColumn("quality", F.when(F.col("doc_id") < 9, F.col("doc_id") % 2))
    return quality.rate(docs, quality.fit(labelled))


def _tokens(docs):
    ranks = bpe.read_ranks(bpe.default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs, ranks), ranks)


def _counts(docs):
    return token_counts.count_tokens(docs, token_counts.read_tokenizer(bpe.default_vocabulary("byte_bpe_50k.json")))


# Operators that return every row, with the columns they add and what those hold for a text without characters.
PER_ROW = {
    "languages": (lambda d: language.identify(d, language.train(d)), {"lang_pred": "und", "score": 0.0}),
    "quality": (_rated, {}),
    "tokens": (_tokens, {"token_ids": [], "decoded": b""}),
    "token counts": (_counts, {"n_tokens": 0}),
    "fingerprints": (phrases.fingerprint, {}),
    "perplexity": (lambda d: perplexity.score_documents(d, d), {"n_tokens": 1, "n_known": 1}),
    "near duplicates": (near_duplicates.near_duplicates, {"n_shingles": 0, "kept": True}),
    "similar texts": (ngram_join.similar_documents, {"n_shingles": 0}),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_all_odd_rows_come_back(spark, name):
    operator, blank = PER_ROW[name]
    rows = operator(_texts(spark, TEXTS)).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(t[0]) for t in TEXTS)
    for r in rows:
        assert "x.y" not in r.asDict() or r["x.y"] == "kept"
        if r["doc_id"] in (1, 2, 9):
            assert {c: r[c] for c in blank} == blank
    one, other = [r for r in rows if r["doc_id"] == 3]
    assert one == other


@pytest.mark.parametrize("name", PER_ROW)
def test_empty_tables_stay_empty(spark, name):
    assert PER_ROW[name][0](_texts(spark, [])).collect() == []


def test_mixes_and_variants_of_odd_rows(spark):
    odd, none = _texts(spark, TEXTS), _texts(spark, [])
    mixed = mixing.mix_sources(odd)
    assert mixed.columns == odd.columns
    assert {r["doc_id"] for r in mixed.collect()} <= {t[0] for t in TEXTS}
    assert mixing.mix_sources(none).count() == 0
    assert {r["word"] for r in spelling.spelling_variants(odd, least_letters=4).collect()} == {"word"}
    assert spelling.spelling_variants(none).count() == 0


def test_odd_vectors(spark):
    """Only whole, finite vectors of the usual length take part; a row given twice counts once."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]),
            (8, [0.0, 0.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (10, [0.5, 0.5])]
    schema = "vec_id long, embedding array<float>, score string, rank string, `x.y` string"
    odd = spark.createDataFrame([(*r, None, None, None) for r in rows], schema)
    found = neighbours.nearest(odd, F.col("vec_id") == 1)
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 2, 0.5), (2, 10, 0.5)]
    model = whitening.fit(whitening.moments(odd, "embedding"))
    white = whitening.whiten(odd, "embedding", model, name="score").collect()
    assert len(white) == len(rows)
    assert {r["vec_id"] for r in white if r["score"] is None} == {3, 4, 5, 6, 7, 9}
    none = odd.limit(0)
    assert neighbours.nearest(none, F.col("vec_id") == 1).count() == 0
    assert whitening.whiten(none, "embedding", whitening.fit(whitening.moments(none, "embedding"))).count() == 0


def test_archive_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string, payload int, `x.y` string")
    warc.write_pages(pages, str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("rows", [TEXTS, []], ids=["odd", "empty"])
def test_pipeline_stages_take_odd_rows(spark, tmp_path, rows):
    docs = _texts(spark, rows)
    spark.createDataFrame([(t[0], 1) for t in rows], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert {r["doc_id"] for r in kept.select("doc_id").collect()} <= {t[0] for t in rows}, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
