"""Web archives read back, and the corpus pipeline from end to end."""

from __future__ import annotations

import glob
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan
from pyspark.sql.types import StructType

from tankobon.llm import jobs, warc

LONG = "<p>" + "same payload " * 20 + "\r\n\r\nWARC/1.1\r\n</p>"
PAGES = [(3, "http://a/1", LONG), (1, "http://a/2 x", LONG), (2, None, LONG), (4, "http://b", "short"),
         (5, "http://b", "short"), (6, "http://c\r\nX: y", None), (7, "", "é漢\u0000" * 60), (8, "http://d", "")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_pages_survive_the_archive(spark, root):
    found = {r["page_id"]: tuple(r)[1:] for r in jobs.archived_pages(spark, root).collect()}
    for page, _, html in PAGES:
        body = (html or "").encode()
        again = page in (2, 3)
        assert found[page] == (len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response",
                               1 if again else None)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_filters_reach_the_reader(spark, root, tmp_path, compression):
    path = str(tmp_path / "archive")
    warc.write_pages(spark.read.parquet(f"{root}/pages.parquet"), path, compression)
    assert glob.glob(path + "/part-*")
    revisits = warc.read_warc(spark, path).where(F.col("record_type") == "revisit")
    assert revisits.count() == 2
    assert {bytes(r["payload"]) for r in revisits.select("payload").collect()} == {b""}
    narrow = warc.read_warc(spark, path, "record_id string, payload_length long").where("record_id = '<urn:page:7>'")
    assert [tuple(r) for r in narrow.collect()] == [("<urn:page:7>", len(PAGES[6][2].encode()))]


def test_reader_takes_header_filters_and_gives_back_others():
    reader = warc.WarcReader("/nowhere", StructType().add("payload", "binary"))
    given = [EqualTo(("record_type",), "revisit"), GreaterThan(("payload_length",), 5)]
    assert list(reader.pushFilters(given)) == given[1:]
    assert reader.wanted == [("warc-type", frozenset(["revisit"]))]


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(54)]  # 50 shingles; a changed word replaces five, so 45 of 55 are shared
    near, far = [*words[:20], "new", *words[21:]], [*words[:20], "new", *words[21:40], "new", *words[41:]]
    texts = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far[::-1])), (4, " ".join(words[::-1]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {1, 3, 4}


def test_pipeline_stages_keep_clean_documents(spark, tiny):
    import corpus_pipeline
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, tiny)
    assert kept.columns == docs.columns and kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    good = corpus_pipeline.keep_good_quality(spark, docs, tiny)
    labels = spark.read.parquet(f"{tiny}/labels.parquet").join(good, "doc_id", "left")
    right = labels.where((F.col("quality") == 1) == F.col("text").isNotNull()).count()
    assert right >= 0.95 * labels.count()
    tokens = corpus_pipeline.run(spark, tiny)
    assert 0 < tokens.count() <= 3 * docs.count()
    assert tokens.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
