"""Whole-table jobs over the corpus tables, one function per job taking ``(spark, root)``.

``root`` is a folder of ``<table>.parquet`` tables.  Each job applies one
operator of this package to all rows and returns a narrow result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tankobon.llm import (bpe, language, mixing, near_duplicates, neighbours, ngram_join, perplexity, quality,
                          token_counts, warc, whitening)
from tankobon.session import land, work_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(parts: int) -> Column:
    """Marks a fixed share of the documents, kept from training, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from each document."""
    sized = land(_read(spark, root, "documents")
                 .select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    return (mixing.apply_mix(sized, mixing.plan_mix(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_read(spark, root, "documents"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks(bpe.default_vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode(_read(spark, root, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"), "token_ids")
    return (bpe.decode(digests, ranks)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit``."""
    tokenizer = token_counts.read_tokenizer(bpe.default_vocabulary("byte_bpe_50k.json"))
    docs = _read(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (token_counts.count_tokens(docs, tokenizer)
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return (language.identify(docs.select("doc_id", "held_out", "text"), model, keep_text=False)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a byte model and a word baseline."""
    docs = _read(spark, root, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    return (perplexity.score_documents(docs, docs.where("not held_out"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = _read(spark, root, "documents").select("doc_id", "text", _held_out(4).alias("held_out"))
    labels = _read(spark, root, "labels").select("doc_id", "quality")
    described = land(quality.describe(docs, keep_text=False), "text-statistics")
    model = quality.fit(described.where("not held_out").join(labels, "doc_id"))
    return quality.score(described, model).select("doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _read(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What web archives of all pages hold of each page, read back from the archive files."""
    path = work_dir(spark, "archives")
    warc.write_pages(_read(spark, root, "pages").select("page_id", "url", "html"), path)
    records = warc.read_warc(spark, path)
    response = F.col("record_type") == "response"
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type", warc.page_number(F.col("refers_to")).alias("refers_to"))


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's set of four-word n-grams, and its component of similar documents."""
    return ngram_join.similar_documents(_read(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str, components: int = 8, steps: int = 1024,
                     offset: int = 100_000) -> DataFrame:
    """Vectors in whole steps of 1/``steps``, whitened, one row per vector and component.

    Beside the whitened value: the vector's exact squared deviation from the
    mean, the component's share of the whole variance, and how far the
    covariance of all whitened values is from the identity.
    """
    entry = lambda c: F.floor(c.cast("double") * steps) + offset
    vectors = land(whitening.usable(_read(spark, root, "embeddings"), "embedding")
                   .select("vec_id", F.transform("embedding", entry).alias("x")), "whole-steps")
    found = whitening.moments(vectors, "x")
    model = whitening.fit(found)
    deviation = whitening.squared_deviation("x", found.count, [int(s) for s in found.sums])
    whitened = land(whitening.whiten(vectors, "x", model, components).where("whitened is not null")
                    .select("vec_id", deviation.alias("deviation"), "whitened"), "whitened")
    spread = whitening.moments(whitened, "whitened").covariance
    error = float(abs(spread - np.eye(len(spread))).max(initial=0))
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values[:components]])
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
